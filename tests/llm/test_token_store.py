import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from civicspark.llm import batches, dac, pretrained, queries, token_store
from civicspark.llm.vocabularies import read_vocabulary, resolve_vocabulary_path
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_colliding_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    " ",
    "\n",
    "\xa0",
    "\x0b",
    "\x1c",
    "12",
    ".",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def words_path():
    return resolve_vocabulary_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(words_path):
    tokenizer = Tokenizer.from_file(words_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def tokenizer(words_path):
    return pretrained.PretrainedTokenizer(read_vocabulary(words_path))


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    size=st.sampled_from([0, 1, 7, 512, 513, 3000]),
    bits=st.integers(0, 32),
)
def test_dac_reader_reads_arbitrary_ranges(seed, size, bits):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 2**bits, size)
        >> rng.integers(0, bits + 1, size) * (seed % 3 > 0)
    ).astype(np.uint32)
    reader = dac.DacReader(pa.BufferReader(b"pad" + dac.encode(values)).read_at, 3)
    assert reader.read(0, size).tolist() == values.tolist()
    for start, end in np.sort(rng.integers(0, size + 1, (10, 2))).tolist():
        assert reader.read(start, end - start).tolist() == values[start:end].tolist()


def test_dac_compresses_skewed_values_and_point_lookup_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    encoded, read_sizes = dac.encode(values), []
    assert len(encoded) < len(values)
    reader = dac.DacReader(
        lambda size, offset: read_sizes.append(size) or encoded[offset : offset + size]
    )
    last_max_index = np.flatnonzero(values == 50_000)[-1]
    assert reader.read(int(last_max_index)).tolist() == [50_000]
    assert sum(read_sizes) < 100 * len(dac.find_optimal_widths(values))


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encode_by_word_matches_full_text_encoding(tokenizer, texts):
    np.testing.assert_equal(
        tokenizer.encode_by_word(pa.array(texts)), tokenizer.encode(pa.array(texts))
    )


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(pretrained, "REMEMBERED_WORDS", 50)
    for seed in (1, 2, 1, 3):
        texts = pa.array([random_text(seed, 40)])
        np.testing.assert_equal(
            tokenizer.encode_by_word(texts), tokenizer.encode(texts)
        )


def test_edge_case_rows_form_contiguous_stream_across_files(
    spark, tmp_path, setting, monkeypatch, words_path, library
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    rows = EDGE_CASE_ROWS + [(n, random_text(n, 30)) for n in range(40)]
    store_dir = tmp_path / "a store [1] %41"
    docs = with_colliding_columns(documents(spark, rows), "start", "part")
    token_store.write_tokens(
        docs, str(store_dir), words_path, 2, by_word=True, segment_tokens=200
    )
    (store_dir / "tokens-000000-of-a-lost-attempt.dac").write_bytes(b"made-up leftover")
    segments = token_store.list_segments(spark, str(store_dir))
    assert segments.count() > segments.select("file").distinct().count() > 1

    stream, stored_docs = [], []
    for start, doc_id, packed_ids in collect_rows(
        token_store.read_documents(spark, str(store_dir)),
        "start",
        "doc_id",
        "token_ids",
    ):
        assert start == len(stream)
        stored_docs.append((doc_id, np.frombuffer(packed_ids, "<u4").tolist()))
        stream += stored_docs[-1][1]
    assert [doc_id for doc_id, _ in stored_docs] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert sorted(stored_docs, key=repr) == sorted(
        ((n, library(text)) for n, text in rows), key=repr
    )

    valid_positions = sorted({*range(0, len(stream), 997), len(stream) - 1})
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, None, -1, len(stream)]})
    )
    assert collect_rows(token_store.lookup_tokens(positions_df, str(store_dir))) == [
        (pos, stream[pos]) for pos in valid_positions
    ]


def test_supports_whitespace_preserving_tokenizer(spark, tmp_path):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    token_store.write_tokens(documents(spark, [(1, text)]), str(tmp_path), path, 50256)
    ids = np.array([*Tokenizer.from_file(path).encode(text).ids, 50256], "<u4")
    assert collect_rows(token_store.read_documents(spark, str(tmp_path))) == [
        (1, 0, len(ids), ids.tobytes())
    ]


def test_empty_input_creates_empty_store_that_is_not_overwritten(
    spark, tmp_path, words_path
):
    token_store.write_tokens(documents(spark, []), str(tmp_path), words_path, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_tokens(
            documents(spark, [(1, "x")]), str(tmp_path), words_path, 2
        )
    assert collect_rows(token_store.read_documents(spark, str(tmp_path))) == []


def test_stored_token_ids_query_matches_library_encoding(
    spark, data_dir, sample_texts, library
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(library(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(queries.stored_token_ids(spark, data_dir)) == expected
