from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from civicspark.llm import bpe, queries
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    library_encoding,
    ranks_path,
    with_colliding_columns,
)

TEXT_FRAGMENTS = ["the", "re", "ll", "  ", *"as' \n\t\xa0\x1c1²._é😀路。"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteBpe(Path(ranks_path()).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS | st.text(), leaf_size=st.integers(1, 9))
def test_encode_matches_library_for_any_leaf_size(codec, text, leaf_size):
    ids = codec.encode(text, leaf_size).ids
    assert ids == library_encoding().encode_ordinary(text)
    assert codec.decode(ids, leaf_size) == text.encode()


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.tuples(TEXTS, TEXTS, TEXTS))
def test_join_satisfies_monoid_laws(codec, texts):
    (a, b, c), empty = map(codec.encode, texts), codec.encode("")
    assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
    assert codec.join(a, empty) == a == codec.join(empty, a)


def test_no_pre_token_spans_a_stable_boundary():
    split = regex.compile(bpe.SPLIT_PATTERN).findall
    for before in map(chr, [*range(0xD800), *range(0xE000, 0x20000)]):
        for after in (" x", "'s", "。"):
            if bpe.STABLE_BOUNDARY_PATTERN.match(before + after, 1):
                assert split(before + after) == split(before) + split(after)


def test_join_reencodes_only_boundary_words(codec, monkeypatch):
    left = codec.encode("one two " * 500 + "thr")
    right = codec.encode("ee" + " four" * 500)
    reencoded_texts = []
    monkeypatch.setattr(
        codec,
        "encode_leaf",
        lambda text, encode=codec.encode_leaf: reencoded_texts.append(text)
        or encode(text),
    )
    codec.join(left, right)
    assert reencoded_texts == [" three"]


@pytest.mark.parametrize("ending", ["", "x", "\nx"])
def test_encodes_long_whitespace_runs(codec, ending):
    text = "a" + " " * 70_001 + ending
    assert codec.encode(text).ids == library_encoding().encode_ordinary(text)


def test_whitespace_run_beyond_backtracking_limit_round_trips(codec):
    text = " " * 1_200_000 + "x"
    assert codec.decode(codec.encode_leaf(text)) == text.encode()


def test_edge_case_rows_round_trip(spark):
    encoded = bpe.encode(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "N_TOKENS", "decoded"),
        ranks_path(),
    )
    decoded = bpe.decode(encoded, ranks_path())
    assert_colliding_columns_preserved(decoded)
    rows = collect_rows(decoded, "doc_id", "text", "n_tokens", "token_ids", "decoded")
    assert [row[:2] for row in rows] == collect_rows(documents(spark, EDGE_CASE_ROWS))
    for _, text, n_tokens, packed_ids, decoded_bytes in rows:
        expected = library_encoding().encode_ordinary(text or "")
        assert (n_tokens, np.frombuffer(packed_ids, "<u4").tolist()) == (
            len(expected),
            expected,
        )
        assert decoded_bytes == (text or "").encode()


def test_handles_null_token_ids_and_empty_input(spark):
    assert collect_rows(
        bpe.decode(spark.sql("SELECT binary(NULL) AS token_ids"), ranks_path())
    ) == [(None, b"")]
    assert (
        collect_rows(
            bpe.encode(documents(spark, []), ranks_path(), decode_again=True),
            "n_tokens",
            "decoded",
        )
        == []
    )


def test_round_trip_query_hashes_every_document(spark, data_dir, sample_texts):
    encoded = {
        n: np.array(library_encoding().encode_ordinary(text), "<u4")
        for n, text in sample_texts.items()
    }
    assert collect_rows(queries.byte_bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(sample_texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
