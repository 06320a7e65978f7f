import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_encoding,
    random_text,
    with_colliding_columns,
)

BENCHMARK_ITEM = random_text("item", 20)


def write_corpus_with_benchmark(spark, path):
    documents(spark, [(0, BENCHMARK_ITEM)]).toDF("item_id", "text").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus_with_benchmark(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("findings", ["broadcast", "shuffled"])
def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, setting, findings):
    if findings == "shuffled":
        monkeypatch.setattr("civicspark.llm.rows._LOOKUP_BYTES", 0)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dir = write_corpus_with_benchmark(spark, tmp_path / "tables")
    # The token is a fake test credential.
    clean_text = random_text("clean", 3000)
    secret_text = f"{random_text('secret', 30)} token = made-up-0001"
    rows = [
        (1, "too short"),
        (2, clean_text),
        (3, f"{clean_text} too"),
        (4, f"{random_text(4, 90)} {BENCHMARK_ITEM}"),
        (5, secret_text),
    ]
    documents(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    encoded = corpus_pipeline.run(spark, input_dir, str(tmp_path))

    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    doc_ids_by_stage = [
        [doc_id for doc_id, in collect_rows(df, "doc_id")] for df in stage_outputs
    ]
    assert doc_ids_by_stage == [[2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5], [2, 5]]
    expected_texts = [clean_text, secret_text.replace("made-up-0001", "[REDACTED]")]
    assert collect_rows(stage_outputs[3]) == [
        (doc_id, text, len(text))
        for doc_id, text in zip((2, 5), expected_texts, strict=True)
    ]
    for (_, n_tokens, packed_ids, round_trip), text in zip(
        collect_rows(encoded), expected_texts, strict=True
    ):
        assert np.frombuffer(
            packed_ids, "<u4"
        ).tolist() == library_encoding().encode_ordinary(text)
        assert round_trip and 4 * n_tokens == len(packed_ids)


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        *zip(
            (stage for _, stage in corpus_pipeline.STAGES),
            (8, 11, 16, 16, 16),
            strict=True,
        )
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, stage, n_kept
):
    docs = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS),
        "n_tokens",
        "kept",
        "fingerprint",
        "spans",
        "item_id",
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )
    result = stage(spark, docs, folder)
    assert result.toArrow().num_rows == n_kept
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.encode_tokens
    assert collect_rows(stage(spark, docs.limit(0), folder)) == []
