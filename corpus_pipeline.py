"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output and the input data directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from civicspark.llm import bpe, contamination, credentials, quality_ledger, simhash
from civicspark.llm.queries import BYTE_RANKS_FILE
from civicspark.llm.vocabularies import resolve_vocabulary_path
from civicspark.session import build_session, create_scratch_dir
from civicspark.sources.tables import read_table, overwrite_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default quality policy, including null and empty texts. Rows are checked independently."""
    return quality_ledger.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near duplicates and repeated rows, keeping each group's smallest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item's five-word shingles. Null and empty texts are kept."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    redacted_df = credentials.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and a round-trip check. Null text yields no tokens."""
    encoded_df = bpe.encode(
        docs, resolve_vocabulary_path(BYTE_RANKS_FILE), decode_again=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output_dir`` (a scratch directory by default) and read back.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's table"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
