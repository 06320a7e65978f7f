"""Read and write Parquet tables and JSON metric records."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicspark.sources import files

METRIC_COLUMNS = ("rmse", "mape", "coverage")

_SPARK_FILE_PATTERN = re.compile(
    r"\.?(part-\d|_SUCCESS|_temporary|_metadata|_common_metadata|__magic|spark-staging)"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it doesn't exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def overwrite(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write ``df`` to ``path``, replacing any previous output.

    Spark's overwrite mode deletes everything at the path, so this raises if it contains files Spark didn't write.
    """
    non_spark_files = [
        name
        for name in files.list_dir(df.sparkSession, path)
        if not _SPARK_FILE_PATTERN.match(name)
    ]
    if non_spark_files:
        raise FileExistsError(
            f"not overwriting {path}, since {non_spark_files[0]} is no part of an earlier output"
        )
    df.write.save(path, file_format, "overwrite", **options)


def overwrite_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    overwrite(df, path, "parquet", **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` as Parquet with dynamic partition overwrite, replacing only the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).parquet(path)


def write_metrics(metrics: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite ``path`` with one JSON record per row, containing ``keys`` and ``METRIC_COLUMNS``."""
    overwrite(metrics.select(*keys, *METRIC_COLUMNS), path, "json")


def read_metrics(
    spark: SparkSession, path: str, *key_fields: str, indented: bool = False
) -> DataFrame:
    """Read JSON metric records, one per line or, if ``indented``, one per file.

    ``key_fields`` are DDL field definitions such as ``"run_id bigint"``.
    """
    schema = ", ".join([*key_fields, *(f"{name} double" for name in METRIC_COLUMNS)])
    return spark.read.json(path, schema=schema, multiLine=indented, mode="FAILFAST")
