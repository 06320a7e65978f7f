"""The raw zone: downloads stored as named CSV snapshots that round-trip losslessly.

A snapshot is a directory of part files, each with a header, so executors can write it in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from civicspark.session import run_concurrently
from civicspark.sources import files
from civicspark.sources.tables import overwrite

_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8", "timeZone": "UTC"}

_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Values may contain newlines, so part files aren't splittable on read and must stay small.
    "maxRecordsPerFile": "500000",
}

_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def read_source_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a source table as Parquet if its path ends in ``.parquet``, otherwise as CSV with a header."""
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.read.options(**_READ_OPTIONS).csv(source)


def write_snapshot(rows: DataFrame, raw_dir: str, name: str) -> None:
    """Write ``rows`` as one snapshot, overwriting any existing snapshot with the same name."""
    overwrite(
        rows, f"{raw_dir}/{_validate_snapshot_name(name)}", "csv", **_WRITE_OPTIONS
    )


def write_snapshots(rows: DataFrame, raw_dir: str) -> list[str]:
    """Write one snapshot per value of the ``snapshot`` column and return the snapshot names.

    All snapshots are written to a staging directory in a single pass. New snapshots are then moved into
    place; only those that already exist need a second write to overwrite the previous version.
    """
    spark = rows.sparkSession
    schema = rows.drop("snapshot").schema
    names, overwrite_actions = [], []
    with files.staging_folder(spark, f"{raw_dir}/_staging") as staging_dir:
        rows.write.mode("append").options(**_WRITE_OPTIONS).partitionBy("snapshot").csv(
            staging_dir
        )
        for entry in files.list_dir(spark, staging_dir):
            if not entry.startswith("snapshot="):
                continue
            name = _validate_snapshot_name(unquote(entry.removeprefix("snapshot=")))
            if files.exists(spark, f"{raw_dir}/{name}"):
                overwrite_actions.append(
                    partial(
                        write_snapshot,
                        _read(spark, [f"{staging_dir}/{entry}"], schema),
                        raw_dir,
                        name,
                    )
                )
            else:
                files.move(spark, f"{staging_dir}/{entry}", f"{raw_dir}/{name}")
            names.append(name)
        run_concurrently(spark, *overwrite_actions)
    return names


def read_snapshots(
    spark: SparkSession, raw_dir: str, names: Sequence[str], schema: str
) -> DataFrame:
    """Read snapshots with the given schema, prepending a ``snapshot`` column with each row's snapshot name.

    The read fails if a header doesn't match the schema or a value can't be parsed as its declared type.
    """
    df = _read(spark, [f"{raw_dir}/{name}" for name in names], schema)
    dir_name_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return df.select(
        expr(files.decode_path_sql(dir_name_sql)).alias("snapshot"), *df.columns
    )


def _read(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    reader = spark.read.schema(schema).options(**_READ_OPTIONS, lineSep="\n")
    return reader.csv([files.escape_glob(path) for path in paths])


def _validate_snapshot_name(name: str) -> str:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"a snapshot needs a plain file name, not {name!r}")
    return name
