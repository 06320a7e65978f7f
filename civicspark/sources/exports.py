"""Read directories of raw CSV exports in which each file has its own header.

The file listing, headers and byte ranges are all DataFrames. Tasks read byte ranges, so large files are read in
parallel, and each line is joined to its file's header, so the scan is independent of the number of distinct schemas.

Spark's built-in file readers are unsuitable here: they skip names starting with ``_`` or ``.``, fail on colons in
paths, treat lines of control characters as blank, and can't split files with multiline records.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from civicspark.functions.delimited import split_fields, null_if_missing_sql
from civicspark.operators.joins import broadcast_if_small
from civicspark.session import compute_num_partitions, materialize
from civicspark.sources import files
from civicspark.sources.file_tasks import flat_map_rows
from civicspark.sources.record_ranges import RecordRangeReader

DEFAULT_FILE_PATTERN = "*.csv"
DEFAULT_DELIMITER = ";"
LISTING_SCHEMA = "file_name string, n_bytes bigint"

_MIN_RANGE_BYTES = 2**20
_HEADERS_PER_TASK = 1000
_FILES_PER_TASK = 32


@dataclass(frozen=True)
class ExportFiles:
    """Export files in one directory. ``listing`` follows ``LISTING_SCHEMA`` and should be materialized.

    With ``multiline``, quoted fields may contain newlines, at the cost of a second pass over the data.
    """

    folder: str
    listing: DataFrame
    delimiter: str = DEFAULT_DELIMITER
    multiline: bool = False

    @cached_property
    def totals(self) -> tuple[int, int]:
        """The file count and total size in bytes."""
        return tuple(
            self.listing.selectExpr("count(*)", "nvl(sum(n_bytes), 0)").collect()[0]
        )


def find_exports(
    spark: SparkSession,
    path: str,
    delimiter: str = DEFAULT_DELIMITER,
    *,
    pattern: str = DEFAULT_FILE_PATTERN,
    multiline: bool = False,
) -> ExportFiles:
    """Return the single file at ``path`` or, if it is a directory, its files that match ``pattern``."""
    qualified_path = files.qualify_path(spark, path)
    fs, fs_path = files.resolve_arrow_path(qualified_path)
    if (file_info := fs.get_file_info(fs_path)).is_file:
        listing = spark.createDataFrame(
            pa.table({"file_name": [file_info.base_name], "n_bytes": [file_info.size]})
        )
        return ExportFiles(
            qualified_path.rpartition("/")[0], listing, delimiter, multiline
        )
    files.require_paths(spark, path)
    listing = flat_map_rows(
        spark.range(1, numPartitions=1),
        lambda _: list_matching_files(qualified_path, pattern),
        LISTING_SCHEMA,
    )
    return ExportFiles(qualified_path, materialize(listing), delimiter, multiline)


def list_matching_files(folder: str, pattern: str) -> Iterator[dict]:
    """Yield files whose path relative to ``folder`` fully matches ``pattern``. ``*`` matches anything but ``/``."""
    fs, fs_path = files.resolve_arrow_path(folder)
    path_regex = re.compile("[^/]*".join(map(re.escape, pattern.split("*"))))
    for file_info in fs.get_file_info(FileSelector(fs_path, recursive="/" in pattern)):
        name = file_info.path.removeprefix(fs_path).lstrip("/")
        if file_info.is_file and path_regex.fullmatch(name):
            yield {"file_name": name, "n_bytes": file_info.size}


def read_headers(exports: ExportFiles) -> DataFrame:
    """Return each file's raw ``headers`` and data offsets, or null headers and an ``error`` if it has no header.

    I/O errors fail the task so Spark retries it. Treating an unreadable file as empty would drop its records.
    """
    headers = split_fields("header_line", exports.delimiter, exports.multiline).alias(
        "headers"
    )
    return materialize(
        _read_header_lines(exports).select(
            "file_name", headers, "error", "body_start", "n_bytes"
        )
    )


def profile_headers(exports: ExportFiles) -> DataFrame:
    """Report each file's delimiter, columns and the number of files with the same header, to detect schema drift."""
    has_semicolon = col("header_line").contains(";")
    profile = materialize(
        _read_header_lines(exports, tolerated=(OSError,)).select(
            "file_name",
            expr("header_line IS NOT NULL AS readable"),
            when(has_semicolon, ";").when(~has_semicolon, ",").alias("delimiter"),
            when(has_semicolon, split_fields("header_line", ";"))
            .otherwise(split_fields("header_line", ","))
            .alias("headers"),
            "error",
        )
    )
    layout_counts = profile.groupBy("headers").agg(expr("count(*) AS same_layout"))
    return profile.join(layout_counts, "headers", "left").select(
        "file_name", "readable", "delimiter", "headers", "same_layout", "error"
    )


def read_lines(exports: ExportFiles, headers: DataFrame) -> DataFrame:
    """Return the ``file_name`` and parsed ``fields`` of every record after the header.

    A trailing carriage return is stripped as part of the line ending. Lines with only spaces and tabs are skipped.
    """
    spark, (n_files, n_bytes) = headers.sparkSession, exports.totals
    max_partition_bytes = files.get_max_partition_bytes(spark)
    n_partitions = compute_num_partitions(
        spark, n_bytes / max_partition_bytes + n_files / _FILES_PER_TASK
    )
    range_bytes = min(
        max_partition_bytes, max(_MIN_RANGE_BYTES, n_bytes // n_partitions)
    )
    ranges = (
        headers.filter("body_start < n_bytes")
        .selectExpr(
            "file_name",
            f"explode(sequence(body_start, n_bytes - 1, {range_bytes})) AS start",
        )
        .selectExpr("*", f"start + {range_bytes} AS end", "false AS starts_in_quotes")
        .repartition(n_partitions)
    )
    open_reader = _make_opener(exports)
    if exports.multiline:
        ranges = _with_quote_states(ranges, open_reader).repartition(n_partitions)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            name = row.pop("file_name")
            with open_reader(name) as reader:
                for lines in reader.records(**row):
                    yield pa.record_batch(
                        {
                            "file_name": pa.repeat(name, len(lines)),
                            "line": pa.array(lines, "str"),
                        }
                    )

    return (
        ranges.mapInArrow(read_ranges, "file_name string, line string")
        .filter(r"ltrim(' \t', line) NOT IN ('', '\r')")
        .withColumn(
            "line",
            expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
        .select(
            "file_name",
            split_fields("line", exports.delimiter, exports.multiline).alias("fields"),
        )
    )


def scan_records(exports: ExportFiles, headers: DataFrame | None = None) -> DataFrame:
    """Parse ragged CSV files leniently, returning each record's ``field_values`` in header order.

    Records with more fields than the header are dropped, shorter ones are padded with nulls, and
    missing-value markers are converted to null.
    """
    headers = read_headers(exports) if headers is None else headers
    column_counts = headers.selectExpr("file_name", "array_size(headers) AS width")
    values_sql = f"transform(sequence(0, width - 1), i -> {null_if_missing_sql('get(fields, i)')})"
    return (
        read_lines(exports, headers)
        .join(broadcast_if_small(column_counts), "file_name")
        .filter("size(fields) <= width")
        .selectExpr("file_name", f"{values_sql} AS field_values")
    )


@contextmanager
def _open_reader(
    folder: str, delimiter: str, multiline: bool, name: str
) -> Iterator[RecordRangeReader]:
    fs, fs_path = files.resolve_arrow_path(folder)
    with io.BufferedReader(fs.open_input_file(f"{fs_path}/{name}")) as file:
        yield RecordRangeReader(file, delimiter, multiline)


def _make_opener(exports: ExportFiles) -> Callable:
    """Return a serializable function that tasks call to open an export file by name."""
    return partial(_open_reader, exports.folder, exports.delimiter, exports.multiline)


def _read_header_lines(
    exports: ExportFiles, tolerated: tuple[type[Exception], ...] = ()
) -> DataFrame:
    """Return each file's first record as ``header_line``, or an ``error`` explaining why it couldn't be read."""
    open_reader = _make_opener(exports)

    def read_header(row: dict) -> list[dict]:
        try:
            with open_reader(row["file_name"]) as reader:
                header = reader.header()
        except tolerated as error:
            return [row | {"error": str(error)}]
        result = (
            {"header_line": header[0], "body_start": header[1]}
            if header
            else {"error": "the file has no header"}
        )
        return [row | result]

    n_partitions = compute_num_partitions(
        exports.listing.sparkSession, exports.totals[0] / _HEADERS_PER_TASK
    )
    schema = f"{LISTING_SCHEMA}, header_line string, body_start bigint, error string"
    return flat_map_rows(exports.listing.repartition(n_partitions), read_header, schema)


def _with_quote_states(ranges: DataFrame, open_reader: Callable) -> DataFrame:
    """Flag the byte ranges that start inside a quoted field.

    Each range is scanned for both possible start states, then the end states are folded in file order.
    """

    def read_end_states(row: dict) -> Iterator[dict]:
        with open_reader(row["file_name"]) as reader:
            yield row | {"ends": reader.ends_in_quotes(row["start"], row["end"])}

    window_sql = "OVER (PARTITION BY file_name ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        flat_map_rows(
            ranges,
            read_end_states,
            "file_name string, start bigint, end bigint, ends array<boolean>",
        )
        .withColumn("earlier", expr(f"collect_list(ends) {window_sql}"))
        .withColumn(
            "starts_in_quotes",
            expr("aggregate(earlier, false, (inside, after) -> after[int(inside)])"),
        )
        .drop("ends", "earlier")
    )
