"""Normalization stage: convert raw requests from any source into validated, categorized requests.

Every job takes an optional ``rules_path``, a table of keyword rules that overrides the default keywords.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, when

from civicspark.operators.joins import broadcast_if_small
from civicspark.operators.normalize import (
    EXPORT_ALIASES,
    FEED_ALIASES,
    Aliases,
    align_records,
    normalize_requests,
    resolve_header_aliases,
)
from civicspark.operators.profiles import column_profiles
from civicspark.operators.quality import REQUEST_RULES, reasons
from civicspark.operators.taxonomy import count_by_category
from civicspark.plans.gates import QuarantineReport, write_with_quarantine
from civicspark.schemas import REQUEST_FEED_SCHEMA
from civicspark.session import materialize
from civicspark.sources.exports import (
    DEFAULT_DELIMITER,
    DEFAULT_FILE_PATTERN,
    ExportFiles,
    find_exports,
    profile_headers,
    read_headers,
    read_lines,
    scan_records,
)
from civicspark.sources.raw_zone import read_snapshots
from civicspark.sources.source_store import SourceStore, output_name

log = logging.getLogger(__name__)

NORMALIZED_EXPORT_SCHEMA = """
    source_file string, service_type string, neighbourhood string, opened_date string, closed_date string,
    address string, latitude double, longitude double, other_columns map<string, string>, category string,
    reasons string"""


@dataclass(frozen=True)
class NormalizationResult:
    """The valid requests as written, the quarantine report, and the row count per category."""

    requests: DataFrame
    gate: QuarantineReport
    per_category: dict[str, int]


def normalize_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    rules_path: str | None = None,
    strict: bool = False,
) -> NormalizationResult:
    """Normalize a Parquet table of requests, writing invalid rows to a quarantine table next to the output.

    If ``strict``, any invalid row fails the job before the output table is modified.
    """
    requests = normalize_requests(
        spark.read.parquet(input_path), rules=_read_rules(spark, rules_path)
    )
    return _write_normalized(requests, output_path, strict)


def normalize_snapshots(
    spark: SparkSession,
    raw_dir: str,
    names: Sequence[str],
    output_path: str,
    *,
    rules_path: str | None = None,
    strict: bool = False,
) -> NormalizationResult:
    """Normalize raw feed snapshots, which use their own delimiter and headers, into one table."""
    snapshots = read_snapshots(
        spark, raw_dir, names, REQUEST_FEED_SCHEMA
    ).withColumnRenamed("snapshot", "source_file")
    requests = normalize_requests(
        snapshots, FEED_ALIASES, _read_rules(spark, rules_path)
    )
    return _write_normalized(requests, output_path, strict)


def profile_exports(
    spark: SparkSession, input_path: str, pattern: str = DEFAULT_FILE_PATTERN
) -> DataFrame:
    """List the columns of every export in a directory, logging unreadable files instead of failing."""
    profile = profile_headers(
        _log_exports(find_exports(spark, input_path, pattern=pattern))
    )
    _log_unreadable_files(profile)
    return profile


def profile_columns(
    spark: SparkSession,
    input_path: str,
    pattern: str = DEFAULT_FILE_PATTERN,
    *,
    delimiter: str = DEFAULT_DELIMITER,
    multiline: bool = False,
) -> DataFrame:
    """Infer the type of every column of the matching exports, and count its missing, distinct and numeric values."""
    exports = _log_exports(
        find_exports(spark, input_path, delimiter, pattern=pattern, multiline=multiline)
    )
    headers = read_headers(exports)
    _log_unreadable_files(headers)
    return column_profiles(
        scan_records(exports, headers), resolve_header_aliases(headers)
    )


def normalize_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    delimiter: str = DEFAULT_DELIMITER,
    multiline: bool = False,
    aliases: Aliases = EXPORT_ALIASES,
    rules_path: str | None = None,
) -> SourceStore:
    """Normalize a CSV export, or a directory of them, into one output per file, quarantining invalid records."""
    store = get_export_store(spark, output_path)
    load_exports(
        _log_exports(find_exports(spark, input_path, delimiter, multiline=multiline)),
        store,
        aliases,
        rules_path,
    )
    return store


def load_exports(
    exports: ExportFiles,
    store: SourceStore,
    aliases: Aliases = EXPORT_ALIASES,
    rules_path: str | None = None,
) -> None:
    """Overwrite the outputs of the given files. Reloading a file is idempotent.

    A file without a header is treated as corrupt, and its existing output is left unchanged.
    """
    headers = read_headers(exports)
    observation = Observation()
    if _log_unreadable_files(headers) == exports.totals[0]:
        return
    records = _validate_records(exports, headers, aliases, rules_path).observe(
        observation, *_record_count_columns()
    )
    sources = headers.filter("error IS NULL").selectExpr(
        "file_name AS source_file", "false AS withheld"
    )
    store.replace(records.filter("NOT overlong").drop("overlong"), sources)
    log.info(
        "Loaded %d files into %s: %s", exports.totals[0], store.root, observation.get
    )


def normalize_exports_strictly(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    delimiter: str = DEFAULT_DELIMITER,
    multiline: bool = False,
    aliases: Aliases = EXPORT_ALIASES,
    rules_path: str | None = None,
) -> DataFrame:
    """Normalize CSV exports on an all-or-nothing basis per file, and return each file's status.

    A file with any invalid record is marked ``failed``: its invalid records are quarantined and it has no
    output, even if a previous load wrote one. An ``unreadable`` file leaves existing data unchanged.
    """
    exports = _log_exports(
        find_exports(spark, input_path, delimiter, multiline=multiline)
    )
    headers = read_headers(exports)
    store = get_export_store(spark, output_path)
    records = _validate_records(exports, headers, aliases, rules_path)
    file_statuses = materialize(_compute_file_statuses(headers, records))
    for file in (
        file_statuses.filter("status != 'written'").hint("rebalance").toLocalIterator()
    ):
        log.warning(
            "Not written: %s, since %s",
            file.file_name,
            file.error or f"{file.n_invalid} records are invalid",
        )

    sources = file_statuses.filter("error IS NULL").selectExpr(
        "file_name AS source_file", "status = 'failed' AS withheld"
    )
    flagged_records = records.filter("NOT overlong").join(
        broadcast_if_small(sources), "source_file"
    )
    store.replace(
        flagged_records.filter("reasons != '' OR NOT withheld").drop(
            "overlong", "withheld"
        ),
        sources,
    )

    written_counts = (
        store.requests().groupBy("output_name").agg(expr("count(*) AS n_written"))
    )
    summary = file_statuses.join(written_counts, "output_name", "left").fillna(
        0, ["n_written"]
    )
    return summary.select(*file_statuses.drop("error").columns, "n_written")


def get_export_store(spark: SparkSession, path: str) -> SourceStore:
    """Return the store of normalized exports under ``path``."""
    return SourceStore(spark, path, NORMALIZED_EXPORT_SCHEMA)


def _write_normalized(
    requests: DataFrame, output_path: str, strict: bool
) -> NormalizationResult:
    valid_requests, quarantine_report = write_with_quarantine(
        requests, REQUEST_RULES, output_path, strict=strict
    )
    category_counts = dict(count_by_category(valid_requests).collect())
    log.info("Stored requests per category in %s: %s", output_path, category_counts)
    return NormalizationResult(valid_requests, quarantine_report, category_counts)


def _log_exports(exports: ExportFiles) -> ExportFiles:
    if not exports.totals[0]:
        log.warning("No CSV files found in %s", exports.folder)
    return exports


def _log_unreadable_files(headers: DataFrame) -> int:
    """Log each file that has an ``error`` and return the number of such files."""
    count = 0
    for file in headers.filter("error IS NOT NULL").hint("rebalance").toLocalIterator():
        log.warning("Can't read %s: %s", file.file_name, file.error)
        count += 1
    return count


def _read_rules(spark: SparkSession, rules_path: str | None) -> DataFrame | None:
    return spark.read.parquet(rules_path) if rules_path else None


def _validate_records(
    exports: ExportFiles, headers: DataFrame, aliases: Aliases, rules_path: str | None
) -> DataFrame:
    records = align_records(read_lines(exports, headers), headers, aliases)
    rules = _read_rules(headers.sparkSession, rules_path)
    return normalize_requests(records, {}, rules).withColumn(
        "reasons", reasons(REQUEST_RULES)
    )


def _record_count_columns() -> list[Column]:
    """Return aggregates counting parsed records, records skipped for too many fields, and invalid parsed records."""
    return [
        expr("count_if(NOT overlong) AS n_records"),
        expr("count_if(overlong) AS n_skipped"),
        expr("count_if(NOT overlong AND reasons != '') AS n_invalid"),
    ]


def _compute_file_statuses(headers: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy(expr("source_file AS file_name")).agg(
        *_record_count_columns()
    )
    status = "CASE WHEN headers IS NULL THEN 'unreadable' WHEN n_invalid > 0 THEN 'failed' ELSE 'written' END"
    return (
        headers.join(counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            f"{status} AS status",
            "n_records",
            "n_skipped",
            "n_invalid",
            "error",
        )
        .withColumn(
            "output_name", when(expr("status = 'written'"), output_name("file_name"))
        )
    )
