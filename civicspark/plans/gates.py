"""Data quality gates: quarantine invalid rows with their reasons, log violations, and optionally fail the job."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from civicspark.operators.quality import (
    DataQualityError,
    Rules,
    filter_valid_rows,
    filter_invalid_rows,
)
from civicspark.session import run_concurrently
from civicspark.sources.tables import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """The persisted quarantine table, its row count, and the violation count per rule."""

    quarantined: DataFrame
    n_rejected: int
    violations: dict[str, int]


def get_quarantine_path(output_path: str) -> str:
    """Return the quarantine path for the table at ``output_path``."""
    return output_path.rstrip("/").removesuffix(".parquet") + "_quarantine"


def quarantine(
    df: DataFrame, rules: Rules, path: str, *, strict: bool = False
) -> QuarantineReport:
    """Overwrite the table at ``path`` with the rows that violate a rule. If ``strict``, raise if there are any."""
    quarantined = overwrite_table(filter_invalid_rows(df, rules), path)
    # At most one row per combination of rules, so safe to collect.
    counts_by_reasons = dict(quarantined.groupBy("reasons").count().collect())
    violations = Counter(dict.fromkeys(rules, 0))
    for failed_rules, count in counts_by_reasons.items():
        violations.update(dict.fromkeys(failed_rules.split(","), count))

    report = QuarantineReport(
        quarantined, sum(counts_by_reasons.values()), dict(violations)
    )
    log.info(
        "Quarantined %d rows in %s; violations per rule: %s",
        report.n_rejected,
        path,
        report.violations,
    )
    if strict and report.n_rejected:
        raise DataQualityError(
            f"validation failed for {report.n_rejected} rows, which are listed in {path}"
        )
    return report


def write_with_quarantine(
    df: DataFrame,
    rules: Rules,
    output_path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda valid_df: valid_df,
    *,
    strict: bool = False,
) -> tuple[DataFrame, QuarantineReport]:
    """Overwrite a table with the valid rows after applying ``transform``, and its quarantine with the invalid rows.

    If ``strict``, any invalid row fails the job before the output table is modified.
    """

    def write_invalid() -> QuarantineReport:
        return quarantine(df, rules, get_quarantine_path(output_path), strict=strict)

    def write_valid() -> DataFrame:
        return overwrite_table(transform(filter_valid_rows(df, rules)), output_path)

    report, output_df = (
        (write_invalid(), write_valid())
        if strict
        else run_concurrently(df.sparkSession, write_invalid, write_valid)
    )
    return output_df, report
