"""A partitioned Parquet table with upserts and crash recovery.

An upsert rewrites only the affected partitions. Overwriting partitions is not atomic, so the new data is
first staged in full under ``_pending``. If the job fails during the overwrite, the next upsert completes it
from the staged copy. The table itself remains plain Parquet. Concurrent writers are not supported.

Bucketed tables derive their bucket layout from the initial load and store it in ``_layout.json``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, lit, pmod, signum
from pyspark.sql.types import StructType

from civicspark.session import cached
from civicspark.sources import files
from civicspark.sources.tables import read_table_or_empty, overwrite_partitions

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

MIN_BUCKETS = 16


def compute_bucket_count(n_rows: int) -> int:
    """Return a bucket count that scales with ``sqrt(n_rows)``: a billion rows get about 4,000 buckets of 250,000."""
    return max(MIN_BUCKETS, math.ceil(math.sqrt(n_rows) / 8))


def upsert_by_key(key_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that replaces existing rows with matching keys and inserts the rest."""
    return lambda existing, changes: existing.join(
        changes, list(key_columns), "left_anti"
    ).unionByName(changes)


@dataclass(frozen=True)
class MergeTable:
    """A Parquet table at ``path``. The ``partition`` column must be in the schema, non-null and low-cardinality."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. The result is empty before the first upsert."""
        df = read_table_or_empty(self.spark, self.path, self.schema)
        return (
            df
            if partitions is None
            else df.filter(self._partition_text.isin(list(partitions)))
        )

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings, without scanning any data."""
        prefix = f"{self.partition}="
        names = files.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def id_bucket(self, column: str, changes: DataFrame) -> Column:
        """Return a partition column that buckets IDs by range, so changes to recent IDs touch few buckets.

        Ranges have roughly equal width near the IDs of the initial load and widen farther out, so neither outlier IDs
        nor a small initial load can produce an excessive number of buckets.
        """

        def compute_layout() -> dict | None:
            quantiles_sql = (
                f"percentile_approx(double({column}), array(0.05, 0.5, 0.95))"
            )
            n_rows, quantiles = changes.selectExpr("count(*)", quantiles_sql).collect()[
                0
            ]
            if not n_rows:
                return None
            (p05, median, p95), n_buckets = quantiles, compute_bucket_count(n_rows)
            return {
                "middle": median,
                "width": max((p95 - p05) / n_buckets, 1.0),
                "even_buckets": 2 * n_buckets,
            }

        layout = self._layout(compute_layout) or {
            "middle": 0.0,
            "width": 1.0,
            "even_buckets": 1,
        }
        scaled_offset = (col(column).cast("double") - layout["middle"]) / layout[
            "width"
        ]
        distance = layout["even_buckets"] * asinh(
            F.abs(scaled_offset) / layout["even_buckets"]
        )
        return floor(signum(scaled_offset) * distance).cast("int")

    def hash_bucket(self, columns: Sequence[str], changes: DataFrame) -> Column:
        """Return a partition column that buckets rows by the hash of ``columns``."""

        def compute_layout() -> dict | None:
            return (
                {"buckets": compute_bucket_count(n_rows)}
                if (n_rows := changes.count())
                else None
            )

        return pmod(
            F.hash(*columns),
            lit((self._layout(compute_layout) or {"buckets": 1})["buckets"]),
        )

    def upsert(self, changes: DataFrame, merge_fn: MergeFunction) -> list[str]:
        """Overwrite the affected partitions with ``merge_fn(existing, changes)`` and return their partition values.

        ``merge_fn`` must be idempotent, so that an upsert with an unknown outcome can be safely
        retried with the same changes.
        """
        self._finish_interrupted()
        if not self.partitions():
            self._publish(
                merge_fn(self.read([]), changes).hint("rebalance", self.partition)
            )
            return self.partitions()
        with cached(changes):
            affected_partitions = [
                row[0]
                for row in changes.select(self._partition_text).distinct().collect()
            ]
            if affected_partitions:
                self._replace(merge_fn(self.read(affected_partitions), changes))
        return affected_partitions

    @property
    def _partition_text(self) -> Column:
        return col(self.partition).cast("string")

    def _layout(self, compute_layout: Callable[[], dict | None]) -> dict | None:
        """Load the bucket layout, or compute and save it for a new table. Return None for an empty initial load."""
        path = f"{self.path}/_layout.json"
        if files.exists(self.spark, path):
            return json.loads(files.read_text(self.spark, path))
        if self.partitions():
            raise FileNotFoundError(
                f"{path} is missing, so it is unknown where rows belong; rebuild the table"
            )
        if layout := compute_layout():
            files.write_text(self.spark, f"{path}.part", json.dumps(layout))
            files.move(self.spark, f"{path}.part", path)
        return layout

    def _replace(self, merged_df: DataFrame) -> None:
        with files.staging_folder(self.spark, f"{self.path}/_pending") as pending_dir:
            merged_df.hint("rebalance", self.partition).write.mode("append").parquet(
                pending_dir
            )
            files.write_text(self.spark, f"{pending_dir}/_COMPLETE")
            self._publish_pending(pending_dir)

    def _finish_interrupted(self) -> None:
        for name in files.list_dir(self.spark, f"{self.path}/_pending"):
            pending_dir = f"{self.path}/_pending/{name}"
            if files.exists(self.spark, f"{pending_dir}/_COMPLETE"):
                self._publish_pending(pending_dir)

    def _publish_pending(self, pending_dir: str) -> None:
        self._publish(self.spark.read.schema(self.schema).parquet(pending_dir))
        files.move(self.spark, f"{pending_dir}/_COMPLETE", f"{pending_dir}/_PUBLISHED")

    def _publish(self, df: DataFrame) -> None:
        overwrite_partitions(df, self.path, self.partition)
