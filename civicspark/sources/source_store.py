"""Normalized requests stored as one Parquet output per source file, so each can be overwritten independently.

::

    <root>/zone=requests/output_name=<stem>_normalized.parquet/
    <root>/zone=quarantine/output_name=<stem>_normalized.parquet/

Both zones are partitions of the same table, so valid and invalid rows are written in a single pass. If a redelivered
file has no rows for an existing output, that output is archived under ``<root>/_superseded``, which readers ignore.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicspark.session import materialize
from civicspark.sources import files
from civicspark.sources.file_tasks import flat_map_rows
from civicspark.sources.tables import read_table_or_empty, overwrite_partitions

REQUESTS = "requests"
QUARANTINE = "quarantine"
SUPERSEDED = "_superseded"

_EMPTY_FILE_NAME = "part-00000-empty.parquet"
_CSV_OUTPUT_SUFFIX = "_normalized.parquet"
# Other file names get a different suffix so the outputs of "june" and "june.csv" don't collide.
_OTHER_OUTPUT_SUFFIX = ".normalized.parquet"
# File systems that support directory renames; object stores don't.
_RENAME_CAPABLE_FILESYSTEMS = ("local", "hdfs")

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def output_name(source_col: str = "source_file") -> Column:
    """The name of a source's output: ``june.csv`` gives ``june_normalized.parquet``."""
    return expr(f"""
        IF(endswith({source_col}, '.csv'),
           left({source_col}, length({source_col}) - 4) || '{_CSV_OUTPUT_SUFFIX}',
           {source_col} || '{_OTHER_OUTPUT_SUFFIX}')""")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from ``path``, which is either a plain Parquet table or the root of a ``SourceStore``."""
    zone_path = f"{path}/zone={REQUESTS}"
    return spark.read.parquet(zone_path if files.exists(spark, zone_path) else path)


@dataclass(frozen=True)
class SourceStore:
    """Per-source outputs under ``root``. Each row has a ``source_file``, and invalid rows have ``reasons``."""

    spark: SparkSession
    root: str
    schema: StructType | str

    def requests(self) -> DataFrame:
        """Return the valid rows from all sources, with their ``output_name``."""
        return self._read(REQUESTS).drop("reasons")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows from all sources, with their ``reasons``."""
        return self._read(QUARANTINE)

    def counts(self, *keys: str) -> DataFrame:
        """Count the stored valid and quarantined rows, grouped by ``keys``."""
        df = self._read(REQUESTS).unionByName(self._read(QUARANTINE))
        return df.groupBy(*keys).agg(
            expr("count_if(reasons = '') AS n_valid"),
            expr("count_if(reasons != '') AS n_quarantined"),
        )

    def replace(self, df: DataFrame, sources: DataFrame) -> None:
        """Overwrite the outputs of ``sources`` with ``df``, leaving all other sources unchanged.

        ``sources`` has a ``source_file`` column and a ``withheld`` flag. A withheld source ends up with no output in
        the requests zone; every other source gets one, even if it is empty.
        """
        outputs = sources.select(
            explode(lit([REQUESTS, QUARANTINE])).alias("zone"),
            output_name().alias("name"),
            "withheld",
        ).selectExpr(
            "zone",
            "name",
            f"zone = '{REQUESTS}' AND NOT withheld AS required",
            "string(NULL) AS file",
        )
        if files.list_dir(self.spark, self.root):
            outputs = materialize(self._with_first_file(outputs))
        zone = expr(f"IF(reasons = '', '{REQUESTS}', '{QUARANTINE}')")
        routed_df = df.withColumns({"zone": zone, "output_name": output_name()})
        overwrite_partitions(routed_df, self.root, "zone", "output_name")

        # Dynamic partition overwrite skips outputs that received no rows, so they are now either stale or missing.
        is_stale_sql = (
            f"file = earlier_file AND NOT (required AND file = '{_EMPTY_FILE_NAME}')"
        )
        self._settle(
            self._with_first_file(outputs).where(
                f"{is_stale_sql} OR required AND file IS NULL"
            )
        )

    def _settle(self, skipped_outputs: DataFrame) -> None:
        """Archive stale outputs and write empty files where required. Runs on the executors to handle many outputs."""
        root = files.qualify_path(self.spark, self.root)
        load_id = uuid.uuid4().hex
        empty_parquet = self._empty_file()

        def reconcile(output: dict) -> Iterator[dict]:
            partition_dir = _partition_dir(output["zone"], output["name"])
            content = empty_parquet if output["required"] else None
            archive_output(
                *files.resolve_arrow_path(root),
                partition_dir,
                output["file"],
                load_id,
                content,
            )
            yield output

        flat_map_rows(
            skipped_outputs.hint("rebalance"), reconcile, "name string"
        ).write.save(format="noop", mode="append")

    def _with_first_file(self, outputs: DataFrame) -> DataFrame:
        """Set ``file`` to each output's first part file, moving the previous value to ``earlier_file``."""
        root = files.qualify_path(self.spark, self.root)

        def find_first_file(output: dict) -> Iterator[dict]:
            fs, fs_path = files.resolve_arrow_path(root)
            selector = FileSelector(
                f"{fs_path}/{_partition_dir(output['zone'], output['name'])}",
                allow_not_found=True,
            )
            names = (file_info.base_name for file_info in fs.get_file_info(selector))
            first_file = min(
                (name for name in names if name.startswith("part-")), default=None
            )
            yield output | {"earlier_file": output["file"], "file": first_file}

        schema = "zone string, name string, required boolean, earlier_file string, file string"
        return flat_map_rows(outputs, find_first_file, schema)

    def _empty_file(self) -> bytes:
        buffer = io.BytesIO()
        schema = self.spark.read.schema(self.schema).parquet().schema
        pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
        return buffer.getvalue()

    def _read(self, zone: str) -> DataFrame:
        df = read_table_or_empty(self.spark, f"{self.root}/zone={zone}", self.schema)
        return (
            df
            if "output_name" in df.columns
            else df.withColumn("output_name", output_name())
        )


def archive_output(
    fs: FileSystem,
    root: str,
    partition_dir: str,
    old_file: str | None,
    load_id: str,
    empty_parquet: bytes | None,
) -> None:
    """Archive an output that still contains ``old_file``, and write ``empty_parquet`` in its place if provided.

    Safe to retry after a task failure at any point: ``old_file`` is moved last, and the new file appears atomically.
    """
    output_dir = f"{root}/{partition_dir}"
    archive_dir = f"{root}/{SUPERSEDED}/{load_id}/{partition_dir}"
    if old_file and fs.get_file_info(f"{output_dir}/{old_file}").is_file:
        if fs.type_name in _RENAME_CAPABLE_FILESYSTEMS:
            fs.create_dir(archive_dir.rpartition("/")[0])
            fs.move(output_dir, archive_dir)
        else:
            fs.create_dir(archive_dir)
            names = {
                file_info.base_name
                for file_info in fs.get_file_info(FileSelector(output_dir))
            }
            for name in (*(names - {old_file}), old_file):
                fs.move(f"{output_dir}/{name}", f"{archive_dir}/{name}")
    if empty_parquet:
        fs.create_dir(output_dir)
        with fs.open_output_stream(
            temp_path := f"{output_dir}/.{uuid.uuid4().hex}"
        ) as file:
            file.write(empty_parquet)
        fs.move(temp_path, f"{output_dir}/{_EMPTY_FILE_NAME}")


def _partition_dir(zone: str, name: str) -> str:
    encoded = _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
    return f"zone={zone}/output_name={encoded}"
