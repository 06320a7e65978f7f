"""Streaming source that emits the names of new files in a directory, including hidden files.

Spark's built-in file source ignores names that begin with ``_`` or ``.``. Like that source, this one records new files
in a metadata log of numbered deliveries, so a replayed batch gets the same files. The offset is the log's entry count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from civicspark.sources import files
from civicspark.sources.exports import LISTING_SCHEMA, list_matching_files
from civicspark.streaming.watch import Watch


def arriving_files(
    spark: SparkSession, source: Watch, pattern: str, log_path: str
) -> DataFrame:
    """Stream each matching file once, with a ``delivery`` ID shared by at most ``files_per_batch`` files."""
    files.require_paths(spark, source.folder)
    files.make_dir(spark, log_path)
    # Without this, an availableNow query would terminate right after replaying an interrupted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(_FileArrivalDataSource)
    source_uri = files.qualify_path(spark, source.folder)
    log_uri = files.qualify_path(spark, log_path)
    reader = spark.readStream.format(_FileArrivalDataSource.name())
    return reader.load(
        folder=source_uri,
        log=log_uri,
        pattern=pattern,
        files_per_delivery=source.files_per_batch,
    )


class _FileArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arriving_files"

    def schema(self) -> str:
        return f"delivery bigint, {LISTING_SCHEMA}"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileArrivalStreamReader(self.options)


class _FileArrivalStreamReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._options = options
        self._system, self._log = files.resolve_arrow_path(options["log"])
        self._seen: set[str] = set()
        self._length = 0

    def initialOffset(self) -> dict:
        return {"deliveries": 0}

    def latestOffset(self) -> dict:
        while self._system.get_file_info(self._entry(self._length)).is_file:
            self._note(self._files_of(self._length))
        listed_files = list_matching_files(
            self._options["folder"], self._options["pattern"]
        )
        new_files = [
            file for file in listed_files if file["file_name"] not in self._seen
        ]
        for delivery in batched(new_files, int(self._options["files_per_delivery"])):
            entry_path = self._entry(self._length)
            with self._system.open_output_stream(f"{entry_path}.part") as stream:
                stream.write(json.dumps(delivery).encode())
            self._system.move(f"{entry_path}.part", entry_path)
            self._note(delivery)
        return {"deliveries": self._length}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(delivery_id)
            for delivery_id in range(start["deliveries"], end["deliveries"])
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            (partition.value, file["file_name"], file["n_bytes"])
            for file in self._files_of(partition.value)
        )

    def _note(self, delivery: list[dict] | tuple[dict, ...]) -> None:
        self._seen.update(file["file_name"] for file in delivery)
        self._length += 1

    def _files_of(self, delivery_id: int) -> list[dict]:
        with self._system.open_input_stream(self._entry(delivery_id)) as stream:
            return json.loads(stream.read())

    def _entry(self, delivery_id: int) -> str:
        return f"{self._log}/{delivery_id}.json"
