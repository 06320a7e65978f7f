"""Stream new files from a directory and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Watch:
    """An input directory and the settings for streaming from it. Files must be added atomically.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available data and stops. The
    number of shuffle and state ``partitions`` defaults to the core count and is fixed when the query first starts.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int = 1000
    partitions: int | None = None

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        # The default maxFileAge would skip files modified more than a week before the newest file.
        return spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def parquet_rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the directory's Parquet files."""
        return self.reader(spark, schema).parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_path: str,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

        The checkpoint is stored under the output path, so the checkpoint and the output are always reset together.
        """
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A query copies the session config on start, so the original value can be restored right afterwards.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            self.partitions or spark.sparkContext.defaultParallelism,
        )
        try:
            return writer.start(checkpointLocation=f"{output_path}/_progress")
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
