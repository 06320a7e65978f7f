"""Ingest and normalize CSV exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicspark.plans.normalization import get_export_store, load_exports
from civicspark.session import materialize
from civicspark.sources import files
from civicspark.sources.exports import DEFAULT_FILE_PATTERN, ExportFiles
from civicspark.streaming.arrivals import arriving_files
from civicspark.streaming.watch import Watch


def stream_exports(
    spark: SparkSession, watch: Watch, output_path: str
) -> StreamingQuery:
    """Load each new export's valid rows into the request table and quarantine its invalid rows.

    The stream contains only the listing of new files. Each delivery is then loaded by the batch job, which parses
    every file with its own header and splits large files. A replayed batch overwrites its own outputs.
    """
    source_uri = files.qualify_path(spark, watch.folder)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        listing_df = materialize(batch_df)
        start_id, end_id = listing_df.selectExpr(
            "nvl(min(delivery), 0)", "nvl(max(delivery) + 1, 0)"
        ).collect()[0]
        for delivery_id in range(start_id, end_id):
            load_exports(
                ExportFiles(source_uri, listing_df.filter(f"delivery = {delivery_id}")),
                get_export_store(spark, output_path),
            )

    return watch.start(
        arriving_files(spark, watch, DEFAULT_FILE_PATTERN, f"{output_path}/_arrivals"),
        process_batch,
        output_path,
    )
