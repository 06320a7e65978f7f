"""Work on many files, done by the executors instead of file by file in the submitting process."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def flat_map_rows(
    rows: DataFrame, visit: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """The rows that ``visit`` gives for each row of a table of files, folders or byte ranges.

    Keys outside ``schema`` are ignored, and absent ones are null. A task may be repeated, and with it the visit.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def visit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in visit(row)
        )
        for some in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

    return rows.mapInArrow(visit_all, fields)
