"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from civicspark.llm.rows import with_struct_fields

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 * 2**20


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of the text that contains each word


def with_arrow_columns(
    df: DataFrame, batch_fn: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``batch_fn`` to Arrow arrays of ``inputs``, without a shuffle.

    The first input must be a non-null string or binary column. Batches are sliced by its size in bytes.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0]):
                outputs = batch_fn(*(array[row_slice] for array in arrays))
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(outputs, arrow_type, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, type=arrow_type)

    return with_struct_fields(
        df, arrow_udf(process_batches, spark_type)(*inputs), spark_type.names
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of whole texts, each holding at most ``SLICE_BYTES`` plus one text."""
    if len(texts):
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
        )
        boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
        )


def broadcast_cached_loader[T](
    spark: SparkSession, build: Callable[[bytes], T], source: bytes
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a loader that tasks call to get the cached ``build(source)``.

    Python workers keep broadcast values between tasks, so the object and its caches are built only once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def load() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return load


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lines of all texts, and the index of the text that contains each line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens.flatten())
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        pc.list_parent_indices(tokens).to_numpy()[non_empty],
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode the distinct pairs from two arrays of 31-bit integers as zero-based codes, in order of first appearance."""
    return factorize_values(first.astype(np.int64) << 32 | second)


def factorize_values(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode distinct values as zero-based codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def mark_duplicates(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that repeat an earlier one. Codes must be numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
