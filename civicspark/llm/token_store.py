"""Binary storage for a corpus as a single stream of token ids, with random access to any token.

Each task writes one range partition of the sorted documents to a file of segments. A segment holds whole documents:

    MAGIC | n_docs | number of non-null ids | document ids | document end offsets | tokens, encoded with ``dac``

Numbers are little-endian 64-bit integers. The ``segments`` Parquet table next to the files is their manifest, and is
committed by the job that writes them. Each task attempt uses a unique file name, so orphaned files from a lost
executor are never listed in the manifest or read. Files are accessed through PyArrow filesystems.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, count

from civicspark.llm import dac
from civicspark.llm.batches import broadcast_cached_loader, iter_slices
from civicspark.llm.pretrained import PretrainedTokenizer
from civicspark.llm.rows import select_keyed_texts
from civicspark.llm.vocabularies import read_vocabulary
from civicspark.sources import files

MAGIC = b"TOKDAC01"
SEGMENT_TOKENS = 2**21

_HEADER_BYTES = len(MAGIC) + 16
_SEGMENTS_SCHEMA = "part int, file string, offset long, start_in_part long, n_tokens long, n_docs long, n_bytes long"
_TOKENS_PER_TASK = 2**25


class _DocumentBatch(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text is stored as ``end_id`` alone. Null ids sort last, rows with the same id are ordered by text
    hash, and duplicate rows are kept. Other columns are ignored, and empty input produces an empty store. An existing
    store is never overwritten. Use ``by_word`` for tokenizers that drop whitespace; see ``PretrainedTokenizer``.
    """
    spark = docs.sparkSession
    files.make_dir(spark, path)
    store_dir = files.qualify_path(spark, path)
    get_tokenizer = broadcast_cached_loader(
        spark, PretrainedTokenizer, read_vocabulary(tokenizer_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentBatch]:
        for batch in batches:
            encode = (
                get_tokenizer().encode_by_word if by_word else get_tokenizer().encode
            )
            for row_slice in iter_slices(batch["text"]):
                tokens, lengths = encode(batch["text"][row_slice])
                yield _DocumentBatch(
                    batch["doc_id"][row_slice],
                    lengths + 1,
                    np.insert(tokens, np.cumsum(lengths), end_id),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            store_dir,
            TaskContext.get().partitionId(),
            _batch_by_token_count(encode_batches(batches), segment_tokens),
        )

    sorted_docs = select_keyed_texts(docs).orderBy(
        asc_nulls_last("doc_id"), "text_hash"
    )
    sorted_docs.mapInArrow(write_partition, _SEGMENTS_SCHEMA).write.parquet(
        f"{store_dir}/segments"
    )


def list_segments(spark: SparkSession, path: str) -> DataFrame:
    """Return a store's segments with their global token offset, ``start``. Collects only one total per file."""
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(
        files.escape_glob(f"{path}/segments")
    )
    totals = sorted(segments.groupBy("part").sum("n_tokens").collect())
    offsets = [*accumulate((total for _, total in totals), initial=0)][:-1]
    partition_offsets = pa.table(
        {
            "part": pa.array([partition_id for partition_id, _ in totals], "int32"),
            "before": pa.array(offsets, "int64"),
        }
    )
    joined = segments.join(broadcast(spark.createDataFrame(partition_offsets)), "part")
    return joined.selectExpr(
        "file",
        "offset",
        "before + start_in_part AS start",
        "n_tokens",
        "n_docs",
        "n_bytes",
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids``, including the end id.

    ``token_ids`` is a binary value of packed little-endian unsigned 32-bit integers.
    """
    store_dir = files.qualify_path(spark, path)
    segments = list_segments(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            with _open(store_dir, segment["file"]) as file:
                reader = pa.BufferReader(
                    file.read_at(segment["n_bytes"], segment["offset"])
                )
            doc_ids, lengths, tokens = _read_segment(reader.read_at)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            buffers = [
                None,
                pa.py_buffer(4 * bounds),
                pa.py_buffer(tokens.astype("<u4", copy=False)),
            ]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary())
            starts = segment["start"] + bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "token_ids": packed,
                }
            )

    n_segments, n_tokens = segments.agg(count("*"), F.sum("n_tokens")).first()
    n_partitions = min(
        n_segments,
        max(spark.sparkContext.defaultParallelism, (n_tokens or 0) // _TOKENS_PER_TASK),
    )
    return segments.repartition(n_partitions or 1).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the ``token_id`` at each distinct zero-based ``position``, reading only a few bytes per token.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    store_dir = files.qualify_path(spark, path)
    bins_expr = f"explode(sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS})) AS bin"
    distinct_positions = positions.selectExpr("bigint(position) AS position").distinct()
    position_segments = (
        distinct_positions.selectExpr(
            "position", f"position DIV {SEGMENT_TOKENS} AS bin"
        )
        .join(list_segments(spark, path).selectExpr("*", bins_expr), "bin")
        .filter("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
    )

    def read_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = []
            by_segment = groupby(
                batch.to_pylist(),
                lambda row: (row["file"], row["offset"], row["n_docs"]),
            )
            for (filename, offset, n_docs), rows in by_segment:
                with _open(store_dir, filename) as file:
                    reader = dac.DacReader(
                        file.read_at, offset + _HEADER_BYTES + 16 * n_docs
                    )
                    token_ids += [
                        reader.read(row["position"] - row["start"])[0] for row in rows
                    ]
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": np.array(token_ids, np.int64),
                }
            )

    return position_segments.mapInArrow(read_token_ids, "position long, token_id long")


def _batch_by_token_count(
    doc_batches: Iterable[_DocumentBatch], min_tokens: int
) -> Iterator[list[_DocumentBatch]]:
    """Yield groups of document batches with at least ``min_tokens`` tokens. The last group may be smaller."""
    buffer: list[_DocumentBatch] = []
    for doc_batch in doc_batches:
        buffer.append(doc_batch)
        if sum(len(doc_batch.tokens) for doc_batch in buffer) >= min_tokens:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _write_file(
    store_dir: str, partition_id: int, segments: Iterator[list[_DocumentBatch]]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's segments, if any, and yield their manifest entries once the file is complete."""
    if (doc_batches := next(segments, None)) is None:
        return
    filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    filesystem, file_path = files.resolve_arrow_path(f"{store_dir}/{filename}")
    manifest, start = [], 0
    with filesystem.open_output_stream(file_path) as file:
        while doc_batches:
            doc_ids, lengths, tokens = zip(*doc_batches, strict=True)
            segment = _DocumentBatch(
                pa.concat_arrays(doc_ids),
                np.concatenate(lengths),
                np.concatenate(tokens),
            )
            entry = {
                "part": np.int32(partition_id),
                "file": filename,
                "offset": file.tell(),
                "start_in_part": start,
            }
            sizes = {"n_tokens": len(segment.tokens), "n_docs": len(segment.lengths)}
            manifest.append(
                entry | sizes | {"n_bytes": file.write(_serialize_segment(segment))}
            )
            start += len(segment.tokens)
            doc_batches = next(segments, None)
    yield pa.RecordBatch.from_pylist(manifest)


def _serialize_segment(segment: _DocumentBatch) -> bytes:
    doc_ids, lengths, tokens = segment
    counts = [len(doc_ids), len(doc_ids) - doc_ids.null_count]
    index = np.concatenate(
        [counts, doc_ids.fill_null(0).to_numpy(), np.cumsum(lengths)]
    )
    return MAGIC + index.astype("<i8").tobytes() + dac.encode(tokens)


def _read_segment(read_at: dac.ReadAt) -> _DocumentBatch:
    if read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a segment of a token store")
    n_docs, n_non_null_ids = dac.read_integers(read_at, 2, len(MAGIC)).tolist()
    doc_ids, end_offsets = dac.read_integers(
        read_at, 2 * n_docs, _HEADER_BYTES
    ).reshape(2, -1)
    tokens = dac.DacReader(read_at, _HEADER_BYTES + 16 * n_docs).read(
        0, int(end_offsets[-1])
    )
    return _DocumentBatch(
        pa.array(doc_ids, mask=np.arange(n_docs) >= n_non_null_ids),
        np.diff(end_offsets, prepend=0),
        tokens,
    )


def _open(store_dir: str, filename: str) -> pa.NativeFile:
    filesystem, file_path = files.resolve_arrow_path(f"{store_dir}/{filename}")
    return filesystem.open_input_file(file_path)
