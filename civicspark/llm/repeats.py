"""Hash-based deduplication of lines and passages across a corpus.

Each line is normalised to its lower-case words and hashed. Digests are grouped across the corpus, the occurrence with
the smallest id and offset is kept, and the rest are marked as duplicates. Only digests and word positions are grouped,
in one shuffle, and only recurring ones are stored. Each batch of texts sends at most two occurrences to a group, so
even a line that appears in a third of all documents causes no skew.

A passage pasted into the middle of a line changes that line's digest. Every previously seen window of ``WINDOW_WORDS``
words is therefore marked too, which covers a duplicate passage from its first word to its last.

Most windows are not hashed individually. A window's seed is its n-gram with the lowest hash (winnowing; Schleimer,
Wilkerson and Aiken, 2003), so equal windows have equal seeds. Adjacent windows that share a seed form a chunk. If all
chunks of a seed are equal, their windows are duplicates exactly where the chunks are. Only the remaining chunks are
compared window by window. A "unit" is any span being compared: a line, a chunk or a window.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from civicspark.functions.reuse import compute_once
from civicspark.llm import batches
from civicspark.llm.rows import (
    DOCUMENT_KEY,
    select_keyed_texts,
    small_side,
    text_or_empty,
    join_findings,
)
from civicspark.operators.joins import join_null_safe
from civicspark.session import releasing_shuffles, create_scratch_dir
from civicspark.sources.tables import overwrite_table

WINDOW_WORDS = 32
# Maximum number of windows per chunk. Affects performance only, not the results.
CHUNK_STRIDE = 20

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_SEED_WORDS = WINDOW_WORDS - CHUNK_STRIDE + 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LINE, _PASSAGE = range(2)
# A shuffled column takes eight bytes regardless of type, so these fields are bit-packed into the ``packed`` column.
# Values are (bit offset, width). The word count of any Spark string fits in 30 bits.
_PACKED_BIT_FIELDS = {
    "n_words": (0, 30),
    "ends_text": (30, 1),
    "again": (31, 1),
    "follows": (32, 1),
    "followed": (33, 1),
    "first_word": (34, 30),
}
_UNITS_SCHEMA = "doc_id long, text_hash long, seed long, digest long, packed long"
_RESULT_SCHEMA = "text string, removed_spans array<struct<start: long, end: long>>, n_removed_words long, n_removed_chars long"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = WINDOW_WORDS, within_lines: bool = True
) -> DataFrame:
    """Remove spans of each ``text`` that occur earlier in the same text or in a document with a smaller id.

    Adjacent duplicates are merged, then removed with their trailing whitespace if they total at least ``min_words``
    words. Shorter spans are kept, since short lines recur by chance, unless they are the whole text; ``min_words=1``
    removes every duplicate line. If ``within_lines`` is false, only whole lines are compared. Adds ``removed_spans``
    (end-exclusive code point offsets into the original text), ``n_removed_words`` and ``n_removed_chars``.

    No rows are dropped, even if their text ends up empty. Null texts become empty strings, and null ids sort last.
    Rows with the same id are not deduplicated against each other, so duplicate rows get the same result.
    """
    joined, runs_col = join_findings(
        docs,
        _materialize_lookup(
            _merge_into_runs(find_duplicate_units(docs, within_lines), min_words)
        ),
    )

    def compute(texts: pa.Array, runs: pa.Array) -> list:
        return [
            *zip(*map(_remove_runs, texts.to_pylist(), runs.to_pylist()), strict=True)
        ]

    return batches.with_arrow_columns(
        joined, compute, _RESULT_SCHEMA, text_or_empty(), col(runs_col)
    ).drop(runs_col)


def find_duplicate_units(docs: DataFrame, within_lines: bool = True) -> DataFrame:
    """Return every unit except the first occurrence of each digest.

    The columns are ``DOCUMENT_KEY``, ``first_word``, ``n_words``, ``first_doc_id`` and ``ends_text``, which flags units
    that contain their document's last word. If a seed's chunks differ, their windows are used as the units instead.

    Digests are 64-bit, so among a trillion distinct units about one in twenty million has a hash collision.
    """
    texts = select_keyed_texts(docs)
    units = _find_candidate_units(
        texts, partial(_extract_units, within_lines=within_lines)
    )
    if not within_lines:
        return _exclude_first_occurrences(units)
    joined, ranges_col = join_findings(
        texts, _materialize_lookup(_collect_window_starts(units.filter("differ")))
    )
    pending = joined.withColumnRenamed(ranges_col, "stretches").filter(
        "stretches IS NOT NULL"
    )
    return _exclude_first_occurrences(units.filter("NOT differ")).unionByName(
        _exclude_first_occurrences(_find_candidate_units(pending, _extract_windows))
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result and release its shuffle files so disk usage doesn't accumulate."""
    with releasing_shuffles(df.sparkSession):
        return overwrite_table(df, create_scratch_dir(df.sparkSession, "repeats"))


def _materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, mark it for broadcast if it is small, and release its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return small_side(_materialize(df))


def _find_candidate_units(
    texts: DataFrame, extract_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Return the units whose seed recurs, with the seed's ``first_doc_id`` and whether its units ``differ``.

    To avoid skew, units flagged ``follows`` are salted by document key, then take both values from their leaders.
    """

    def extract_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.iter_slices(batch["text"]):
                yield from extract_fn(batch[row_slice])

    seed_window = Window.partitionBy(
        "seed",
        when(_unpack_field("follows"), F.hash(*DOCUMENT_KEY).bitwiseOR(1)).otherwise(0),
    )
    with_stats = texts.mapInArrow(extract_partition, _UNITS_SCHEMA).withColumns(
        {
            "n": count("*").over(seed_window),
            "first_doc_id": F.min("doc_id").over(seed_window),
            "differ": F.min("digest").over(seed_window)
            != F.max("digest").over(seed_window),
        }
    )
    unpacked = with_stats.withColumns(
        {name: _unpack_field(name) for name in _PACKED_BIT_FIELDS}
    )
    candidates = _materialize(
        unpacked.filter("n > 1 OR follows OR followed").drop("n", "digest", "packed")
    )
    stat_cols = ["first_doc_id", "differ"]
    leader_stats = candidates.filter("followed").select("seed", *stat_cols).distinct()
    followers = join_null_safe(
        candidates.filter("follows").drop(*stat_cols), leader_stats, ["seed"]
    )
    return candidates.filter("NOT follows").unionByName(followers)


def _unpack_field(name: str) -> Column:
    bit_offset, width = _PACKED_BIT_FIELDS[name]
    value = shiftrightunsigned("packed", bit_offset).bitwiseAND(2**width - 1)
    return value.cast("boolean" if width == 1 else "int")


def _exclude_first_occurrences(units: DataFrame) -> DataFrame:
    duplicates = units.filter("again OR NOT doc_id <=> first_doc_id")
    return duplicates.select(
        *DOCUMENT_KEY, "first_word", "n_words", "ends_text", "first_doc_id"
    )


def _collect_window_starts(chunks: DataFrame) -> DataFrame:
    """For each document in ``chunks``, collect the ``runs`` of word offsets at which the chunks' windows start."""
    starts = chunks.withColumn("n_words", col("n_words") - WINDOW_WORDS + 1)
    return _merge_into_runs(starts.filter("n_words > 0"), min_words=1)


def _extract_units(
    batch: pa.RecordBatch, within_lines: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a batch of documents and, if ``within_lines`` is true, their chunks."""
    word_hashes, line_indices, doc_indices = _hash_words(batch["text"])
    starts = np.flatnonzero(np.diff(line_indices, prepend=-1))
    yield _build_unit_batch(
        batch,
        word_hashes,
        doc_indices,
        _LINE,
        starts,
        np.diff(starts, append=len(word_hashes)),
    )
    if within_lines and len(word_hashes) >= WINDOW_WORDS:
        yield _build_unit_batch(
            batch,
            word_hashes,
            doc_indices,
            _PASSAGE,
            *_split_into_chunks(word_hashes, doc_indices),
        )


def _extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield every window that starts within ``stretches``, each document's sorted ``[first, end)`` word ranges."""
    word_hashes, _, doc_indices = _hash_words(batch["text"])
    range_starts, range_ends = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    counts = range_ends - range_starts
    range_ends = range_ends + np.searchsorted(
        doc_indices, pc.list_parent_indices(batch["stretches"]).to_numpy()
    )
    starts = np.repeat(range_ends - np.cumsum(counts), counts) + np.arange(counts.sum())
    yield _build_unit_batch(
        batch,
        word_hashes,
        doc_indices,
        _PASSAGE,
        starts,
        np.full(len(starts), WINDOW_WORDS),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, line index and document index of each lower-cased word."""
    lines, line_to_doc = batches.split_lines(texts)
    vocabulary, codes, line_indices = batches.split_words(lines)
    lowercased = batches.to_bytes_list(pc.utf8_lower(vocabulary))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), "<u8", len(lowercased)
    )[codes]
    return word_hashes, line_indices, line_to_doc[line_indices]


def _build_unit_batch(
    batch: pa.RecordBatch,
    word_hashes: np.ndarray,
    doc_indices: np.ndarray,
    kind: int,
    starts: np.ndarray,
    lengths: np.ndarray,
    seeds: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a record batch of units of one ``kind``. ``again`` flags units already seen in the same document.

    The kind is part of the digest; otherwise a chunk that spans exactly one line would count as a duplicate of that
    line. If ``seeds`` is omitted, the digest is used as the seed and zeroed so that it isn't shuffled twice.
    """
    hash_bytes = word_hashes.tobytes()
    bounds = zip((8 * starts).tolist(), (8 * (starts + lengths)).tolist(), strict=True)
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(hash_bytes[start:end], kind)
            for start, end in bounds
        ],
        np.uint64,
    )
    unit_doc_indices = doc_indices[starts]
    if seeds is None:
        seeds, digests = digests, np.zeros_like(digests)
    is_follower, has_followers = _mark_followers_and_leaders(
        seeds, digests, pc.rank(batch["doc_id"]).to_numpy()[unit_doc_indices]
    )
    fields = {
        "n_words": lengths,
        "ends_text": starts + lengths
        == np.searchsorted(doc_indices, unit_doc_indices, "right"),
        "again": batches.mark_duplicates(
            batches.factorize_pairs(
                unit_doc_indices, batches.factorize_values(seeds ^ digests)
            )
        ),
        "follows": is_follower,
        "followed": has_followers,
        "first_word": starts - np.searchsorted(doc_indices, unit_doc_indices),
    }
    return pa.record_batch(
        {
            **{name: batch[name].take(unit_doc_indices) for name in DOCUMENT_KEY},
            "seed": seeds.view(np.int64),
            "digest": digests.view(np.int64),
            "packed": sum(
                fields[name].astype(np.int64) << bit_offset
                for name, (bit_offset, _) in _PACKED_BIT_FIELDS.items()
            ),
        }
    )


def _mark_followers_and_leaders(
    seeds: np.ndarray, digests: np.ndarray, id_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of a batch's followers (non-leaders) and of the first leader of each seed that has followers.

    A seed's leaders are the unit with the smallest id and, if there is one, a unit with a different digest. These two
    are enough to represent all of the seed's units from this batch in the corpus-wide aggregation.
    """
    codes = batches.factorize_values(seeds)
    id_order = np.argsort(id_ranks, kind="stable")
    first_leaders = id_order[np.unique(codes[id_order], return_index=True)[1]]
    mismatches = np.flatnonzero(digests != digests[first_leaders[codes]])
    is_follower = np.ones(len(seeds), bool)
    has_followers = np.zeros(len(seeds), bool)
    is_follower[first_leaders] = is_follower[
        mismatches[np.unique(codes[mismatches], return_index=True)[1]]
    ] = False
    has_followers[first_leaders[codes[is_follower]]] = True
    return is_follower, has_followers


def _split_into_chunks(
    word_hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and seed of each chunk. Every window of a document belongs to exactly one chunk."""
    ngram_hashes = np.zeros(len(word_hashes) - _SEED_WORDS + 1, np.uint64)
    for offset in range(_SEED_WORDS):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going to the leftmost.
    scores = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    window_starts = np.flatnonzero(
        doc_indices[: 1 - WINDOW_WORDS] == doc_indices[WINDOW_WORDS - 1 :]
    )
    seed_positions = (_sliding_minimum(scores)[window_starts] & 0xFFFFFFFF).astype(
        np.int64
    )
    boundaries = np.flatnonzero(np.diff(seed_positions, prepend=-1))
    return (
        window_starts[boundaries],
        np.diff(boundaries, append=len(window_starts)) + WINDOW_WORDS - 1,
        ngram_hashes[seed_positions[boundaries]],
    )


def _sliding_minimum(values: np.ndarray) -> np.ndarray:
    """Return the minimum of each sliding window of ``CHUNK_STRIDE`` values."""
    width = 1
    while width < CHUNK_STRIDE:
        step = min(width, CHUNK_STRIDE - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _merge_into_runs(units: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's overlapping or adjacent units into ``runs`` of at least ``min_words`` words.

    A run that covers its whole document is kept at any length, and documents without runs are omitted. Starts and ends
    are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    bounds = struct(
        col("first_word").alias("first"),
        (col("first_word") + col("n_words")).alias("end"),
    )
    run_starts = F.filter(
        "firsts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    run_ends = F.filter(
        "ends", lambda end, i: coalesce(get("firsts", i + 1) > end, lit(True))
    )
    runs = arrays_zip(run_starts.alias("first"), run_ends.alias("end"))
    long_runs = F.filter(
        runs,
        lambda run: run["end"] - run["first"] >= least(lit(min_words), "text_words"),
    )
    return (
        units.groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(bounds).alias("units"),
            F.max(when(col("ends_text"), bounds["end"])).alias("text_words"),
        )
        .withColumns(
            {
                f"{field}s": compute_once(sort_array(f"units.{field}"))
                for field in ("first", "end")
            }
        )
        .select(*DOCUMENT_KEY, compute_once(long_runs).alias("runs"))
        .filter(size("runs") > 0)
    )


def _remove_runs(
    text: str, runs: list[dict[str, int]] | None
) -> tuple[str, list[tuple[int, int]], int, int]:
    """Remove the ``[first, end)`` word ranges in ``runs`` from a text and return a ``_RESULT_SCHEMA`` row."""
    if not runs:
        return text, [], 0, 0
    offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    spans = [(offsets[run["first"]], offsets[run["end"]]) for run in runs]
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    deduped_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        deduped_text,
        spans,
        sum(run["end"] - run["first"] for run in runs),
        len(text) - len(deduped_text),
    )
