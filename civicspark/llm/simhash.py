"""Near-duplicate detection with SimHash (Charikar, 2002), grouping documents by fingerprint Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from civicspark.llm import gray_index
from civicspark.llm.batches import to_bytes_list, with_arrow_columns
from civicspark.llm.components import find_connected_components
from civicspark.llm.rows import (
    DOCUMENT_KEY,
    materialize_lookup,
    select_keyed_texts,
    small_side,
    text_or_empty,
    join_findings,
)
from civicspark.operators.joins import join_null_safe
from civicspark.session import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_STEP = 2**15


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of each full ``text``, with the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A to Z are lower-cased, and repeated shingles count each time. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words get the fingerprint 0.
    """

    def compute(texts: pa.Array) -> list:
        return [
            [_compute_fingerprint(text, shingle_words) for text in to_bytes_list(texts)]
        ]

    return with_arrow_columns(docs, compute, "fingerprint long", text_or_empty())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_size: int = gray_index.PAGE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts without words form
    one group. A group with only null ids has a null ``component_id``. Identical fingerprints are deduplicated before
    the search, and texts are never shuffled.
    """
    members = _assign_groups(docs, shingle_words, max_distance, page_size)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_null_safe(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties are broken by the smaller text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance, gray_index.PAGE_SIZE)
    members = members.groupBy("root", *DOCUMENT_KEY).agg(count("*").alias("n_rows"))
    members = members.withColumn(
        "rank", struct(isnull("doc_id").alias("last"), *DOCUMENT_KEY)
    )
    ranked = join_null_safe(
        members, members.groupBy("root").agg(F.min("rank").alias("best")), ["root"]
    )
    # Most rows are kept as is. Storing only the other keys often allows a broadcast join instead of shuffling texts.
    duplicate_keys = materialize(
        ranked.filter("rank != best OR n_rows > 1").selectExpr(
            *DOCUMENT_KEY, "rank = best AS leads"
        )
    )

    joined, keep_col = join_findings(docs, small_side(duplicate_keys))
    unique_docs = joined.filter(isnull(keep_col)).drop(keep_col)
    if duplicate_keys.filter("leads").isEmpty():
        return unique_docs
    joined, keep_col = join_findings(
        docs, materialize_lookup(duplicate_keys.filter("leads"))
    )
    exact_duplicates = joined.filter(col(keep_col)).withColumn(
        keep_col, xxhash64(text_or_empty())
    )
    return unique_docs.union(
        exact_duplicates.dropDuplicates(["doc_id", keep_col]).drop(keep_col)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``root``, the smallest fingerprint in its group."""
    fingerprints = materialize(
        with_fingerprint(select_keyed_texts(docs), shingle_words).drop("text")
    )
    edges = gray_index.find_spanning_edges(
        gray_index.build_pages(fingerprints, page_size), max_distance
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    return join_null_safe(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
