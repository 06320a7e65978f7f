"""Hierarchical Gray-order index for Hamming distance joins on 64-bit fingerprints (Tang et al., 2015).

Fingerprints that are adjacent by Gray rank share most of their leading bits. The sorted fingerprints are split into
equal-sized pages, and consecutive pages are grouped into a tree. Each node stores ``all_bits`` and ``any_bits``, the
bitwise AND and OR of its members. The positions where these agree are the bits common to all members. The number of
common bits on which two nodes differ is a lower bound on the distance between their members. This bound never
decreases further down the tree, so a node pair that exceeds the threshold is pruned with all its descendants.

Spark joins traverse the tree from the root to page pairs, and each task continues from there to single fingerprints.

For any matching pair, one of the two 32-bit halves contains at most half of the differing bits. Two trees are built,
one with each half as the prefix, and each limits its prefix to half the maximum distance. This allows pruning near the
root without false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, expr

from civicspark.operators.ordering import with_global_row_number
from civicspark.session import materialize

PAGE_SIZE = 4096
FAN_OUT = 16

_PAGE_FAN_OUT = 4
_PAIRS_PER_STEP = 2**13
_ROTATE_SQL_TEMPLATE = (
    "IF(turned, shiftleft({0}, 32) | shiftrightunsigned({0}, 32), {0})"
)


def build_pages(fingerprints: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build and materialize the pages of both trees from the distinct ``fingerprint`` values.

    Pages are split by row number, so a dense cluster of similar fingerprints produces more pages, never larger ones.
    """
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", "explode(array(false, true)) AS turned")
    )
    entries = entries.selectExpr(
        "turned", f"{_ROTATE_SQL_TEMPLATE.format('fingerprint')} AS bits"
    )
    gray_rank_sql = "aggregate(array(1, 2, 4, 8, 16, 32), bits, (rank, by) -> rank ^ shiftrightunsigned(rank, by))"
    numbered_df = with_global_row_number(
        entries.withColumn("rank", expr(gray_rank_sql)).orderBy("turned", "rank"),
        "position",
    )
    pages = numbered_df.groupBy(
        "turned", expr(f"(position - 1) DIV {page_size} AS page")
    ).agg(
        expr("bit_and(bits) AS all_bits"),
        expr("bit_or(bits) AS any_bits"),
        expr(
            "transform(sort_array(collect_list(rank)), rank -> rank ^ shiftrightunsigned(rank, 1)) AS members"
        ),
    )
    return materialize(pages)


def find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs ``a <= b`` within each tree that are not pruned at any level of the index."""
    last_page = pages.agg(F.max("page")).first()[0] or 0
    pages_per_node = 1
    while pages_per_node <= last_page:
        pages_per_node *= FAN_OUT

    diff_bits_sql = "((all_a & ~any_b) | (all_b & ~any_a))"
    candidate_condition = (
        f"a <= b AND bit_count({diff_bits_sql}) <= {max_distance}"
        f" AND bit_count(shiftrightunsigned({diff_bits_sql}, 32)) <= {max_distance // 2}"
    )
    pairs = pages.select("turned").distinct().selectExpr("turned", "0L AS a", "0L AS b")
    while pages_per_node > 1:
        pages_per_node //= FAN_OUT
        nodes = pages.groupBy(
            "turned",
            expr(f"page DIV {pages_per_node * FAN_OUT}"),
            expr(f"page DIV {pages_per_node}"),
        ).agg(bit_and("all_bits"), bit_or("any_bits"))
        pairs = pairs.toDF("turned", "parent_a", "parent_b")
        for side in "ab":
            children = nodes.toDF(
                "turned", f"parent_{side}", side, f"all_{side}", f"any_{side}"
            )
            pairs = pairs.join(children, ["turned", f"parent_{side}"])
        pairs = pairs.filter(candidate_condition).select("turned", "a", "b")
    return pairs


def find_spanning_edges(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``max_distance``.

    Each page pair emits only a spanning forest of its matching pairs, so even dense clusters produce few edges.
    """
    pairs = find_candidate_page_pairs(pages, max_distance)
    for side in "ab":
        members = pages.selectExpr(
            "turned", f"page AS {side}", f"members AS members_{side}"
        )
        pairs = pairs.join(members, ["turned", side])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_rotated, *page_pair in zip(*batch.columns, strict=True):
                a, b = _build_spanning_forest(
                    *(page.values.to_numpy().view(np.uint64) for page in page_pair),
                    max_distance,
                )
                if len(a):
                    yield pa.record_batch(
                        {"turned": pa.repeat(is_rotated, len(a)), "a": a, "b": b}
                    )

    edges = pairs.select("turned", "members_a", "members_b").mapInArrow(
        generate_edges, "turned boolean, a long, b long"
    )
    return edges.selectExpr(
        *(f"{_ROTATE_SQL_TEMPLATE.format(side)} AS {side}" for side in "ab")
    )


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over two pages and return the non-root members and their roots (each component's first member)."""
    members = np.concatenate([left, right]).view(np.int64)
    roots = np.arange(len(members))
    for a, b in _iter_close_pairs(left, right, max_distance):
        b = b + len(left)
        while (is_unmerged := roots[a] != roots[b]).any():
            a = roots[a[is_unmerged]]
            b = roots[b[is_unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_non_root = members != members[roots]
    return members[is_non_root], members[roots[is_non_root]]


def _iter_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching pairs by traversing both page trees depth-first in bounded batches."""
    height = 1
    while _PAGE_FAN_OUT**height < max(len(left), len(right)):
        height += 1
    levels = [*zip(_levels(left, height), _levels(right, height), strict=True)]
    child_a, child_b = np.divmod(np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT)

    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, parents_a, parents_b = stack.pop()
        (all_a, any_a), (all_b, any_b) = levels[level]
        a = (parents_a[:, None] * _PAGE_FAN_OUT + child_a).ravel()
        b = (parents_b[:, None] * _PAGE_FAN_OUT + child_b).ravel()
        in_bounds = (a < len(all_a)) & (b < len(all_b))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = (all_a[a] & ~any_b[b]) | (all_b[b] & ~any_a[a])
        within_distance = np.bitwise_count(diff_bits) <= max_distance
        within_distance &= np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        a, b = a[within_distance], b[within_distance]
        if level == 0:
            yield a, b
        else:
            batches = (
                slice(start, start + _PAIRS_PER_STEP)
                for start in range(0, len(a), _PAIRS_PER_STEP)
            )
            stack += [(level - 1, a[batch], b[batch]) for batch in batches]


def _levels(
    members: np.ndarray, height: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``all_bits`` and ``any_bits`` for each level of a page's tree, starting at the leaves."""
    all_bits = any_bits = members
    for _ in range(height):
        yield all_bits, any_bits
        group_starts = np.arange(0, len(all_bits), _PAGE_FAN_OUT)
        all_bits = np.bitwise_and.reduceat(all_bits, group_starts)
        any_bits = np.bitwise_or.reduceat(any_bits, group_starts)
