"""Token counts that are updated incrementally after edits, without re-encoding whole documents.

A document is split into segments at pre-token boundaries, and their character and token counts are summed in a segment
tree. The tree is a column that can be persisted: ``token_tree`` holds the arrays ``chars`` and ``tokens`` in heap
order, with the root at index 1, the children of node i at 2i and 2i + 1, and the segments in the second half.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civicspark.llm.batches import with_arrow_columns
from civicspark.llm.bpe import STABLE_BOUNDARY_PATTERN, ByteBpe, broadcast_bpe
from civicspark.llm.rows import text_or_empty

SEGMENT_CHARS = 256

# Segments that grow beyond this multiple of the target length are split, which rebuilds the tree.
_MAX_SEGMENT_GROWTH_FACTOR = 4
_COUNT_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class SegmentTree(NamedTuple):
    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, segments: Sequence[tuple[int, int]]) -> SegmentTree:
        """Build a tree from segments given as (character count, token count) pairs."""
        n_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        nodes = (
            [(0, 0)] * n_leaves + [*segments] + [(0, 0)] * (n_leaves - len(segments))
        )
        tree = cls(*map(list, zip(*nodes, strict=True)))
        for sums in tree:
            for node in range(n_leaves - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    @property
    def first_leaf(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, which is clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def update(self, leaf: int, segment: tuple[int, int]) -> None:
        """Replace a leaf's segment and propagate the change up to the root."""
        for sums, value in zip(self, segment, strict=True):
            delta = value - sums[leaf]
            for height in range(leaf.bit_length()):
                sums[leaf >> height] += delta


class _DirtyRegion(NamedTuple):
    """A range of leaves affected by edits, with its character offsets in the edited text."""

    leaves: range
    start: int
    end: int


def count_tokens(
    docs: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` for each full ``text``. Null and empty texts have 0 tokens."""
    get_bpe = broadcast_bpe(docs.sparkSession, ranks_path)

    def compute(texts: pa.Array) -> list:
        bpe = get_bpe()
        trees = [
            SegmentTree.over(_split_into_segments(bpe, text, segment_chars))
            for text in texts.to_pylist()
        ]
        return [[tree.tokens[1] for tree in trees], trees]

    return with_arrow_columns(docs, compute, _COUNT_SCHEMA, text_or_empty())


def apply_edits(
    docs: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    An edit is a struct of ``start``, ``end`` and ``replacement``, with end-exclusive code point offsets into the
    original text. Edits are applied by start offset, then in list order. Out-of-range offsets are clamped, and any
    overlap with an earlier edit is trimmed. Null lists, null edits and edits with a null start are ignored; a null end
    inserts, and a null replacement deletes. If the tree is null or doesn't match the text's length, it is rebuilt.
    """
    get_bpe = broadcast_bpe(docs.sparkSession, ranks_path)

    def apply_row_edits(
        bpe: ByteBpe, text: str, stored_tree: dict | None, raw_edits: list | None
    ) -> tuple:
        is_tree_valid = bool(stored_tree and stored_tree["chars"]) and stored_tree[
            "chars"
        ][1] == len(text)
        tree = (
            SegmentTree(**stored_tree)
            if is_tree_valid
            else SegmentTree.over(_split_into_segments(bpe, text, segment_chars))
        )
        edits = _parse_and_sort_edits(raw_edits or [], len(text))
        edited_text = _apply_text_edits(text, edits)
        regions = _find_dirty_regions(tree, edits)
        tree = _recount_regions(bpe, tree, edited_text, regions, segment_chars)
        return (
            edited_text,
            tree.tokens[1],
            tree,
            sum(end - start for _, start, end in regions)
            + (0 if is_tree_valid else len(text)),
        )

    def compute(*columns: pa.Array) -> list:
        bpe = get_bpe()
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return [*zip(*(apply_row_edits(bpe, *row) for row in rows), strict=True)]

    schema = f"text string, {_COUNT_SCHEMA}, reencoded_chars long"
    return with_arrow_columns(
        docs, compute, schema, text_or_empty(), col("token_tree"), col("edits")
    )


def _split_into_segments(
    bpe: ByteBpe, text: str, min_chars: int
) -> list[tuple[int, int]]:
    """Return (characters, tokens) per segment, ending each at the first stable boundary after ``min_chars``."""
    segments, start = [], 0
    while start < len(text):
        boundary = STABLE_BOUNDARY_PATTERN.search(text, start + max(min_chars, 1))
        end = boundary.start() if boundary else len(text)
        segments.append((end - start, len(bpe.encode_leaf(text[start:end]))))
        start = end
    return segments


def _parse_and_sort_edits(
    raw_edits: Iterable[dict | None], text_length: int
) -> list[Edit]:
    edits, cursor = [], 0
    for edit in sorted(
        (edit for edit in raw_edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"] or 0, start), text_length)
        edits.append(Edit(start, cursor, edit["replacement"] or ""))
    return edits


def _apply_text_edits(text: str, edits: Sequence[Edit]) -> str:
    parts, cursor = [], 0
    for edit in edits:
        parts += [text[cursor : edit.start], edit.replacement]
        cursor = edit.end
    return "".join([*parts, text[cursor:]])


def _find_dirty_regions(tree: SegmentTree, edits: Sequence[Edit]) -> list[_DirtyRegion]:
    """Return the leaf ranges that cover the edits plus one character of context on each side.

    A boundary's stability depends only on the two adjacent characters, so the boundaries around a region stay stable.
    """
    regions: list[_DirtyRegion] = []
    shift = 0
    for edit in edits:
        (first_leaf, start), (last_leaf, last_start) = tree.locate(
            edit.start - 1
        ), tree.locate(edit.end)
        start += shift
        shift += len(edit.replacement) - (edit.end - edit.start)
        if regions and first_leaf in regions[-1].leaves:
            overlapping = regions.pop()
            first_leaf = overlapping.leaves.start
            start = overlapping.start
        regions.append(
            _DirtyRegion(
                range(first_leaf, last_leaf + 1),
                start,
                last_start + tree.chars[last_leaf] + shift,
            )
        )
    return regions


def _recount_regions(
    bpe: ByteBpe,
    tree: SegmentTree,
    text: str,
    regions: Sequence[_DirtyRegion],
    min_chars: int,
) -> SegmentTree:
    """Re-encode each dirty region and distribute its segments across its leaves, rebuilding the tree on overflow."""
    overflow: dict[int, list[tuple[int, int]]] = {}
    for leaves, start, end in regions:
        chars_per_leaf = -(-(end - start) // len(leaves))
        segments = _split_into_segments(
            bpe,
            text[start:end],
            (
                chars_per_leaf
                if chars_per_leaf <= _MAX_SEGMENT_GROWTH_FACTOR * min_chars
                else min_chars
            ),
        )
        for leaf, segment in zip_longest(
            leaves, segments[: len(leaves)], fillvalue=(0, 0)
        ):
            tree.update(leaf, segment)
        if len(segments) > len(leaves):
            overflow[leaves[-1]] = segments[len(leaves) :]
    if not overflow:
        return tree
    segments = []
    for leaf in range(tree.first_leaf, len(tree.chars)):
        segments += [(tree.chars[leaf], tree.tokens[leaf]), *overflow.get(leaf, [])]
    return SegmentTree.over([segment for segment in segments if segment[0]])
