"""Byte-level BPE tokenization implemented as a tree reduction.

Encoded texts form a monoid: the empty text is the identity, and ``ByteBpe.join`` combines the encodings of two
adjacent texts into the encoding of their concatenation. A text is recursively split in half into short leaves, which
are encoded and then joined. Each document is reduced within the task that reads it, so no shuffle is needed.

Token ids are stored as a single binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from civicspark.llm.batches import (
    to_bytes_list,
    broadcast_cached_loader,
    with_arrow_columns,
)
from civicspark.llm.rows import text_or_empty
from civicspark.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern for the rank files: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a text can be split without changing its tokens, regardless of context: at the start of whitespace,
# and between a letter or digit and a punctuation mark. No pre-token spans such a boundary. SPLIT_PATTERN has no
# lookbehind and only looks ahead from whitespace, so the two sides are independent. Merges never cross pre-tokens.
STABLE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\n\r])|(?<=[^\W_\U00010000-\U0010ffff])(?=[!-/:-@\[-`{-~、。，])"
)

LEAF_SIZE = 1024

_INITIAL_WINDOW_SIZE = 16
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_MIN_CHARS = 2**16
# Matches whitespace pre-tokens long enough that SPLIT_PATTERN could overflow the regex backtracking stack.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_WHITESPACE_MIN_CHARS},}})(?![^{_WHITESPACE_CHARS}])"
)


class EncodedText(NamedTuple):
    text: str
    ids: list[int]


class ByteBpe:
    """BPE encoder and decoder built from a rank file, where each line holds a base64-encoded token and its id."""

    def __init__(self, rank_file: bytes) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._by_pattern = self._merger(SPLIT_PATTERN)

    def encode(self, text: str, leaf_size: int = LEAF_SIZE) -> EncodedText:
        if len(text) <= leaf_size:
            return EncodedText(text, self.encode_leaf(text))
        mid = len(text) // 2
        return self.join(
            self.encode(text[:mid], leaf_size), self.encode(text[mid:], leaf_size)
        )

    def join(self, left: EncodedText, right: EncodedText) -> EncodedText:
        """Concatenate two encodings, re-encoding only the boundary window. Tokens outside it cannot change."""
        left_suffix, right_prefix = _find_boundary_window(left.text, right.text)
        left_end = len(left.ids) - self._tokens_within(reversed(left.ids), left_suffix)
        right_start = self._tokens_within(right.ids, right_prefix)
        return EncodedText(
            left.text + right.text,
            left.ids[:left_end]
            + self.encode_leaf(left_suffix + right_prefix)
            + right.ids[right_start:],
        )

    def decode(self, ids: Sequence[int], leaf_size: int = LEAF_SIZE) -> bytes:
        if len(ids) <= leaf_size:
            return b"".join(map(self._tokens.__getitem__, ids))
        mid = len(ids) // 2
        return self.decode(ids[:mid], leaf_size) + self.decode(ids[mid:], leaf_size)

    def encode_leaf(self, text: str) -> list[int]:
        """Encode ``text`` by applying BPE merges to each pre-token in rank order."""
        if len(text) < _LONG_WHITESPACE_MIN_CHARS:
            return self._by_pattern.encode_ordinary(text)
        parts = enumerate(_LONG_WHITESPACE_PATTERN.split(text))
        return [
            token_id
            for i, part in parts
            for token_id in (
                self._unsplit if i % 2 else self._by_pattern
            ).encode_ordinary(part)
        ]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._merger(r"(?s).+")

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _tokens_within(self, ids: Iterable[int], text: str) -> int:
        """Return the number of leading ``ids`` needed to cover the byte length of ``text``."""
        ids = iter(ids)
        remaining_bytes = len(text.encode())
        n_tokens = 0
        while remaining_bytes:
            remaining_bytes -= len(self._tokens[next(ids)])
            n_tokens += 1
        return n_tokens


def broadcast_bpe(spark: SparkSession, ranks_path: str) -> Callable[[], ByteBpe]:
    return broadcast_cached_loader(spark, ByteBpe, read_vocabulary(ranks_path))


def encode(
    docs: DataFrame,
    ranks_path: str,
    decode_again: bool = False,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Tokenize ``text`` and add ``n_tokens`` and ``token_ids``, plus the ``decoded`` bytes if ``decode_again`` is set.

    Special token strings are treated as ordinary text. Null or empty text produces no tokens. Each row is encoded
    independently and in full, so ids, duplicate rows, other columns and ``leaf_size`` do not affect the tokens.
    """
    if leaf_size < 1:
        raise ValueError("a leaf must hold at least one character")
    load_bpe = broadcast_bpe(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list:
        bpe = load_bpe()
        encoded = [bpe.encode(text, leaf_size).ids for text in texts.to_pylist()]
        columns = [
            [len(ids) for ids in encoded],
            [np.fromiter(ids, "<u4", len(ids)).tobytes() for ids in encoded],
        ]
        return (
            [*columns, [bpe.decode(ids, leaf_size) for ids in encoded]]
            if decode_again
            else columns
        )

    schema = "n_tokens long, token_ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return with_arrow_columns(docs, encode_batch, schema, text_or_empty())


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null decodes to empty bytes, and an unknown id fails the job."""
    load_bpe = broadcast_bpe(encoded_df.sparkSession, ranks_path)

    def decode_batch(packed_ids: pa.Array) -> list:
        bpe = load_bpe()
        return [
            [
                bpe.decode(np.frombuffer(ids, "<u4").tolist())
                for ids in to_bytes_list(packed_ids)
            ]
        ]

    return with_arrow_columns(
        encoded_df, decode_batch, "decoded binary", coalesce("token_ids", lit(b""))
    )


def _find_boundary_window(left: str, right: str) -> tuple[str, str]:
    """Return the suffix of ``left`` and the prefix of ``right`` that must be re-encoded when they are joined.

    The search window doubles until each side reaches a stable boundary or the end of its text.
    """
    window_size, start, stop = _INITIAL_WINDOW_SIZE, None, None
    while start is None or stop is None:
        if start is None:
            boundaries = [
                match.start()
                for match in STABLE_BOUNDARY_PATTERN.finditer(
                    left, max(0, len(left) - window_size)
                )
            ]
            start = (
                boundaries[-1]
                if boundaries
                else 0 if window_size >= len(left) else None
            )
        if stop is None:
            match = STABLE_BOUNDARY_PATTERN.search(right, 0, window_size)
            stop = (
                match.start()
                if match
                else len(right) if window_size >= len(right) else None
            )
        window_size *= 2
    return left[start:], right[:stop]
