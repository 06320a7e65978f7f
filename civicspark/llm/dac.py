"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of every value that has
one, plus a bitmap of continuation flags. A value's index in the next level is the number of set bits before its own,
computed from one rank directory entry and one bitmap block. This allows random access to any value without decoding
its neighbours.

Layout: a header of little-endian 64-bit integers holds the number of levels, then each level's width and count. It is
followed by each level's bit-packed chunks and, except for the last level, its bitmap and rank directory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Positional read function: (n_bytes, offset) -> bytes.
ReadAt = Callable[[int, int], bytes]

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
# A chunk must fit in a four-byte read starting at its first byte.
_MAX_WIDTH = 24
# Storage cost of a continuation flag in bits, including the amortized rank directory overhead.
_FLAG_BITS = 1 + 64 / _BLOCK_BITS


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, tuple[int, ...]]] = {max_bits: (0, ())}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + _FLAG_BITS * (high < max_bits))
                + best[high][0],
                (high - low, *best[high][1]),
            )
            for high in range(low + 1, min(max_bits, low + _MAX_WIDTH) + 1)
        )
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            bitmap = np.pad(
                bitmap, (0, _blocks(len(values)) * _BLOCK_BYTES - len(bitmap))
            )
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            )
            sections += [
                bitmap.tobytes(),
                (np.cumsum(block_popcounts) - block_popcounts).astype("<i8").tobytes(),
            ]
            values = values.compress(has_next_chunk) >> width
    return b"".join([np.array(header, "<i8").tobytes(), *sections])


class DacReader:
    """Random-access reader for DAC-encoded values stored at ``offset`` in a file."""

    def __init__(self, read_at: ReadAt, offset: int = 0) -> None:
        self._read_at = read_at
        n_levels = int(read_integers(read_at, 1, offset)[0])
        level_headers = (
            read_integers(read_at, 2 * n_levels, offset + 8).reshape(-1, 2).tolist()
        )
        offset += 8 + 16 * n_levels
        self._levels = []
        for width, count in level_headers:
            bitmap_offset = offset + _packed_size_bytes(count, width)
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + _blocks(count) * _BLOCK_BYTES,
                )
            )
            offset = self._levels[-1].directory_at + _blocks(count) * 8

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Return ``count`` values from index ``start``, reading only their chunks, bitmap blocks and rank entries."""
        return self._from_level(0, start, count)

    def _from_level(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level, start, count)
        if count and depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _BLOCK_BITS)
            bitmap = self._read_at(
                -(-(bit_offset + count) // 8), level.bitmap_at + block * _BLOCK_BYTES
            )
            flags = np.unpackbits(
                np.frombuffer(bitmap, np.uint8),
                count=bit_offset + count,
                bitorder="little",
            ).view(bool)
            if len(continued_indices := np.flatnonzero(flags[bit_offset:])):
                block_rank = read_integers(
                    self._read_at, 1, level.directory_at + 8 * block
                )[0]
                rank = int(block_rank + np.count_nonzero(flags[:bit_offset]))
                values[continued_indices] |= (
                    self._from_level(depth + 1, rank, len(continued_indices))
                    << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        data = self._read_at(
            -(-(first_bit + count * level.width) // 8), level.chunks_at + first_byte
        ) + bytes(4)
        chunks = np.empty(count, np.uint32)
        # Every eighth chunk has the same bit offset within a byte, so each lane can be read as one strided array.
        for lane in range(min(8, count)):
            byte, bit = divmod(first_bit + lane * level.width, 8)
            chunks[lane::8] = (
                np.ndarray(len(chunks[lane::8]), "<u4", data, byte, (level.width,))
                >> bit
            )
        return chunks & ((1 << level.width) - 1)


def read_integers(read_at: ReadAt, count: int, offset: int) -> np.ndarray:
    return np.frombuffer(read_at(8 * count, offset), "<i8", count)


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    lanes = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, values in enumerate(lanes):
        byte, bit = divmod(lane * width, 8)
        shifted = values << bit
        for byte_offset in range(-(-(bit + width) // 8)):
            packed[byte + byte_offset] |= (shifted >> 8 * byte_offset).astype(np.uint8)
    return packed.T.tobytes()


def _packed_size_bytes(count: int, width: int) -> int:
    return -(-count // 8) * width


def _blocks(count: int) -> int:
    return -(-count // _BLOCK_BITS)
