"""Word boundaries and word hashes of whole Arrow text columns, vectorised with numpy.

A word is a run of bytes other than ASCII white space.  A column is read in
blocks of whole texts, so memory stays bounded by the size of a block or by the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 2_000_000
_STEP = 0x9E3779B97F4A7C15 | 1
_UNDO = pow(_STEP, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class TextBlock:
    """Consecutive texts of a column: their rows in the column, bytes and word positions."""

    rows: range
    data: np.ndarray
    bounds: np.ndarray  # byte offsets of the texts in data, one more than texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    word_bounds: np.ndarray  # index of the first word of each text, one more than texts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of a string column with about ``size`` bytes each; null texts count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = (np.frombuffer(column.buffers()[2], dtype=np.uint8) if column.buffers()[2] is not None
             else np.zeros(0, dtype=np.uint8))
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        data = whole[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        solid = np.concatenate(([False], ~_SPACE[data], [False]))
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        starts = solid[1:-1] & ~solid[:-2]
        starts[inner] = solid[inner + 1]
        ends = solid[1:-1] & ~solid[2:]
        ends[inner - 1] = solid[inner]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield TextBlock(range(first, last), data, bounds, starts, ends, np.searchsorted(starts, bounds))
        first = last


def distinct_words(block: TextBlock) -> tuple[np.ndarray, list[bytes]]:
    """For each word its place in the table of the block's distinct words, and that table."""
    ends = np.concatenate(([0], np.cumsum(block.ends - block.starts)))
    solid = block.data[~_SPACE[block.data]]  # the words without what stands between them
    words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(solid)])
    table = words.dictionary_encode()
    return table.indices.to_numpy(), table.dictionary.to_numpy(zero_copy_only=False).tolist()


def word_hashes(block: TextBlock) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes."""
    places, words = distinct_words(block)
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))[places]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; empty if there are fewer."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(_STEP, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_UNDO, len(words) + 1)[:len(words) - size + 1])
