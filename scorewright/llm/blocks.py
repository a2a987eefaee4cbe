"""Vectorised hashing of the texts in Arrow batches.

Inside a task, texts are handled as one byte array per block of documents, so the
work per byte is a few numpy passes and memory is bounded by the block, not by the
partition. Hashes are polynomial in 64-bit arithmetic: the hash of any stretch
comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (equal values stay equal)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random-looking nonzero number for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)

#: Words between white space (space and 0x09 to 0x0D), unchanged; separators are 0.
SPACED_WORDS = BYTE_VALUES.copy()
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = 0

#: Words of ASCII letters without regard to case, digits and all non-ASCII characters.
PLAIN_WORDS = BYTE_VALUES.copy()
PLAIN_WORDS[65:91] = BYTE_VALUES[97:123]
PLAIN_WORDS[[*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(max(BLOCK_BYTES * 2, 1 << int(n).bit_length()))
    return up[:n], down[:n]


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into blocks of about ``size`` text bytes (at least one document):
    the rows, their texts' bytes in one array, and each text's offset in it."""
    if not batch.num_rows:
        return
    text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end
    del text, data
    pa.default_memory_pool().release_unused()  # workers live on after their task


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the offset of each document's first word.
    ``letters``: the value of each byte inside a word, 0 for bytes between words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = letters[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(values, 0, out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Stretches(values)(starts, ends), np.searchsorted(starts, offsets)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return h.view(np.int64)


def ragged(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its values in a row and each list's length."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values))
