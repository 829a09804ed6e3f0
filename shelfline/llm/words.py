"""Words and word windows of whole texts as 64-bit hashes, a batch of texts at a time.

A word is a run of characters other than the six ASCII blanks (space and the
controls 9 to 13). Texts arrive as Arrow string columns, whose bytes lie in one
buffer; numpy finds and hashes all words of that buffer without a Python object
for each word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed in one go; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class WordSlice:
    """Words of the texts first, first + 1, ... of a batch.

    data: the bytes of those texts; start, end: each word's place in data;
    code: each word's hash; bounds: text i has the words bounds[i] to
    bounds[i + 1]; text_bounds: the same for its bytes.
    """

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def span_codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from start[i] to end[i]."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """Sums of a value of each byte over each text."""
        return np.diff(np.concatenate([[0], np.cumsum(of_bytes)])[self.text_bounds])

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def give_back_memory() -> None:
    """Hand freed memory back to the system; a Python process that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def word_slices(texts: pa.Array, lower: bool = False) -> Iterator[WordSlice]:
    """The words of a string column, in slices of whole texts. lower: A-Z count as a-z."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    tables = _powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        piece = data[offsets[first]:offsets[last]]
        if len(piece) > SLICE_BYTES:
            powers = _powers(_BASE, len(piece) + 1), _powers(_BASE_INVERSE, len(piece) + 1)
        else:
            powers = tables
        yield _slice(first, _LOWER[piece] if lower else piece, offsets[first:last + 1] - offsets[first], powers)
        first = last
    give_back_memory()


def _slice(first: int, data: np.ndarray, text_bounds: np.ndarray,
           powers: tuple[np.ndarray, np.ndarray]) -> WordSlice:
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~BLANK[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = text_bounds[(text_bounds > 0) & (text_bounds < n)]
    touching = cut[inside[cut] & inside[cut + 1]]  # a text may begin right where another one's last word ends
    begins[touching] = True
    ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = powers
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[:n], out=sums[1:])
    code = mix((sums[end] - sums[start]) * inverse[start])
    return WordSlice(first, data, start, end, code, np.searchsorted(start, text_bounds), text_bounds, sums, inverse)


def window_codes(code: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of `length` consecutive words; runs may cross texts."""
    n = len(code) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    word = mix(code + np.uint64(seed)) if seed else code
    factor = np.uint64(0xD6E8FEB86659FD93)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * factor + word[i:i + n]
    return mix(out)


def inside_text(bounds: np.ndarray, length: int, n: int) -> np.ndarray:
    """For the first n words, whether a run of `length` words from there stays in its text."""
    left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)
    return left >= length
