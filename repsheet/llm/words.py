"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes that are not ASCII white space (``[^\\x20\\x09-\\x0D]+``). Texts arrive as an Arrow string
array, whose UTF-8 bytes lie in one buffer, so words are found and hashed without a Python object per word.

Word hashes are 64-bit polynomial hashes, the same in every process. Two different words, or two different runs of
words, share a hash with odds of about 2**-62.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed in one go; bounds the temporary arrays (eight bytes for each byte of text).
PIECE = 1 << 20
# Text bytes of the documents handled together by ``slices``.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15  # odd and 5 modulo 8: its powers repeat only after 2**62 steps
_INVERSE = pow(_BASE, -1, 1 << 64)

# Kinds of bytes, for words between ASCII white space ...
WORD = np.ones(256, np.uint8)
WORD[[9, 10, 11, 12, 13, 32]] = 0
# ... for runs of letters and digits ...
LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)], np.uint8)
# ... and for these and runs of punctuation
MARKS = np.where(WORD == 0, 0, 2 - LETTERS).astype(np.uint8)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that each bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, PIECE + 1)
_INVERSES = _powers(_INVERSE, PIECE + 1)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """Words of ``len(first) - 1`` texts: text ``i`` has the words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray
    offsets: np.ndarray  # first byte of each text, and the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def between(self, a: int, b: int) -> Words:
        """The words ``a`` to ``b`` of all."""
        return Words(self.data, self.start[a:b], self.end[a:b], np.clip(self.first, a, b) - a, self.offsets)

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """A 64-bit hash of each word. ``codes`` gives each byte's part; bytes with equal codes count as equal."""
        out = np.zeros(len(self.start), np.uint64)
        at = 0
        while at < len(self.start):
            begin = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, begin + PIECE, "right")))
            if self.end[to - 1] - begin > PIECE:  # one word longer than a piece
                value = np.uint64(0)
                with np.errstate(over="ignore"):
                    for x in range(int(begin), int(self.end[at]), PIECE):
                        part = codes[self.data[x:min(x + PIECE, int(self.end[at]))]]
                        value = mix(np.array([value + (part * _POWERS[:len(part)]).sum(dtype=np.uint64)]))[0]
                out[at] = value
            else:
                part = codes[self.data[begin:self.end[to - 1]]]
                part *= _POWERS[:len(part)]
                bounds = np.empty(2 * (to - at), np.int64)
                bounds[::2], bounds[1::2] = self.start[at:to] - begin, self.end[at:to] - begin
                sums = np.add.reduceat(np.append(part, np.uint64(0)), bounds)[::2]
                out[at:to] = sums * _INVERSES[bounds[::2]]
            at = to
        return mix(out)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its values in them; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, kinds: np.ndarray = WORD) -> Words:
    """The words of a string array: runs of bytes of one kind. Bytes of kind 0 belong to no word."""
    data, offsets = _buffer(texts)
    inside = np.zeros(len(data) + 2, np.uint8)
    inside[1:-1] = kinds[data]
    change = inside[1:] != inside[:-1]
    starts, ends = (inside[1:] != 0) & change, (inside[:-1] != 0) & change
    # a word also ends where its text ends
    cut = offsets[1:-1]
    cut = cut[(inside[cut] != 0) & (inside[cut + 1] != 0)]
    starts[cut] = True
    ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values; the array is ``length - 1`` shorter."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # doubling: runs of 1, 2, 4, ... values are put together from halves
    out, have, step = None, 0, hashes
    size = 1
    while True:
        if length & size:
            out = step[:n] if out is None else mix(out * np.uint64(_BASE) + step[have:have + n])
            have += size
        if have == length:
            return out
        step = mix(step[:-size] * np.uint64(_BASE) + step[size:])
        size *= 2


def spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``hashes[start:end]``, whatever its length and place."""
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(_BASE, len(hashes) + 1)[:-1], dtype=np.uint64))
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(hashes) + 1)[start])


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``limit`` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, offsets = _buffer(batch.column(text))
    part = offsets[:-1] // limit
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), batch.num_rows)
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(int(a), int(b - a))
