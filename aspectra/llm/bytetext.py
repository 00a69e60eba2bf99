"""Vectorised views of text columns inside tasks.

An Arrow string column is one byte buffer plus offsets.  The helpers here find
words, lines and their 64-bit hashes in that buffer with NumPy, a few whole
documents at a time, so no Python object is made per word.

A word is a run of bytes other than the six ASCII white-space characters
(space and ``\\t \\n \\v \\f \\r``).  A null text counts as empty."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


_POWERS = _Powers()


class TextSlice:
    """A few whole documents: their bytes, words and hashes.

    ``offsets`` has one more entry than there are documents; document ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> None:
        self.data = LOWER[data] if fold_case else data
        self.offsets = offsets
        self.n_docs = len(offsets) - 1

    def take(self, chosen: np.ndarray) -> TextSlice:
        """The slice's documents marked in ``chosen``."""
        sizes = np.diff(self.offsets)
        return TextSlice(self.data[np.repeat(chosen, sizes)], np.concatenate([[0], np.cumsum(sizes[chosen])]))

    @cached_property
    def space(self) -> np.ndarray:
        return IS_SPACE[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        word = ~self.space
        first, last = word.copy(), word.copy()
        first[1:] &= self.space[:-1]
        last[:-1] &= self.space[1:]
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(word))]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._edges[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Per document, the number of words before it; one entry more than documents."""
        return np.searchsorted(self.word_starts, self.offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _POWERS.get(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span by its content alone."""
        _, down = _POWERS.get(len(self.data) + 1)
        return mix64((self._sums[ends] - self._sums[starts]) * down[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``width`` words within one document."""
        h = self.word_hashes
        room = np.repeat(self.word_offsets[1:], self.n_words)
        first = np.flatnonzero(np.arange(len(h)) + width <= room)
        return combine([h[first + i] for i in range(width)]), first

    def per_doc(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sums of ``values`` between consecutive ``bounds``."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]]


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """Order-dependent hash of equally long hash columns."""
    out = np.full(len(parts[0]), len(parts), np.uint64)
    for p in parts:
        out = mix64(out * np.uint64(_BASE) + p)
    return out


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column, nulls as empty values."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, pa.scalar("" if pa.types.is_string(texts.type) else b"", texts.type))
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offs, data = texts.buffers()
    if not len(texts) or offs is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offs, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def slices(texts: pa.Array, fold_case: bool = False, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, TextSlice]]:
    """Cut a column into runs of whole documents of about ``size`` bytes.

    Yields the first and last (exclusive) row of each run and its slice; a
    longer document makes a run of its own."""
    data, offsets = buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        lo, hi = offsets[row], offsets[end]
        yield row, end, TextSlice(data[lo:hi], offsets[row:end + 1] - lo, fold_case)
        row = end
