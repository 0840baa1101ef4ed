"""Words of whole texts as numpy arrays, for tasks that read Arrow batches.

A word is a maximal run of characters other than space and the control characters
tab to carriage return; case and punctuation stay.  With ``fold`` all ASCII punctuation
separates words too and the case of ASCII letters is ignored.  Texts are handled in chunks of a
few megabytes, so a task's memory follows its longest text, not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = _SEPARATOR.copy()
_PUNCTUATION[[b for b in range(0x80) if not chr(b).isalnum()]] = True
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n``."""
    global _powers
    while len(_powers[0]) < n:
        k = len(_powers[0])
        steps = (pow(_BASE, k, 2**64), pow(_BASE, -k, 2**64))
        _powers = tuple(np.concatenate([p, p * np.uint64(s)]) for p, s in zip(_powers, steps))
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]`` that does not depend on where it stands."""
    up, down = _powers_to(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text starts, and the end
    first: np.ndarray
    start: np.ndarray  # byte offsets of each word in data
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``n`` words within one text."""
        starts = np.arange(max(0, len(self.hash) - n + 1))
        rows = self.rows()
        starts = starts[rows[: len(starts)] == rows[n - 1 :]] if len(starts) else starts
        return starts, span_hashes(self.hash, starts, starts + n)


def split_words(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    inside = ~(_PUNCTUATION if fold else _SEPARATOR)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]  # texts are not joined to their neighbours
    begins[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = (_FOLDED_CODES if fold else BYTE_CODES)[data]
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, span_hashes(codes, start, end))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``chunk_bytes``; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + chunk_bytes, "right")) - 1)
        high = min(high, len(texts))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_chunks(texts: pa.Array, fold: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, end row, words) for runs of rows."""
    for low, high, data, offsets in text_chunks(texts):
        yield low, high, split_words(data, offsets, fold)
