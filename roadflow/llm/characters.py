"""Characters of whole texts as numpy arrays, for tasks that read Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadflow.llm.words import text_chunks

CODE_POINTS = 0x110000


def character_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, code points, offsets) for runs of rows; nulls are empty."""
    for low, high, data, offsets in text_chunks(texts):
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        yield low, high, codes, begins[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i, 0 where that is empty."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return out
