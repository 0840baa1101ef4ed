"""Compress vectors to short codes: each part of a vector becomes the number of its nearest entry.

A vector of whole numbers is cut into equal consecutive parts, and every part position has a
codebook of a few entries, learnt by k-means in whole numbers, so that any run gives the same
result whatever the order and the split of the rows.

Rows are kept in blocks with a dictionary per dimension: the distinct values of the block, and
each row's place among them.  Distances never touch the vectors again.  For each dimension the
squared differences of all distinct values to all entries are tabulated once for a block; a
part's distances are rows gathered from these tables and added up.  Tasks send one sum and one
count for each component of the codebooks, whatever the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import reliable_checkpoint

BLOCK_ROWS = 8192
#: Whole numbers beyond this count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


@dataclass
class Codebooks:
    """Entries per part: ``parts[p][e]`` are the components of entry ``e`` of part ``p``."""

    parts: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all components, by part, entry and position, as decimals joined by commas."""
        numbers = (str(x) for part in self.parts for x in part.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that read them.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are kept, but for ``code``
    and ``error``, which the result adds: the entry number of each part, and the squared
    distance between the vector and its entries.  Each component x counts as floor(scale * x).

    The codebooks start from the vectors of the smallest ids (ties by the vector; rows without
    an id come last), with fewer entries if there are fewer vectors.  An entry that no part is
    nearest to stays as it is; ties go to the lower number.  Dropped are vectors that are null
    or hold a null or a value that isn't finite, and those whose length isn't that of the first
    vector.  An empty table gives no rows and empty codebooks.
    """
    vectors = vectors.drop("code", "error")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    length = len(first[0][0]) if first else 0
    start = [v for (v,) in first if len(v) == length]
    start = _whole(np.array(start, dtype=float).reshape(len(start), length), scale)
    books = Codebooks([start[:, at] for at in np.array_split(np.arange(length), parts)])

    kept = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in vectors.schema if f.name != "embedding")
    rows = f"rows array<struct<{kept}>>"
    alike = usable.where(F.size("embedding") == length)
    blocks = reliable_checkpoint(alike.mapInArrow(lambda b: _blocks(b, scale), f"{rows}, values array<array<bigint>>, codes binary"))
    for _ in range(rounds):
        sums = blocks.select("values", "codes").mapInArrow(_summing(books), "cell int, total long, members long")
        moved = sums.groupBy("cell").agg(F.sum("total"), F.sum("members")).collect()  # one row per component at most
        books = _moved(books, {cell: total // members for cell, total, members in moved})
    coded = blocks.mapInArrow(_coding(books), f"{rows}, code array<array<int>>, error array<bigint>")
    each = coded.select(F.explode(F.arrays_zip("rows", "code", "error")).alias("r"))
    return each.select("r.rows.*", "r.code", "r.error"), books


def _whole(x: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(x * scale), -LARGEST, LARGEST).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Rows in blocks, with their vectors as places in a dictionary per dimension."""
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(low, BLOCK_ROWS)
            flat = block.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
            whole = _whole(flat.reshape(block.num_rows, -1), scale)
            dictionaries = [np.unique(column, return_inverse=True) for column in whole.T]
            codes = np.array([places for _, places in dictionaries], np.uint16)
            names = [n for n in block.schema.names if n != "embedding"]
            rows = pa.StructArray.from_arrays([block.column(n) for n in names], names)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                    pa.array([[values for values, _ in dictionaries]], pa.list_(pa.list_(pa.int64()))),
                    pa.array([codes.tobytes()], pa.binary()),
                ],
                ["rows", "values", "codes"],
            )


def _dictionaries(batch: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Each block's distinct values per dimension, and the rows' places among them."""
    for values, codes in zip(batch.column("values"), batch.column("codes")):
        values = [v.values.to_numpy() for v in values.values]
        yield values, np.frombuffer(codes.as_py(), np.uint16).reshape(len(values), -1)


def _nearest(books: Codebooks, values: list[np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry of every part, and the squared distances of these."""
    nearest, least = [], []
    dimension = 0
    for part in books.parts:
        distances = np.zeros((codes.shape[1], len(part)), np.int64)
        for entry_values in part.T:
            table = (values[dimension][:, None] - entry_values[None, :]) ** 2
            distances += table[codes[dimension]]
            dimension += 1
        nearest.append(distances.argmin(1))
        least.append(distances.min(1))
    return np.array(nearest), np.array(least)


def _summing(books: Codebooks):
    """Sums and numbers of the parts nearest to each entry, by component of the codebooks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = ([np.zeros(p.shape, np.int64) for p in books.parts] for _ in range(2))
        for batch in batches:
            for values, codes in _dictionaries(batch):
                dimension = 0
                for p, near in enumerate(_nearest(books, values, codes)[0]):
                    entries, width = totals[p].shape
                    members[p] += np.bincount(near, minlength=entries)[:, None]
                    for at in range(width):
                        numbers = values[dimension][codes[dimension]]
                        # exact: a block's sums stay far below 2**53
                        totals[p][:, at] += np.bincount(near, numbers, entries).astype(np.int64)
                        dimension += 1
        total, count = (np.concatenate([np.empty(0, np.int64), *(p.ravel() for p in x)]) for x in (totals, members))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(total[used]), pa.array(count[used])], ["cell", "total", "members"]
        )

    return run


def _moved(books: Codebooks, cells: dict[int, int]) -> Codebooks:
    out, begin = [], 0
    for part in books.parts:
        flat = [cells.get(begin + i, x) for i, x in enumerate(part.ravel().tolist())]
        out.append(np.array(flat, np.int64).reshape(part.shape))
        begin += part.size
    return Codebooks(out)


def _coding(books: Codebooks):
    """Codes and errors of the rows of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (values, codes) in enumerate(_dictionaries(batch)):
                near, least = _nearest(books, values, codes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("rows").slice(i, 1),
                        pa.array([near.T.tolist()], pa.list_(pa.list_(pa.int32()))),
                        pa.array([least.sum(0)], pa.list_(pa.int64())),
                    ],
                    ["rows", "code", "error"],
                )

    return run
