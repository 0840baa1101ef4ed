"""Find benchmark items inside documents, by MinHash search and exact containment.

A short item is a tiny part of a long document, so their sets have a low Jaccard
similarity and MinHash would miss it.  Items are therefore partitioned by size, and for
each size class a document is searched in overlapping windows of twice the class's
largest item.  An item that lies in a document lies whole in one window, whose similarity
to it is then at least 0.18: of 64 MinHash values none agrees once in 300,000 cases.
Candidates are verified on the exact sets.

Words ignore case and all punctuation, typographic quotes and dashes included.  The items are the query set: they are sent to the
tasks in blocks of a fixed size, with one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import Words, word_chunks

VALUES = 64
#: Separates words, as does any punctuation in ASCII.
NOT_ASCII_PUNCTUATION = r"[\p{P}\p{S}\p{Z}&&[^\x00-\x7F]]"
BLOCK_ITEMS = 20_000
_SEEDS = np.random.default_rng(7).integers(0, 2**64, (VALUES, 2), dtype=np.uint64) | np.uint64(1)


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """Documents that hold at least ``threshold`` of an item's ``n``-word runs.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Returns doc_id, item_id
    and containment, one row per document and item found.  Null texts, and items of under
    ``n`` words, match nothing.
    """
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    plain = F.regexp_replace(F.lower("text"), NOT_ASCII_PUNCTUATION, " ").alias("text")
    texts, items = docs.select("doc_id", plain), items.select("item_id", plain)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(_Items(rows, n))
        found.append(
            texts.mapInArrow(
                lambda b, index=index: _search(b, index.value, threshold, n), "doc_id long, item_id long, containment double"
            )
        )
    return reduce(DataFrame.unionAll, found)


class _Items:
    """Exact sets of the items, and their MinHash values by size class."""

    def __init__(self, rows: pa.Table, n: int):
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        for low, _, words in word_chunks(rows.column("text").combine_chunks(), fold=True):
            for row, grams in _sets(words, n):
                self.ids.append(rows.column("item_id")[low + row].as_py())
                self.sets.append(grams)
        size = np.array([len(s) for s in self.sets], np.int64)
        self.classes = []
        for bits in np.unique([int(s).bit_length() for s in size]):
            members = np.flatnonzero((size >= 1 << (bits - 1)) & (size < 1 << bits))
            least = np.array([[((self.sets[i] ^ a) * b).min() for a, b in _SEEDS] for i in members]).T
            order = np.argsort(least, axis=1)
            mask = (1 << int(16 * least.size).bit_length()) - 1
            seen = np.zeros(mask + 1, bool)  # lets most windows pass without a search
            seen[(least & np.uint64(mask)).astype(np.int64)] = True
            self.classes.append((1 << int(bits), np.take_along_axis(least, order, 1), members[order], seen))


def _sets(words: Words, n: int) -> Iterator[tuple[int, np.ndarray]]:
    starts, grams = words.grams(n)
    first = np.searchsorted(starts, words.first)
    for row in np.flatnonzero(np.diff(first)):
        yield int(row), np.unique(grams[first[row] : first[row + 1]])


def _search(batches: Iterator[pa.RecordBatch], items: _Items, threshold: float, n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        for low, _, words in word_chunks(batch.column("text"), fold=True):
            starts, grams = words.grams(n)
            if not len(grams) or not items.ids:
                continue
            first = np.searchsorted(starts, words.first)
            for row, item in sorted(_candidates(first, grams, items)):
                own = np.unique(grams[first[row] : first[row + 1]])
                share = np.isin(items.sets[item], own, assume_unique=True).mean()
                if share >= threshold:
                    out.append((batch.column("doc_id")[low + row].as_py(), items.ids[item], float(share)))
        columns = list(zip(*out)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            ["doc_id", "item_id", "containment"],
        )


def _candidates(first: np.ndarray, grams: np.ndarray, items: _Items) -> set[tuple[int, int]]:
    """Pairs (text, item) with an equal MinHash value in some window of the text."""
    pairs = set()
    layouts = []
    for size, least, members, seen in items.classes:
        blocks = -(-np.diff(first) // size)  # of each text; a window is a block and the next
        row = np.repeat(np.arange(len(blocks)), blocks)
        place = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        layouts.append((first[row] + place * size, row, np.flatnonzero(row[1:] == row[:-1])))
    for k, (a, b) in enumerate(_SEEDS):
        values = (grams ^ a) * b
        for (size, least, members, seen), (begin, row, paired) in zip(items.classes, layouts):
            window = np.minimum.reduceat(values, begin)
            window[paired] = np.minimum(window[paired], window[paired + 1])
            maybe = np.flatnonzero(seen[(window & np.uint64(len(seen) - 1)).astype(np.int64)])
            low, high = (np.searchsorted(least[k], window[maybe], side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low):
                pairs.update((int(row[maybe[i]]), int(m)) for m in members[k, low[i] : high[i]])
    return pairs
