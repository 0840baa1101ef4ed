"""Near-duplicate documents by MinHash: many hash minima, banding, verification, components.

1. A document's set is that of its runs of three words; letters A to Z count as lower-case.
   Documents with equal sets collapse into one.
2. Each set gets 192 minima of universal hash functions.  Sets that agree on one of 32 bands
   of six minima share a bucket; a pair at the threshold of 0.85 shares none once in 4 million.
3. Within a bucket, sets whose minima agree too rarely for the threshold are told apart.  What
   is left links sets into clusters.
4. Within a cluster, links are confirmed on the full sets, and connected components of the
   confirmed links give the groups.

Steps 3 and 4 don't compare all pairs.  First every member of a group is compared with one of
them.  That links most members of a group of copies, however large.  Then the members outside
the largest component are compared with all others, in blocks of bounded size.  Pairs that stay
uncompared lie in one component already, so no component depends on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.ngram_join import _Forest, _groups
from roadflow.llm.words import mix, span_hashes, split_words, text_chunks
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

BANDS, BAND_MINIMA = 32, 6
BLOCK_MEMBERS = 500

_FACTORS, _ADDENDS = np.random.default_rng(23).integers(0, 2**64, (2, BANDS * BAND_MINIMA), dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: For each row, the row of its query: whether the two are near.
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]


def group_near_duplicates(docs: DataFrame, percent: int = 85, n: int = 3) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row:
    doc_id, n_shingles (size of its set), component_id (the least doc_id of its group) and kept
    (whether that is its own).  A text with fewer than ``n`` words has one shingle, all of it; a
    null text, or one without words, has none and is alone in its group.  A document without
    doc_id is grouped like others, but named, and kept, only where no other of its group has
    one.  Rows that repeat a doc_id are all kept or all not.
    """
    keyed = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    rows = keyed.mapInArrow(
        lambda b: _signatures(b, n), "doc_id long, text_key string, n_shingles long, key binary, minima array<smallint>"
    )
    rows = reliable_checkpoint(rows)
    filled = rows.where("n_shingles > 0")
    # any document of a set stands for it
    sets = filled.groupBy("key").agg(F.min(F.struct("doc_id", "text_key")).alias("of"), F.first("minima").alias("minima"))
    sets = reliable_checkpoint(sets.select("key", "of.*", "minima"))

    similar = _least_equal(percent / 100)
    clusters = _linked(_buckets(sets), sets.select("key", F.col("minima").alias("content")), lambda t: _near_minima(t, similar))
    clusters = reliable_checkpoint(clusters)
    wanted = broadcast_if_small(clusters.join(sets, F.col("node") == F.col("key")).select("key", "doc_id", "text_key"), 500_000)
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_key"] == wanted["text_key"])
    texts = keyed.join(wanted, same).select("key", F.col("text").alias("content")).dropDuplicates(["key"])
    members = clusters.select(F.xxhash64("component").alias("group"), F.col("node").alias("key"))
    groups = _linked(members, texts, lambda t: _near_sets(t, percent, n))

    named = sets.select("key").join(groups, F.col("key") == F.col("node"), "left").select("key", F.coalesce("component", "key").alias("component"))
    ids = filled.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(named, "key")
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # stored first, so that Spark can split the rows of a set with very many documents
    per_set = reliable_checkpoint(ids.join(least, "component").select("key", "component_id"))
    out = rows.select("doc_id", "n_shingles", "key").join(broadcast_if_small(per_set, 500_000), "key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _buckets(sets: DataFrame) -> DataFrame:
    """Sets (key) that share a band's minima (group); of equal buckets only one stays."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("minima", i * BAND_MINIMA + 1, BAND_MINIMA))
    )
    shared = sets.select("key", F.explode(bands).alias("group"))
    members = F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("members")
    sizes = shared.groupBy("group").agg(F.count("*").alias("size"), members).where("size > 1")
    return shared.join(sizes.groupBy("size", "members").agg(F.min("group").alias("group")), "group").select("group", "key")


def _linked(members: DataFrame, contents: DataFrame, near: Callable[[pa.Table], Near]) -> DataFrame:
    """Components (node, component) of the near pairs within each group of ``members`` (group, key).

    ``contents`` (key, content) holds what ``near`` compares.
    """
    members, contents = reliable_checkpoint(members), reliable_checkpoint(contents)
    first = members.groupBy("group").agg(F.min("key").alias("key"))
    found = reliable_checkpoint(connected_components(_compared(members, first, contents, near)))
    placed = members.join(found, F.col("key") == F.col("node"), "left").select("group", "key", F.coalesce("component", "key").alias("component"))
    counts = placed.groupBy("group", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("group").agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    apart = largest.where("parts > 1").select("group", F.col("largest.component").alias("main"))
    outside = reliable_checkpoint(placed.join(apart, "group").where("component != main").select("group", "key"))
    if outside.isEmpty():
        return found
    mixed = members.join(outside.select("group").distinct(), "group", "left_semi")
    more = _compared(mixed, outside, contents, near)
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def _compared(members: DataFrame, queries: DataFrame, contents: DataFrame, near: Callable[[pa.Table], Near]) -> DataFrame:
    """Links (a, b) that connect every query of a group with all near members of the group.

    Members and queries are dealt to cells of at most about ``BLOCK_MEMBERS`` of each.
    """
    blocks = lambda df, name: df.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias(name))
    sizes = reliable_checkpoint(blocks(members, "parts").join(blocks(queries, "blocks"), "group"))
    own = lambda count: F.pmod(F.xxhash64("key"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sides = [
        df.join(sizes, "group").select("group", "key", F.lit(asked).alias("asked"), part.alias("part"), "blocks").select(
            "group", "key", "asked", "part", block.alias("block")
        )
        for df, asked, part, block in (
            (members, False, own("parts"), every("blocks")),
            (queries, True, every("parts"), own("blocks")),
        )
    ]
    cells = sides[0].union(sides[1]).select(F.xxhash64("group", "part", "block").alias("cell"), "key", "asked")
    dealt = cells.join(contents, "key").repartition("cell").sortWithinPartitions("cell", F.desc("asked"))
    return dealt.mapInArrow(lambda b: _links(b, near), "a binary, b binary")


def _links(batches: Iterator[pa.RecordBatch], near: Callable[[pa.Table], Near]) -> Iterator[pa.RecordBatch]:
    """Compare all rows of each cell with its queries, which come first."""
    for table in _groups(batches, "cell"):
        cell, asked = table.column("cell").to_numpy(), table.column("asked").to_numpy()
        begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        sizes = np.diff(np.append(begins, len(cell)))
        begin, queries = np.repeat(begins, sizes), np.repeat(np.add.reduceat(asked.astype(int), begins), sizes)
        forest, is_near = _Forest(len(cell)), near(table)
        for i in range(queries.max()):  # the i-th query of every cell at once
            rows = np.flatnonzero(queries > i)
            query = begin[rows] + i
            apart = forest.roots(rows) != forest.roots(query)
            rows, query = rows[apart], query[apart]
            linked = is_near(rows, query)
            forest.join(rows[linked], query[linked])
        keys, roots = table.column("key").combine_chunks(), forest.roots(np.arange(len(cell)))
        linked = np.flatnonzero(roots != np.arange(len(cell)))
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(roots[linked]))], ["a", "b"])


def _near_minima(table: pa.Table, least: int) -> Near:
    minima = table.column("content").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return lambda rows, query: (minima[rows] == minima[query]).sum(1) >= least


def _near_sets(table: pa.Table, percent: int, n: int) -> Near:
    first, grams = [np.zeros(1, np.int64)], []
    for _, _, begins, found in _shingle_sets(table.column("content").combine_chunks(), n):
        first.append(begins[1:] + first[-1][-1])
        grams.append(found)
    first, grams = np.concatenate(first), np.concatenate(grams)
    size = np.diff(first)

    def near(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows), bool)
        for q in np.unique(query):
            of = np.flatnonzero(query == q)
            of = of[100 * np.minimum(size[rows[of]], size[q]) >= percent * np.maximum(size[rows[of]], size[q])]
            if len(of):
                lengths = size[rows[of]]
                begins = np.cumsum(lengths) - lengths
                at = np.repeat(first[rows[of]] - begins, lengths) + np.arange(lengths.sum())
                own = grams[first[q] : first[q + 1]]
                place = np.minimum(np.searchsorted(own, grams[at]), len(own) - 1)
                shared = np.add.reduceat((own[place] == grams[at]).astype(np.int64), begins)
                out[of] = 100 * shared >= percent * (lengths + size[q] - shared)
        return out

    return near


def _shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, offsets, sorted distinct shingle hashes) for runs of rows."""
    for low, high, data, offsets in text_chunks(texts):
        words = split_words(_LOWER[data], offsets)
        starts, grams = words.grams(n)
        short = np.flatnonzero((words.counts > 0) & (words.counts < n))
        whole = span_hashes(words.hash, words.first[short], words.first[short + 1])
        rows = np.append(np.searchsorted(words.first, starts, "right") - 1, short)
        grams = np.append(grams, whole)
        order = np.lexsort((grams, rows))
        rows, grams = rows[order], grams[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
        yield low, high, np.searchsorted(rows[new], np.arange(high - low + 1)), grams[new]


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit key and 16-bit minima of each document's set."""
    for batch in batches:
        for low, high, first, grams in _shingle_sets(batch.column("text"), n):
            size = np.diff(first)
            filled = np.flatnonzero(size)
            begins = first[:-1][filled]
            key = np.zeros((high - low, 2), np.uint64)
            minima = np.zeros((high - low, BANDS * BAND_MINIMA), np.int16)
            if len(filled):
                key[filled, 0] = np.add.reduceat(mix(grams), begins)
                key[filled, 1] = np.add.reduceat(mix(grams + _FACTORS[0]), begins)
                for k, (factor, addend) in enumerate(zip(_FACTORS | np.uint64(1), _ADDENDS)):
                    least = np.minimum.reduceat(grams * factor + addend, begins)
                    minima[filled, k] = (mix(least) >> np.uint64(48)).astype(np.uint16).view(np.int16)
            kept = [batch.column(c).slice(low, high - low) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [
                    *kept,
                    pa.array(size.astype(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), high - low, [None, pa.py_buffer(key)]).cast(pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(minima.ravel()), minima.shape[1]).cast(pa.list_(pa.int16())),
                ],
                ["doc_id", "text_key", "n_shingles", "key", "minima"],
            )


def _least_equal(similarity: float, minima: int = BANDS * BAND_MINIMA, missed: float = 1e-9) -> int:
    """Fewest equal minima of a pair at the threshold, but for the given chance."""
    chance = 0.0
    for equal in range(minima + 1):
        chance += math.comb(minima, equal) * similarity**equal * (1 - similarity) ** (minima - equal)
        if chance > missed:
            return equal
    return minima
