"""Link documents whose word n-gram sets are similar (Jaccard), with Bayesian pruning.

1. Equal texts collapse into one, so copies cost one row.
2. Each text gets 128 MinHash values.  Texts that agree on one of 32 bands of four
   values are candidates; a pair at the threshold of 0.8 is missed once in 20 million.
3. Candidates compare their values 16 at a time.  A pair is dropped as soon as the
   posterior probability that its similarity reaches the threshold, from a uniform prior
   and the matches so far, is below ``TOLERANCE``.
4. The pairs left only serve to gather texts into clusters.  Within each cluster all
   pairs are verified on their exact n-gram sets, so every link is found and counted.

Pairs are never written out.  A band or cluster of any size is cut into cells of bounded
size, one for each two of its parts; tasks emit counts and one link per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.words import Words, mix, span_hashes, word_chunks
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

BANDS, BAND_VALUES = 32, 4
TOLERANCE = 1e-7
STEP = 16
CELL_TEXTS = 1000

_SEEDS = np.random.default_rng(5).integers(0, 2**64, (2, BANDS * BAND_VALUES), dtype=np.uint64)


def link_similar(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """Classes of documents linked by a similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` and ``text``.  The sets are of ``n`` consecutive words; a
    shorter text counts as one n-gram.  Returns one row per row: doc_id, text_key (MD5 of
    the text), class_id (the least doc_id of all documents linked to it, directly or
    through others), class_key (the text_key of that document) and links (how many other
    documents reach the threshold).  A null text, or one without words, is linked to
    nothing: its class is itself.  Documents with a null doc_id are linked like others; a
    class_id is null only if all of the class are.
    """
    keyed = docs.select("doc_id", F.col("text"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    rows = reliable_checkpoint(
        keyed.mapInArrow(lambda b: _signatures(b, n), "doc_id long, text_key string, bands array<long>")
    )
    texts = rows.where("bands is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    bands = rows.where("bands is not null").select("text_key", "bands").distinct()
    clusters = connected_components(_candidates(bands, threshold))
    clusters = reliable_checkpoint(clusters.withColumnsRenamed({"node": "text_key", "component": "cluster"}).join(texts, "text_key"))
    members = keyed.join(broadcast_if_small(clusters, 500_000), ["text_key", "doc_id"])
    unnamed = broadcast_if_small(clusters.where("doc_id is null").drop("doc_id"), 500_000)
    members = members.unionByName(keyed.where("doc_id is null").join(unnamed, "text_key").dropDuplicates(["text_key"]))
    verified = reliable_checkpoint(
        _in_cells(members, _cells(clusters.select("text_key", "cluster"), "cluster"), "cluster", ["text_key", "copies", "text"]).mapInArrow(
            lambda b: _verified(b, threshold, n), "text_key string, links long, linked string"
        )
    )
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    groups = connected_components(verified.select(F.col("text_key").alias("a"), F.col("linked").alias("b")))
    groups = groups.withColumnRenamed("node", "text_key").join(texts, "text_key")
    first = groups.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"))
    groups = groups.join(first, "component").select("text_key", "first")
    per_text = texts.join(groups, "text_key", "left").join(links, "text_key", "left").select(
        "text_key",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("first.text_key", "text_key").alias("class_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    # stored first, so that Spark can split the rows of a text with very many copies
    return rows.select("doc_id", "text_key").join(reliable_checkpoint(per_text), "text_key", "left").select(
        "doc_id",
        "text_key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_key", "text_key").alias("class_key"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def _candidates(bands: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all texts of which a pair survives the pruning."""
    shared = bands.select("text_key", F.posexplode("bands").alias("band", "value"))
    shared = shared.select("text_key", F.xxhash64("band", "value").alias("band"))
    cells = _cells(shared, "band")
    rows = _in_cells(cells.select("text_key", "band").distinct().join(bands, "text_key"), cells, "band", ["text_key", "bands"])
    return rows.mapInArrow(lambda b: _surviving(b, threshold), "a string, b string")


def _cells(members: DataFrame, group: str) -> DataFrame:
    """Members of groups of two or more, with their part of the group.

    Groups above ``CELL_TEXTS`` are cut into parts of about that size.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / CELL_TEXTS).cast("int").alias("parts"), F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("text_key"), "parts").cast("int").alias("part")
    return members.join(sizes.where("size > 1"), group).select("text_key", group, "parts", part)


def _in_cells(rows: DataFrame, cells: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Rows dealt to one task per cell: every two parts of a group meet in one cell."""
    placed = rows.join(cells, ["text_key", group])
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    placed = placed.select(group, "part", *columns, other)
    cell = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")).alias("cell")
    placed = placed.select(cell, F.when(F.col("part") != F.col("other"), F.col("part")).alias("side"), *columns)
    return placed.repartition("cell").sortWithinPartitions("cell")


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """MinHash values of 16 bits, four to a long, so that each long is a band."""
    for batch in batches:
        for low, high, words in word_chunks(batch.column("text")):
            first, grams = _gram_sets(words, n)
            filled = np.flatnonzero(np.diff(first))
            out = np.zeros((high - low, BANDS * BAND_VALUES), np.uint16)
            for k, (a, b) in enumerate(_SEEDS.T):
                if len(filled):
                    least = np.minimum.reduceat((grams ^ a) * (b | np.uint64(1)), first[:-1][filled])
                    out[filled, k] = mix(least) >> np.uint64(48)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(out.view(np.int64).ravel()), BANDS)
            bands = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.where(np.diff(first), BANDS, 0))), pa.int32(), mask=np.append(np.diff(first) == 0, False)),
                bands.take(pa.array(filled)).flatten(),
            )
            keys = [batch.column(c).slice(low, high - low) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*keys, bands], ["doc_id", "text_key", "bands"])


def _gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's n-gram hashes with their offsets; a text shorter than n has one."""
    starts, grams = words.grams(n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        begin = words.first[short]
        starts = np.append(starts, begin)
        grams = np.append(grams, span_hashes(words.hash, begin, words.first[short + 1]))
        order = np.argsort(starts, kind="stable")
        starts, grams = starts[order], grams[order]
    return np.searchsorted(starts, words.first), grams


def least_matches(threshold: float, values: int) -> int:
    """Fewest equal values of ``values`` that keep a pair.

    With a uniform prior the posterior is Beta(m + 1, values - m + 1), whose mass above
    the threshold is the chance of at most m hits in values + 1 trials.
    """
    total = 0.0
    for m in range(values + 1):
        total += math.comb(values + 1, m) * threshold**m * (1 - threshold) ** (values + 1 - m)
        if total >= TOLERANCE:
            return m
    return values


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


class _Forest:
    """Union of rows, many at once; every root is the least row of its tree."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        rows = self.up[rows]
        while True:
            above = self.up[rows]
            if np.array_equal(above, rows):
                return rows
            rows = above

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.up, np.maximum(a, b), np.minimum(a, b))


def _surviving(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each cell, step by step; link those with a surviving pair."""
    steps = [(k, least_matches(threshold, k)) for k in range(STEP, BANDS * BAND_VALUES + 1, STEP)]
    for table in _groups(batches, "cell"):
        cell = table.column("cell").to_numpy()
        side = table.column("side").fill_null(-1).to_numpy()
        values = table.column("bands").combine_chunks().flatten().to_numpy().view(np.uint16).reshape(len(cell), -1)
        forest = _Forest(len(cell))
        a = np.arange(len(cell))
        for apart in range(1, len(cell)):
            a = a[a + apart < len(cell)]
            a = a[cell[a] == cell[a + apart]]  # rows of a cell are neighbours
            if not len(a):
                break
            left = a[(side[a] != side[a + apart]) | (side[a] < 0)]
            left = left[forest.roots(left) != forest.roots(left + apart)]  # already in one cluster
            same = np.zeros(len(left), np.int64)
            for upto, least in steps:
                same += (values[left, upto - STEP : upto] == values[left + apart, upto - STEP : upto]).sum(1)
                keep = same >= least
                left, same = left[keep], same[keep]
            forest.join(left, left + apart)
        keys, roots = table.column("text_key").combine_chunks(), forest.roots(np.arange(len(cell)))
        linked = np.flatnonzero(roots != np.arange(len(cell)))
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(roots[linked]))], ["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch], threshold: float, n: int) -> Iterator[pa.RecordBatch]:
    """Exact links of each text within its cells, and one text it is linked to."""
    for table in _groups(batches, "cell"):
        cell = table.column("cell").to_numpy()
        bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield _exact(table.slice(low, high - low), threshold, n)


def _exact(table: pa.Table, threshold: float, n: int) -> pa.RecordBatch:
    keys = table.column("text_key").combine_chunks()
    side, copies = table.column("side").fill_null(-1).to_numpy(), table.column("copies").to_numpy()
    # a document stored twice arrives twice
    _, once = np.unique(keys.to_numpy(zero_copy_only=False).astype(str), return_index=True)
    sets: list[np.ndarray] = []
    for _, _, words in word_chunks(table.column("text").combine_chunks()):
        first, grams = _gram_sets(words, n)
        sets += [np.unique(grams[i:j]) for i, j in zip(first[:-1], first[1:])]
    sets = [sets[i] for i in once]
    side, copies, keys = side[once], copies[once], keys.take(pa.array(once))
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    owners, begin = owner[order], np.searchsorted(gram[order], np.arange(gram.max() + 2))
    forest, links = _Forest(len(sets)), np.zeros(len(sets), np.int64)
    ends = np.cumsum(size)
    for i in range(len(sets)):
        own = gram[ends[i] - size[i] : ends[i]]
        many = begin[own + 1] - begin[own]
        at = np.repeat(begin[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        near = shared >= threshold * (size[i] + size - shared) - 1e-9
        near &= (side != side[i]) | (side < 0)
        near[i] = False
        links[i] = copies[near].sum()
        near = np.flatnonzero(near)
        forest.join(np.full(len(near), i), near)
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(links), keys.take(pa.array(forest.roots(np.arange(len(sets)))))], ["text_key", "links", "linked"]
    )
