"""Remove long word spans that an earlier document, or the same one, already holds.

Every run of ``span`` words is an edge of a De Bruijn graph over the corpus.  Edges are
not shuffled one by one.  Neighbouring edges that share their smallest inner word run (a
minimizer) form a path, and a path travels as one row:

1. each task hashes its paths and keeps the first of equal ones;
2. a shuffle on the minimizer compacts the rest: a path seen earlier is a repeat as a
   whole, and where different paths meet at one minimizer the graph branches;
3. only the edges at branches, and of paths that run in a loop, are then compared one by one, in the same way;
4. the repeats' source coordinates are joined to the texts, whose covered words go.

"Earlier" means a smaller doc_id (null first), or the same document and a smaller start.
Rows that repeat a doc_id with the same text are one document; with another text they are
ordered by a fingerprint of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.words import Words, span_hashes, word_chunks
from roadflow.session import reliable_checkpoint

ANCHOR_WORDS = 5
FLUSH_ROWS = 1_000_000
#: A start counts words; the bits above hold the text's fingerprint.
START_BITS = 40
#: Spans (of 32 bytes) that are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_SPANS = 4_000_000
NO_ID = -(2**63)

_PATHS = "anchor long, path long, doc long, at long, edges long, knot boolean, repeat boolean"


def remove_repeated_spans(docs: DataFrame, span: int = 20) -> DataFrame:
    """Documents without the words of spans that also start earlier in the corpus.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns one row per row: doc_id,
    n_words, n_removed and text, the words that stay joined by single spaces (empty for
    a null or empty text).
    """
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.shiftleft(F.xxhash64("text").bitwiseAND(0x7FFFFF), START_BITS)).alias("at"),
    )
    paths = texts.select("doc", "at", "text").mapInArrow(lambda b: _first_of_equal(_paths(b, span)), _PATHS)
    found = reliable_checkpoint(_judge(paths))
    branches = reliable_checkpoint(_by_document(found.where("not repeat"), "branches"))
    edges = texts.join(_if_small(branches), ["doc", "at"]).select("doc", "at", "text", "branches")
    edges = edges.mapInArrow(lambda b: _first_of_equal(_edges(b, span)), _PATHS)
    repeats = reliable_checkpoint(_by_document(found.where("repeat").unionByName(_judge(edges)), "repeats"))
    return (
        texts.join(_if_small(repeats), ["doc", "at"], "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(lambda b: _without(b, span), "doc_id long, n_words long, n_removed long, text string")
    )


def _if_small(spans: DataFrame) -> DataFrame:
    total = spans.agg(F.sum(F.size(spans.columns[-1]))).first()[0] or 0
    return F.broadcast(spans) if total + spans.count() <= MAX_BROADCAST_SPANS else spans


def _judge(paths: DataFrame) -> DataFrame:
    """Paths that start earlier too (repeat), and paths at minimizers where others meet."""
    anchor = Window.partitionBy("anchor")
    place = F.struct("doc", "at")
    return (
        paths.withColumn("branch", F.col("knot") | (F.min("path").over(anchor) != F.max("path").over(anchor)))
        .withColumn("earliest", F.min(place).over(Window.partitionBy("anchor", "path")))
        .withColumn("repeat", F.col("repeat") | (F.col("earliest") != place))
        .where("repeat or branch")
        .select("doc", "at", "edges", "repeat")
    )


def _by_document(spans: DataFrame, name: str) -> DataFrame:
    """One row per text with its spans, at most as many as it has words."""
    text = F.shiftleft(F.shiftright("at", START_BITS), START_BITS)
    return (
        spans.select("doc", text.alias("text_at"), (F.col("at") - text).alias("start"), "edges")
        .groupBy("doc", F.col("text_at").alias("at"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "edges"))).alias(name))
    )


def _paths(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[dict]:
    """Paths of edges that share a minimizer, for each chunk of texts."""
    for batch in batches:
        doc, at = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "at"))
        for low, _, words in word_chunks(batch.column("text")):
            starts, edge = words.grams(span)
            if not len(starts):
                continue
            size = min(ANCHOR_WORDS, span)
            heads = np.arange(len(words.hash) - size + 1)
            least = span_hashes(words.hash, heads, heads + size)
            width = span - size + 1  # runs of `size` words in an edge
            reach = 1
            while reach < width:  # sliding minimum by doubling
                step = min(reach, width - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            least, rows = least[starts], words.rows()[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(starts)) - 1
            begin, row = starts[first], rows[first]
            loop = np.zeros(len(starts), bool)  # an edge met again nearby, as in "a b a b a b"
            for step in range(1, width):
                loop[step:] |= edge[step:] == edge[:-step]
            yield {
                "anchor": least[first].view(np.int64),
                "path": span_hashes(words.hash, begin, starts[last] + span).view(np.int64),
                "doc": doc[low + row],
                "at": at[low + row] + begin - words.first[row],
                "edges": last - first + 1,
                "knot": (last - first >= width) | np.logical_or.reduceat(loop, first),
            }


def _edges(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[dict]:
    """The single edges of each text's branching paths."""
    for batch in batches:
        doc, at = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "at"))
        for low, high, words in word_chunks(batch.column("text")):
            begin, row = _marked(batch.column("branches"), low, high, words)
            yield {
                "anchor": span_hashes(words.hash, begin, begin + span).view(np.int64),
                "path": np.zeros(len(begin), np.int64),
                "doc": doc[low + row],
                "at": at[low + row] + begin - words.first[row],
                "edges": np.ones(len(begin), np.int64),
                "knot": np.zeros(len(begin), bool),
            }


def _marked(spans: pa.ListArray, low: int, high: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where the spans' edges start, and their rows."""
    spans = spans.slice(low, high - low)
    row = np.repeat(np.arange(high - low), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    flat = spans.flatten()
    start, edges = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    row, begin = np.repeat(row, edges), np.repeat(start + words.first[row] - np.cumsum(edges) + edges, edges)
    return begin + np.arange(len(begin)), row


def _first_of_equal(chunks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Of equal paths in a task only the first is shuffled by its minimizer; the others are repeats."""
    held, rows = [], 0
    for chunk in chunks:
        held.append(chunk)
        rows += len(chunk["at"])
        if rows >= FLUSH_ROWS:
            yield _combined(held)
            held, rows = [], 0
    if rows:
        yield _combined(held)


def _combined(held: list[dict]) -> pa.RecordBatch:
    t = {c: np.concatenate([chunk[c] for chunk in held]) for c in held[0]}
    order = np.lexsort((t["at"], t["doc"], t["path"], t["anchor"]))
    t = {c: v[order] for c, v in t.items()}
    same = np.zeros(len(order), bool)
    same[1:] = (t["anchor"][1:] == t["anchor"][:-1]) & (t["path"][1:] == t["path"][:-1])
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))  # the first of its equals
    repeat = (t["doc"] != t["doc"][head]) | (t["at"] != t["at"][head])
    once = ~same | repeat
    # neighbouring repeats of a document become one span, with a key of its own
    r = np.flatnonzero(repeat)
    r = r[np.lexsort((t["at"][r], t["doc"][r]))]
    doc, at, end = t["doc"][r], t["at"][r], t["at"][r] + t["edges"][r]
    new = np.ones(len(r), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(r)) - 1 if len(r) else first
    keep = once & ~repeat
    merged = {"doc": doc[first], "at": at[first], "edges": end[last] - at[first]}
    merged["knot"] = np.zeros(len(first), bool)
    merged["anchor"] = merged["path"] = span_hashes(at.view(np.uint64) ^ doc.view(np.uint64), first, first + 1).view(np.int64)
    columns = {c: np.concatenate([t[c][keep], merged[c]]) for c in ("anchor", "path", "doc", "at", "edges", "knot")}
    columns["repeat"] = np.arange(len(columns["at"])) >= keep.sum()
    return pa.RecordBatch.from_pydict(columns)


def _without(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated edges cover."""
    for batch in batches:
        for low, high, words in word_chunks(batch.column("text")):
            begin, _ = _marked(batch.column("repeats"), low, high, words)
            cover = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + span, -1)
            kept = np.cumsum(cover)[:-1] == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(low, high - low),
                    pa.array(words.counts),
                    pa.array(words.counts - np.diff(np.append(0, np.cumsum(kept))[words.first])),
                    _joined(words, kept),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    which = np.flatnonzero(kept)
    row = words.rows()[which]
    length = words.end[which] - words.start[which]
    more = np.zeros(len(which), np.int64)  # a space follows unless the text ends
    more[:-1] = row[1:] == row[:-1]
    size = length + more
    out_start = np.cumsum(size) - size
    source = np.repeat(words.start[which] - out_start, size) + np.arange(size.sum())
    out = np.append(words.data, np.uint8(0x20))[np.minimum(source, len(words.data))]
    out[(out_start + length)[more == 1]] = 0x20
    ends = np.append(0, np.cumsum(size))[np.searchsorted(row, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
