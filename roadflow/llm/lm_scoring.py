"""Score documents by the cross-entropy difference of two n-gram language models.

A target model is estimated on chosen documents and a background model on all others.
Both are word bigram models with one vocabulary, all words of the corpus, and the same
smoothing, so that their losses on a text can be compared word by word.  A negative score
means that the text looks more like the target documents than like the rest of the corpus.
A text is scored without its own counts, since most bigrams are rare and a text would
otherwise always resemble the model that it is part of.

Counts come from every whole text and stay distributed:

1. The few words and bigrams that make up a large share of the corpus are counted first.
   Tasks score these bigrams on the spot.
2. All others are dealt to buckets with the text they stand in, by their last word, or by
   the whole bigram if that word is frequent.  So each bucket holds all it needs to count
   and score its bigrams, and no word gathers in one task.
3. The losses go back to the texts, added up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import Words, mix, word_chunks
from roadflow.session import reliable_checkpoint

SMOOTHING = 5.0
#: Words and bigrams with twice this share of all tokens are always counted first, as are words
#: that would overfill a bucket.
FREQUENT_SHARE = 1e-4
BUCKET_TOKENS = 1_000_000
#: Stands before and after each text.
BOUNDARY = np.uint64(1)
#: Key of the number of all tokens among the counts.
ALL = 0

#: Columns of the dealt bigrams; the row is split since its upper half is nearly always 0 and compresses away.
#: 48 bits tell the bigrams of a bucket apart.
_ENTRIES = {"row": np.uint16, "upper": np.uint16, "word": np.uint64, "gram": np.uint32, "tail": np.uint16, "n": np.int32, "own": np.int32}
_DEALT = "bucket long, chunk long, doc_id array<long>, tokens binary, losses binary, " + ", ".join(f"{k} binary" for k in _ENTRIES)
_LOSSES = "chunk long, doc_id array<long>, tokens binary, losses binary, row binary"
_SCORES = "doc_id long, tokens long, target_loss double, background_loss double, score double"


@dataclass
class Frequent:
    """Counts in the target and the background texts, of all tokens and of frequent keys."""

    total: np.ndarray
    keys: np.ndarray  # sorted
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is frequent, and its counts if so."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.counts[at]


def score_documents(docs: DataFrame) -> DataFrame:
    """Mean loss per token of each text under both models, in bits.

    ``docs`` needs doc_id, text and target (boolean; null counts as false).  The tokens of a
    text are its words and its end.  Returns one row per row: doc_id, tokens, target_loss,
    background_loss and score, their difference.  A null text, or one without words, has no
    tokens and null losses.
    """
    texts = docs.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    frequent = _frequent(texts)
    buckets = int(frequent.total.sum()) // BUCKET_TOKENS + 1
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    dealt = texts.mapInArrow(lambda b: _deal(b, shared.value, buckets), _DEALT)
    losses = dealt.groupBy("bucket").applyInArrow(lambda t: _judge(t, shared.value), _LOSSES)
    return losses.groupBy("chunk").applyInArrow(_gather, _SCORES)


def _frequent(texts: DataFrame) -> Frequent:
    """Frequent words and bigrams with their exact counts.

    There are at most ``1 / FREQUENT_SHARE`` of each.  In a corpus so large that the words
    below that share could overfill a bucket, all words are counted to find these, too.
    """
    share = FREQUENT_SHARE
    # what is frequent in the corpus is so in some chunk
    often = reliable_checkpoint(texts.mapInArrow(lambda b: _often(b, share), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    total = often.where(F.col("key") == ALL).first()
    found = often.where(F.col("n") >= share * (total.n if total else 0)).select("key")
    if total and BUCKET_TOKENS < share * total.n:
        words = texts.mapInArrow(lambda b: _often(b, 0, False), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        found = found.union(words.where(F.col("n") > BUCKET_TOKENS).select("key"))
    keys = found.toPandas()["key"]
    keys = np.unique(np.append(keys.to_numpy(np.int64), ALL).view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(keys)
    found = texts.mapInArrow(lambda b: _count(b, shared.value), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * len(keys), np.int64)
    counts[found["at"]] = found["n"]
    counts = counts.reshape(-1, 2)
    return Frequent(counts[0], keys, counts)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each token, its word, and the bigram that ends with it."""
    filled = words.counts > 0
    row = np.repeat(np.arange(len(filled)), words.counts + filled)
    word = np.full(len(row), BOUNDARY)
    word[np.arange(len(words.hash)) + (np.cumsum(filled) - 1)[words.rows()]] = words.hash
    before = np.append(BOUNDARY, word)[:-1]
    return row, word, mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _often(batches: Iterator[pa.RecordBatch], share: float, bigrams: bool = True) -> Iterator[pa.RecordBatch]:
    """Words and, if asked, bigrams with that share of a chunk, and the number of all tokens."""
    for batch in batches:
        for _, _, words in word_chunks(batch.column("text")):
            _, word, gram = _tokens(words)
            for keys in (word, *([gram, np.full(len(word), ALL, np.uint64)] if bigrams else [])):
                key, n = np.unique(keys, return_counts=True)
                keep = n >= share * len(keys)
                yield pa.RecordBatch.from_arrays([pa.array(key[keep].view(np.int64)), pa.array(n[keep])], ["key", "n"])


def _count(batches: Iterator[pa.RecordBatch], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Exact counts; ``at`` is twice the place of a key, plus one for background texts."""
    total = np.zeros(2 * len(keys), np.int64)
    for batch in batches:
        background = ~batch.column("target").to_numpy(zero_copy_only=False)
        for low, high, words in word_chunks(batch.column("text")):
            row, word, gram = _tokens(words)
            side = background[low:high][row]
            total[:2] += np.bincount(side, minlength=2)
            for found in (word, gram):
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[at] == found
                total += np.bincount(2 * at[hit] + side[hit], minlength=len(total))
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])


def _losses(n: np.ndarray, own: np.ndarray, side: np.ndarray, pair: np.ndarray, word: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What ``n`` equal bigrams of a text add to its losses, in bits.

    ``pair`` and ``word`` are the counts of the bigram and of its last word in both models,
    ``n`` and ``own`` those in the text itself, which are left out.  The loss of b after a is
    -log2((n(a b) + s p(b)) / (n(a) + s)).  Each token of a text is once the last and once the
    first of a bigram, so n(b) can stand for n(a) in the sum over a text.
    """
    held = np.arange(2) == side[:, None]
    pair, left = pair - n[:, None] * held, word - own[:, None] * held
    single = (left + SMOOTHING * word.sum(1, keepdims=True) / total.sum()) / (total + SMOOTHING)
    return n[:, None] * (np.log2(left + SMOOTHING) - np.log2(pair + SMOOTHING * single))


def _deal(batches: Iterator[pa.RecordBatch], frequent: Frequent, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per chunk with its texts and their frequent bigrams' losses, and one per bucket with the others."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        background = ~batch.column("target").to_numpy(zero_copy_only=False)
        for low, high, words in word_chunks(batch.column("text")):
            row, word, gram = _tokens(words)
            tokens = np.bincount(row, minlength=high - low)
            text = mix(row.astype(np.uint64) + np.uint64(1))
            _, at, own = np.unique(word ^ text, return_inverse=True, return_counts=True)
            _, once, n = np.unique(gram ^ text, return_index=True, return_counts=True)
            row, word, gram, own = row[once], word[once], gram[once], own[at[once]]
            side = background[low:high][row].astype(np.int64)
            known, pairs = frequent.find(gram)
            spread, singles = frequent.find(word)
            losses = _losses(n[known], own[known], side[known], pairs[known], singles[known], frequent.total)
            ids = batch.column("doc_id").slice(low, high - low)
            texts = {
                "bucket": pa.array([chunk % buckets]),
                "chunk": pa.array([chunk]),
                "doc_id": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "tokens": pa.array([tokens.astype(np.int64).tobytes()]),
                "losses": pa.array([_per_text(row[known], losses, high - low).tobytes()]),
            }
            yield _batch(texts | {k: pa.nulls(1, pa.binary()) for k in _ENTRIES})

            bucket = (np.where(spread, gram, word) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((word, bucket))  # equal words side by side compress well
            order = order[~known[order]]
            bucket = bucket[order]
            bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            place = 2 * row + side
            entries = {"row": place & 0xFFFF, "upper": place >> 16, "word": word, "n": n, "own": own}
            entries |= {"gram": gram >> np.uint64(32), "tail": gram >> np.uint64(16) & np.uint64(0xFFFF)}
            many = len(bounds) - 1
            dealt = {
                "bucket": pa.array(bucket[bounds[:-1]]),
                "chunk": pa.array(np.full(many, chunk)),
                "doc_id": pa.nulls(many, pa.list_(pa.int64())),
                "tokens": pa.nulls(many, pa.binary()),
                "losses": pa.nulls(many, pa.binary()),
            }
            yield _batch(dealt | {k: _cut(entries[k][order].astype(t), bounds) for k, t in _ENTRIES.items()})
            chunk += 1


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _per_text(row: np.ndarray, losses: np.ndarray, texts: int) -> np.ndarray:
    return np.stack([np.bincount(row, v, minlength=texts) for v in losses.T], 1)


def _judge(table: pa.Table, frequent: Frequent) -> pa.Table:
    """Count and score the bigrams of a bucket; rows with the texts of a chunk pass through."""
    columns = ["chunk", "doc_id", "tokens", "losses", "row"]
    texts, dealt = table.filter(table.column("row").is_null()), table.filter(table.column("row").is_valid())
    if not len(dealt):
        return texts.select(columns)
    row, upper, word, gram, tail, n, own = (np.frombuffer(b"".join(dealt.column(k).to_pylist()), t) for k, t in _ENTRIES.items())
    gram = gram.astype(np.uint64) << np.uint64(16) | tail
    row, side = (row | upper.astype(np.int32) << 16) >> 1, row & np.uint16(1)

    def counts(keys):
        _, at = np.unique(keys, return_inverse=True)
        return np.bincount(2 * at + side.astype(np.int64), n, minlength=2 * at.max() + 2).reshape(-1, 2)[at]

    known, singles = frequent.find(word)
    losses = _losses(n, own, side, counts(gram), np.where(known[:, None], singles, counts(word)), frequent.total)
    rows, sums, low = [], [], 0
    for entries in dealt.column("row").to_pylist():
        high = low + len(entries) // 2
        seen, at = np.unique(row[low:high], return_inverse=True)
        rows.append(seen.tobytes())
        sums.append(_per_text(at, losses[low:high], len(seen)).astype(np.float32).tobytes())
        low = high
    none = dealt.select(["chunk", "doc_id", "tokens"])
    scored = none.append_column("losses", pa.array(sums, pa.binary())).append_column("row", pa.array(rows, pa.binary()))
    return pa.concat_tables([texts.select(columns), scored])


def _gather(table: pa.Table) -> pa.Table:
    """Add up the losses of each text of a chunk."""
    texts = table.filter(table.column("row").is_null())
    doc_id, tokens = texts.column("doc_id")[0].values, np.frombuffer(texts.column("tokens")[0].as_py(), np.int64)
    total = np.zeros((len(tokens), 2))
    for losses, row in zip(table.column("losses").to_pylist(), table.column("row").to_pylist()):
        if row is None:
            total += np.frombuffer(losses).reshape(-1, 2)
        else:
            total[np.frombuffer(row, np.int32)] += np.frombuffer(losses, np.float32).reshape(-1, 2)
    mean, none = total / np.maximum(tokens, 1)[:, None], tokens == 0
    values = [pa.array(v, mask=none) for v in (mean[:, 0], mean[:, 1], mean[:, 0] - mean[:, 1])]
    return pa.table([doc_id, pa.array(tokens), *values], ["doc_id", "tokens", "target_loss", "background_loss", "score"])
