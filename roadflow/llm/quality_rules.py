"""Learn readable quality rules from labelled documents and apply them in Spark.

A document is described by a few statistics.  Sequential covering learns an ordered list
of rules for the bad class: each rule is a conjunction of thresholds, grown on two thirds
of the labelled rows by information gain and pruned on the rest; rows it covers are set
aside and the next rule is learnt.  The list becomes one conditional Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.words import BYTE_CODES, Words, mix, span_hashes, word_chunks

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")
REPEAT_WINDOW = 3
#: Labelled rows that rules are learnt from, at most.
TRAINING_ROWS = 50_000

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CAPITAL = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_MARK = np.isin(np.arange(256), list(b"!?"))


def text_statistics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Counts over each whole text; a null text has none of anything.

    Returns the columns ``keep``, whose names must not be in COUNTS, and COUNTS: words, characters in
    words, symbols, lines equal to an earlier line, words in three-word runs that occur
    twice or more, ASCII capitals, exclamation and question marks, and lines with words.
    """
    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema, *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return docs.select(*keep, *({text} - set(keep))).mapInArrow(lambda b: _statistics(b, text, keep), schema)


def ratios() -> dict[str, Column]:
    """What rules compare with thresholds."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "chars_per_word": per_word("word_chars"),
        "repeated_share": per_word("n_repeat_words"),
        "capitals_per_char": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "marks_per_word": per_word("n_marks"),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Rule:
    """Rejects a document that meets all conditions (statistic, is_above, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([x[c] >= t if above else x[c] < t for c, above, t in self.conditions])

    def expression(self) -> Column:
        columns, out = ratios(), F.lit(True)
        for c, above, t in self.conditions:
            out = out & (columns[c] >= t if above else columns[c] < t)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{c} {'>=' if above else '<'} {t:.4g}" for c, above, t in self.conditions)


def learn_rules(statistics: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules for documents labelled with quality 0, from at most ``max_rows`` labelled rows.

    Conflicting labels of a document count as quality 0, null ones are left out.  Without
    labels of both kinds there are no rules.
    """
    labelled = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = statistics.join(labelled, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = rows.select("quality", *(v.alias(c) for c, v in ratios().items())).toPandas()
    x = {c: rows[c].to_numpy(float) for c in ratios()}
    return cover(x, rows["quality"].to_numpy() == 0)


def rule_number(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.expression(), F.lit(i)).otherwise(out)
    return out


def cover(x: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, max_rules: int = 12) -> list[Rule]:
    """Learn an ordered rule list for the ``bad`` rows."""
    rules: list[Rule] = []
    left, failed = np.ones(len(bad), bool), 0
    while len(rules) < max_rules and failed < 3:
        pruning = np.arange(len(bad)) % 3 == (len(rules) + failed) % 3
        rule = _pruned(_grown(x, bad, left & ~pruning), x, bad, left & pruning)
        hit = rule.covers(x) & left if rule else np.zeros(len(bad), bool)
        precision = (bad[hit].sum() + 1) / (hit.sum() + 2)  # a few hits prove little
        if not (hit & pruning).any() or min(bad[hit & pruning].mean(), precision) < least_precision:
            failed += 1  # try again with the thirds dealt differently
            continue
        rules.append(rule)
        left, failed = left & ~hit, 0
    return rules


def _grown(x: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int = 4) -> Rule | None:
    """Add the condition of the largest information gain until no good row is covered."""
    conditions: list = []
    if not (bad & rows).any():
        return None
    while len(conditions) < most and (~bad & rows).any():
        before = np.log2(bad[rows].mean())
        best = (0.0, None)
        for c, values in x.items():
            cuts = [np.quantile(values[part], np.linspace(0, 1, 33)) for part in (rows & bad, rows & ~bad)]
            for t in np.unique(np.concatenate(cuts)):
                for above in (True, False):
                    hit = bad[rows & (values >= t if above else values < t)]
                    if hit.any():
                        best = max(best, (hit.sum() * (np.log2(hit.mean()) - before), (c, above, float(t))), key=lambda b: b[0])
        if best[1] is None:
            break
        conditions.append(best[1])
        rows = rows & Rule((best[1],)).covers(x)
    return Rule(tuple(conditions)) if conditions else None


def _pruned(rule: Rule | None, x: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule | None:
    """Drop last conditions while that does not hurt on rows the rule was not grown on."""

    def worth(r: Rule) -> float:
        hit = bad[r.covers(x) & rows]
        return (2 * hit.sum() - len(hit)) / max(1, len(hit))

    if rule is None:
        return None
    return max((Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)), key=worth)


def _statistics(batches: Iterator[pa.RecordBatch], text: str = "text", keep: Sequence[str] = ("doc_id",)) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, words in word_chunks(batch.column(text)):
            per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[words.offsets])
            inside = np.zeros(len(words.data) + 1, np.int8)
            inside[words.start] += 1
            inside[words.end] -= 1
            inside = np.cumsum(inside, dtype=np.int8)[:-1] > 0
            lines, distinct = _lines(words)
            columns = {
                "n_words": words.counts,
                "word_chars": per_text(inside & ((words.data & 0xC0) != 0x80)),
                "n_symbols": per_text(_SYMBOL[words.data]),
                "n_dup_lines": lines - distinct,
                "n_repeat_words": _repeated(words),
                "n_capitals": per_text(_CAPITAL[words.data]),
                "n_marks": per_text(_MARK[words.data]),
                "n_lines": lines,
            }
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(low, high - low) for c in keep), *(pa.array(columns[c].astype(np.int64)) for c in COUNTS)],
                [*keep, *COUNTS],
            )


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many different ones."""
    offsets, breaks = words.offsets, np.flatnonzero(words.data == 0x0A)
    edges = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    edges = edges[edges < len(words.data)]
    ends = np.append(edges, len(words.data))[1:]
    ends = ends - ((words.data[ends - 1] == 0x0A) if len(ends) else 0)
    row = np.searchsorted(offsets, edges, "right") - 1
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, edges)
    key = span_hashes(BYTE_CODES[words.data], edges[full], ends[full])
    row, texts = row[full], len(offsets) - 1
    _, once = np.unique(mix(key + row.astype(np.uint64)), return_index=True)
    return np.bincount(row, minlength=texts), np.bincount(row[once], minlength=texts)


def _repeated(words: Words) -> np.ndarray:
    """Words of each text inside runs of three words that it holds twice or more."""
    starts, grams = words.grams(REPEAT_WINDOW)
    rows = words.rows()
    _, which, count = np.unique(mix(grams + rows[starts].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = starts[count[which] > 1]
    covered = np.zeros(len(words.hash), bool)
    for k in range(REPEAT_WINDOW):
        covered[again + k] = True
    return np.bincount(rows[covered], minlength=len(words.first) - 1)
