"""Identify languages by sparse logistic regression on character n-grams.

Features are hashed character 2- and 3-grams of the letters, in lower case, weighted by
their share of the text and their inverse document frequency.  A multinomial model is
trained with follow-the-regularised-leader, whose L1 and L2 penalties keep it sparse, and
a temperature fitted on rows it has not seen makes its probabilities honest.

Document frequencies come from all training rows.  The model itself is fitted on at most
``TRAINING_ROWS`` different texts of each language, chosen by a hash, so that neither copies
nor large languages crowd out a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.characters import CODE_POINTS, character_chunks, sums
from roadflow.llm.words import mix
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

FEATURE_BITS = 16
TRAINING_ROWS = 2000
#: Parts of a language's texts that are sorted apart.
SHARES = 64
UNKNOWN = "und"
#: Brings shares of a text to the size that the penalties are meant for.
SCALE = 30.0

_letters: np.ndarray | None = None


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature, language; includes frequency weights and temperature
    bias: np.ndarray


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``docs`` with text and lang; rows without either are left out.

    At most ``max_rows`` different texts of each language are fitted.  A text with several
    languages counts for the first by name.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("order"))
    seen = docs.mapInArrow(_frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    rows = docs.count()
    frequency = np.zeros(1 << FEATURE_BITS)
    frequency[seen["feature"]] = seen["n"]
    idf = np.log((1 + rows) / (1 + frequency)) + 1
    # copies of a text share their order, so equal texts count once
    texts = docs.groupBy("order").agg(F.min("lang").alias("lang"))
    # the first of each share, then of these, so that no task sorts all texts of a language
    for share in ("lang", F.pmod("order", F.lit(SHARES))), ("lang",):
        place = F.row_number().over(Window.partitionBy(*share).orderBy("order"))
        texts = texts.withColumn("place", place).where(F.col("place") <= max_rows).drop("place")
    chosen = reliable_checkpoint(texts)
    sample = docs.join(broadcast_if_small(chosen), ["order", "lang"]).dropDuplicates(["order"]).select("text", "lang")
    sample = sample.mapInArrow(_vectors, "lang string, features array<int>, shares array<float>")
    sample = sample.toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0)), np.zeros(0))
    features, shares = (sample.column(c).combine_chunks() for c in ("features", "shares"))
    x = [(i := f.values.to_numpy(), s.values.to_numpy().astype(float) * idf[i] * SCALE) for f, s in zip(features, shares)]
    y = np.array([languages.index(v) for v in sample.column("lang").to_pylist()], np.int64)
    held = np.arange(len(y)) % 5 == 4
    weights, bias = fit([v for v, h in zip(x, held) if not h], y[~held], len(languages))
    logits = np.array([v @ weights[i] + bias for (i, v), h in zip(x, held) if h]).reshape(-1, len(languages))
    t = temperature(logits, y[held])
    return LanguageModel(languages, (weights * idf[:, None] * SCALE / t).astype(np.float32), bias / t)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its probability) for each row of ``docs``.

    A text that is null or has no letter is "und" with score 0, as is every text if the
    model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _predict(b, shared.value), "doc_id long, lang_pred string, score double"
    )


def fit(
    x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader with per-weight rates."""
    z, n = np.zeros((2, (1 << FEATURE_BITS) + 1, classes))

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((1 + np.sqrt(n[i])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(x)):
            i, v = np.append(x[k][0], 1 << FEATURE_BITS), np.append(x[k][1], 1.0)  # the last is the bias
            w = weights(i)
            gradient = _softmax(v @ w)
            gradient[y[k]] -= 1
            gradient = v[:, None] * gradient
            step = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / rate
            z[i] += gradient - step * w
            n[i] += gradient**2
    w = weights(slice(None))
    return w[:-1], w[-1]


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that gives the held-out rows their highest likelihood."""
    if not len(y):
        return 1.0
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
    return float(min(np.geomspace(0.1, 10, 81), key=loss))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _features(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of the letters of each text, their offsets, and whether it has letters."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)
    letter = _letters[codes]
    heads = offsets[:-1][np.diff(offsets) > 0]
    keep = letter | np.append(False, letter)[:-1]  # one gap after each word
    keep[heads] = True
    count = np.append(0, np.cumsum(keep))[offsets]
    found = sums(letter, offsets) > 0
    kept = np.where(letter, codes, 0x20)[keep].astype(np.uint64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(count))
    two = kept[:-1] * np.uint64(CODE_POINTS) + kept[1:]
    three = two[:-1] * np.uint64(CODE_POINTS) + kept[2:]
    grams, rows = np.append(two, three), np.append(row[:-1], row[:-2])
    inside = np.append(row[:-1] == row[1:], row[:-2] == row[2:])
    hashed = (mix(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return hashed[inside], rows[inside], found


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for _, _, codes, offsets in character_chunks(pc.utf8_lower(batch.column("text"))):
            hashed, rows, _ = _features(codes, offsets)
            once = np.unique(rows << FEATURE_BITS | hashed) & ((1 << FEATURE_BITS) - 1)
            total += np.bincount(once, minlength=len(total))
    feature = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(feature, pa.int32()), pa.array(total[feature])], ["feature", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, codes, offsets in character_chunks(pc.utf8_lower(batch.column("text"))):
            hashed, rows, found = _features(codes, offsets)
            pair, n = np.unique(rows << FEATURE_BITS | hashed, return_counts=True)
            row = pair >> FEATURE_BITS
            share = n / np.maximum(np.bincount(rows, minlength=high - low), 1)[row]
            bounds = pa.array(np.searchsorted(row, np.arange(high - low + 1)), pa.int32())
            lists = [
                pa.ListArray.from_arrays(bounds, pa.array(v, kind))
                for v, kind in ((pair & ((1 << FEATURE_BITS) - 1), pa.int32()), (share, pa.float32()))
            ]
            out = pa.RecordBatch.from_arrays([batch.column("lang").slice(low, high - low), *lists], ["lang", "features", "shares"])
            yield out.filter(pa.array(found))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        for low, high, codes, offsets in character_chunks(pc.utf8_lower(batch.column("text"))):
            hashed, rows, found = _features(codes, offsets)
            total = np.maximum(np.bincount(rows, minlength=high - low), 1)
            logits = np.stack(
                [np.bincount(rows, w[hashed], minlength=high - low) / total for w in model.weights.T] or [np.zeros(high - low)], 1
            )
            p = _softmax(logits + model.bias) if model.languages else logits
            best = np.where(found & bool(model.languages), p.argmax(1), len(names) - 1)
            score = np.where(best < len(names) - 1, p.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )
