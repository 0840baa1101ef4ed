import re

import pytest

from roadflow.llm import repeated_spans
from roadflow.llm.repeated_spans import remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, span):
    """Plain rule over all windows, earliest start first."""
    seen, out = {}, []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - span + 1):
            place = (doc_id is not None, doc_id or 0, i)
            key = tuple(words[i : i + span])
            seen[key] = min(seen.get(key, place), place)
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - span + 1):
            if seen[tuple(words[i : i + span])] != (doc_id is not None, doc_id or 0, i):
                gone |= set(range(i, i + span))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), kept))
    return out


def check(spark, rows, span, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = [tuple(r) for r in remove_repeated_spans(docs, span).collect()]
    key = lambda r: (str(r[0]), r[3])
    assert sorted(got, key=key) == sorted(expected(rows, span), key=key)


def test_spans_over_branches_periods_and_odd_texts(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [
        (1, f"a b {passage} c d"),
        (2, f"x {passage}\n\ty z"),
        (3, f"x {passage}  y z"),
        (4, " ".join(["again"] * 30)),
        (5, "u again again again again again again again v"),
        (6, f"{passage} {passage} p0 p1 p2"),
        (7, ""),
        (8, None),
        (None, f"q {passage} q"),
        (9, "too short"),
        (10, "é ü " + passage[6:] + " ß"),
    ]
    check(spark, rows, 6)
    check(spark, rows, 3)


def test_long_lists_of_spans_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "MAX_BROADCAST_SPANS", -1)
    check(spark, [(i, " ".join(f"{i % 7}{w}" if w == i else str(w) for w in range(30))) for i in range(20)], 6)


def test_repeated_rows_are_one_document(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeated_spans(docs, 5).collect())
    assert got == [(1, 0), (1, 0), (2, 7)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_spans(docs).count() == 0


@pytest.mark.parametrize("span", [20])
def test_whole_table(spark, small_dir, span):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    check(spark, [tuple(r) for r in docs.select("doc_id", "text").collect()], span, 5)
