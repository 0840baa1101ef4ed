import itertools
import random
import re
from collections import defaultdict

from roadflow.llm.filter_audit import audit_filters


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def expected(docs, labels):
    """Run all orders document by document."""
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels if doc_id is not None}
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        failed = failures(text or "")
        failed["E"] = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in docs)
        parts[source or ""].append(({k for k, v in failed.items() if v}, *marks.get(doc_id, (False, False))))
    out = {}
    for part, rows in parts.items():
        removed = defaultdict(int)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = [r for r in rows if f in r[0]]
                removed[f] += len(gone)
                out[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(r[0] == {f} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)
                )
        for (p, order, step), counts in list(out.items()):
            if p == part:
                out[p, order, step] = (*counts, removed[order[step - 1]])
    return out


def result(spark, docs, labels):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, mask int").repartition(3)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}


def test_counts_equal_running_every_order(spark):
    rng = random.Random(2)
    texts = [None, "", "a  b\tc", "word " * 300, "UPPER CASE", "Ä # z", " ".join(f"w{i}" for i in range(200)), "x | " + "y " * 1000]
    texts += [" ".join(rng.choice(["A", "b", f"w{i}", "$"]) for i in range(rng.choice([150, 250]))) for _ in range(10)]
    docs = [(i, rng.choice(texts), rng.choice(["s", "t", None, ""])) for i in range(120)]
    docs += [docs[0], docs[5], (None, texts[3], "s"), (None, texts[3], "s")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)] + [(None, 1, 1)]
    assert result(spark, docs, labels) == expected(docs, labels)


def test_empty_tables(spark):
    assert result(spark, [], []) == {}
    assert len(result(spark, [(1, "a", "s")], [])) == 600
