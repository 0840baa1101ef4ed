import random
import re

from roadflow.llm import decontamination
from roadflow.llm.decontamination import find_contained


def grams(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_items_in_long_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 10)  # several passes
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(5, 70)))) for i in range(40)] + [(90, "too short"), (91, None), (92, "")]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.choice([0, 3, 40, 400, 6000]))]
        if i % 2:
            inserted = rng.choice(items[:40])[1].split()
            if i % 3 == 0:
                inserted[0] = inserted[0].upper() + ",!"
            at = rng.randint(0, len(words))
            words[at:at] = inserted
        docs.append((i, " ".join(words)))
    docs.append((99, None))
    want = {
        (d, i, round(len(q & x) / len(q), 9))
        for d, x in ((d, grams(t)) for d, t in docs)
        for i, q in ((i, grams(t)) for i, t in items)
        if q and len(q & x) >= 0.8 * len(q)
    }
    found = find_contained(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found.collect()} == want
    assert len(want) >= 30


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contained(docs, items).count() == 0
    assert find_contained(docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).count() == 0


def test_typographic_punctuation_separates_words(spark):
    item = "it's a well-known fact that one can't always say what the best answer to a question is"
    shown = item.replace("'", "\u2019").replace("-", "\u2013").replace(" always ", "\u00a0always\u2026 ")
    docs = spark.createDataFrame([(1, f"\u201c{shown}\u201d, they said")], "doc_id long, text string")
    found = find_contained(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(1, 5, 1.0)]
