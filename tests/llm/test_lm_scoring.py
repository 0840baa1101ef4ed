import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadflow.llm import lm_scoring
from roadflow.llm.lm_scoring import SMOOTHING, score_documents


def pairs(text):
    words = [None, *text.split(), None]
    return list(zip(words, words[1:]))


def losses(docs, scored, side):
    """The same model with plain counters; ``scored`` is left out of its own model."""
    corpus = Counter(b for text, _ in docs for _, b in pairs(text))
    total = sum(len(pairs(text)) for text, target in docs if target == side)
    two = Counter(p for i, (text, target) in enumerate(docs) if target == side and i != scored for p in pairs(text))
    one = Counter()
    for (_, b), n in two.items():
        one[b] += n
    loss = 0.0
    for a, b in pairs(docs[scored][0]):
        p = (one[b] + SMOOTHING * corpus[b] / corpus.total()) / (total + SMOOTHING)
        loss -= math.log2((two[a, b] + SMOOTHING * p) / (one[a] + SMOOTHING))
    return loss / len(pairs(docs[scored][0]))


@pytest.mark.parametrize("share, bucket", [(1e-4, 10**6), (0.04, 50), (2.0, 50)])
def test_losses_match_plain_counts(spark, monkeypatch, share, bucket):
    monkeypatch.setattr(lm_scoring, "FREQUENT_SHARE", share)
    monkeypatch.setattr(lm_scoring, "BUCKET_TOKENS", bucket)
    rng = random.Random(1)
    rows = [(1, "the cat sat", True), (2, "the bat", True), (3, "Ünd  nun", False), (4, "xyzzy xyz", None), (5, None, True), (6, " ", False), (None, "a", False)]
    rows += [(10 + i, " ".join(f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randint(1, 30))), i % 3 == 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(3)
    got = {r.doc_id: r for r in score_documents(docs).collect()}
    assert len(got) == len(rows)
    filled = [(text, bool(target)) for _, text, target in rows if (text or "").strip()]
    for doc_id, text, target in rows:
        r = got[doc_id]
        if not (text or "").strip():
            assert (r.tokens, r.target_loss, r.score) == (0, None, None)
            continue
        want = [losses(filled, filled.index((text, bool(target))), side) for side in (True, False)]
        assert r.tokens == len(text.split()) + 1
        assert (r.target_loss, r.background_loss) == pytest.approx(want, rel=1e-5)
        assert r.score == pytest.approx(want[0] - want[1], abs=1e-5)
    assert score_documents(docs.limit(0)).count() == 0


def test_words_of_rare_scripts_count(spark):
    common = "".join(map(chr, range(0x4E00, 0x4E00 + 200))) * 50
    rows = [(0, common, False)]
    rows += [(i, "море вода рыба", True) for i in range(1, 6)] + [(i, "гора снег лыжи", False) for i in range(6, 11)]
    rows += [(11, "рыба море", None), (12, "лыжи гора", None)]
    got = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()}
    assert got[11] < 0 < got[12]


def test_target_documents_score_lower(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("target", F.expr("lang = 'de' and doc_id % 2 = 0"))
    rows = score_documents(docs).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 2 = 1 and tokens > 100").collect()
    assert sum((r.score < 0) == (r.lang == "de") for r in rows) > 0.95 * len(rows)
