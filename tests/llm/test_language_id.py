import numpy as np
from pyspark.sql import functions as F

from roadflow.llm.language_id import identify, temperature, train


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = train(docs.where("doc_id % 3 != 0"))
    assert model.languages == ["de", "en", "es", "fr"]
    assert 0.05 < (model.weights == 0).mean()
    rows = identify(docs.where("doc_id % 3 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, score = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    print(right, score)
    assert right > 0.97 and abs(right - score) < 0.04


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 | 34", None), (5, "", "de"), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, train(docs)).collect()}
    assert got[3] == got[4] == got[5] == ("und", 0.0) and got[None][0] in ("de", "en")
    assert {r.lang_pred for r in identify(docs, train(docs.limit(0))).collect()} == {"und"}
    assert identify(docs.limit(0), train(docs)).count() == 0


def test_temperature_softens_overconfidence():
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 4000)
    right = rng.random(4000) < 0.8
    logits = np.where((np.arange(2) == y[:, None]) == right[:, None], 8.0, 0.0)
    assert abs(8 / temperature(logits, y) - np.log(4)) < 0.1


def test_rare_languages_and_copies(spark):
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(400)] + [(1000 + i, f"der Hund und die Katze Nummer {i}", "de") for i in range(4)]
    rows += [(2000 + i, "le chat et le chien", "fr") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs, 20)
    assert model.languages == ["de", "en", "fr"]
