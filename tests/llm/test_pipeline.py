"""The stages of the corpus pipeline on odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leak string, secret_spans string, text_key string, kept_0 int"
# Made up for the test.
SECRET = "password=hunter2hunter2"


def documents(spark, texts):
    rows = [(i, t, None, "s", len(t or ""), "l", "x", "k", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def data_dir(spark, scratch):
    item = " ".join(f"b{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(200)] + [(None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def kept(spark, data_dir, stage, texts):
    out = stage(spark, documents(spark, texts), data_dir)
    assert out.columns == documents(spark, []).columns
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in out.collect())


def test_quality_stage(spark, data_dir):
    texts = [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (4, "too short"), (5, "a b c " * 100), (None, prose(2)), (6, prose(3, 20_000))]
    assert [i for i, _ in kept(spark, data_dir, cp.keep_good_quality, texts)] == [-1, 1, 1, 6]


def test_near_duplicate_stage(spark, data_dir):
    first = prose(1)
    texts = [(3, first), (1, first), (1, first), (2, f"{first} more"), (4, None), (5, ""), (6, prose(2)), (None, prose(3)), (None, prose(3))]
    assert [i for i, _ in kept(spark, data_dir, cp.keep_one_of_similar, texts)] == [-1, 1, 4, 5, 6]


def test_benchmark_stage(spark, data_dir):
    leak = f"{prose(1)} {' '.join(f'B{i},' for i in range(20))} {prose(2)}"
    texts = [(1, leak), (1, leak), (2, prose(3)), (3, None), (4, ""), (None, prose(4)), (None, leak)]
    assert [i for i, _ in kept(spark, data_dir, cp.drop_benchmark_leaks, texts)] == [-1, 2, 3, 4]


def test_secret_stage(spark, data_dir):
    texts = [(1, f"a {SECRET} b"), (1, f"a {SECRET} b"), (2, "nothing"), (3, None), (None, SECRET)]
    out = cp.redact_secrets(spark, documents(spark, texts), data_dir).collect()
    assert sorted((str(r.doc_id), r.text, r.n_chars) for r in out) == [
        ("1", "a [SECRET] b", 12), ("1", "a [SECRET] b", 12), ("2", "nothing", 7), ("3", None, 0), ("None", "[SECRET]", 8)
    ]


def test_stages_take_empty_tables_and_no_counts(spark, data_dir):
    for _, stage in cp.STAGES:
        assert stage(spark, documents(spark, []), data_dir).count() == 0
    plain = documents(spark, [(1, SECRET)]).select("doc_id", "text", "source")
    assert [tuple(r) for r in cp.redact_secrets(spark, plain, data_dir).collect()] == [(1, "[SECRET]", "s")]


def test_whole_run_packs_what_the_stages_keep(spark, small_dir):
    places = cp.run(spark, small_dir)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    ids = {r.doc_id for r in places.select("doc_id").distinct().collect()}
    assert 0.3 * docs.count() < len(ids) < docs.count()
    assert places.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
