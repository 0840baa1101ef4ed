import re
from collections import Counter

import numpy as np

from roadflow.llm.quality_rules import cover, learn_rules, rule_number, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, lines, seen, again = WORD.findall(text), text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_statistics_of_odd_and_real_texts(spark, small_dir):
    odd = ["", None, "\n\n", "a b\n a b\na b\na b\r\n", "x x x x", "a b c a b c d", "é|ü <b>\n\té|ü <b>", "\na\n\na\n", " "]
    texts = odd + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in text_statistics(docs).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_learns_the_rules_behind_the_labels():
    rng = np.random.default_rng(0)
    x = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (x["a"] > 0.9) | ((x["b"] < 0.2) & (x["a"] > 0.5))
    rules = cover(x, bad)
    said = np.logical_or.reduce([r.covers(x) for r in rules])
    assert (said == bad).mean() > 0.97 and (~bad[said]).mean() < 0.05


def test_held_out_accuracy(spark, mid_dir):
    stats = text_statistics(spark.read.parquet(f"{mid_dir}/documents.parquet")).cache()
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rules = learn_rules(stats, labels.where("doc_id % 2 = 0"))
    rows = stats.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", rule_number(rules).alias("rule")).collect()
    good = [r.rule is None for r in rows if r.quality == 1]
    bad = [r.rule is not None for r in rows if r.quality == 0]
    print([str(r) for r in rules], np.mean(good), np.mean(bad))
    assert np.mean(good) > 0.97 and np.mean(bad) > 0.7
    stats.unpersist()


def test_no_labels_no_rules(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    stats = text_statistics(docs)
    assert learn_rules(stats, labels) == []
    assert stats.select(rule_number([]).alias("r")).where("r is null").count() == 2
