"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before kept.
All but the last return the columns of ``docs``, whatever other columns these are.  A null text
counts as empty, and repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.decontamination import find_contained
from roadflow.llm.ngram_join import link_similar
from roadflow.llm.packing import pack_documents
from roadflow.llm.quality_rules import learn_rules, rule_number, text_statistics
from roadflow.llm.queries import base_failed, read, tokenizer_file
from roadflow.llm.secret_scan import redact, scan_secrets
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint, run_dir

#: Spans that are sent to all tasks at most; beyond that, they are joined by a shuffle.
BROADCAST_SPANS = 1_000_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and those learnt from the labels.

    Empty texts are too short and go.
    """
    labels = read(spark, data_dir, "labels")
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(labels.select("doc_id").distinct()), "doc_id", "left_semi")
    rules = learn_rules(text_statistics(labelled), labels)
    names = {f"kept_{i}": c for i, c in enumerate(docs.columns)}
    text = f"kept_{docs.columns.index('text')}"
    stats = text_statistics(docs.toDF(*names), text, list(names))
    return stats.where(~base_failed() & rule_number(rules).isNull()).select(*(F.col(k).alias(c) for k, c in names.items()))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the least doc_id.

    Rows that repeat a doc_id and its text count as one; empty texts aren't alike and stay.
    """
    first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))
    decided = link_similar(docs).groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"), F.min(first).alias("stays"))
    special = broadcast_if_small(reliable_checkpoint(decided.where("rows > 1 or not stays")))
    key = F.md5(F.coalesce(docs["text"], F.lit("")))
    same = special["doc_id"].eqNullSafe(docs["doc_id"]) & (special["text_key"] == key)
    once = docs.join(special.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(special, same, "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; empty texts hold none."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = reliable_checkpoint(find_contained(texts, read(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct())
    whole = docs.select(F.struct("*").alias("doc"))  # so that no column of theirs is taken for ours
    return whole.join(broadcast_if_small(leaks), F.xxhash64("doc.text") == F.col("leak"), "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced; widely copied random strings stay.

    ``n_chars``, if there, follows the text.
    """
    kept = F.filter("spans", lambda s: (s["kind"] != "random") | s["live"])
    found = scan_secrets(docs).select(F.col("text_key"), kept.alias("secret_spans")).where("size(secret_spans) > 0")
    found = reliable_checkpoint(found.dropDuplicates(["text_key"]))
    if (found.agg(F.sum(F.size("secret_spans"))).first()[0] or 0) <= BROADCAST_SPANS:
        found = F.broadcast(found)
    whole = docs.select(F.struct("*").alias("doc"))
    marked = whole.join(found, F.md5("doc.text") == F.col("text_key"), "left")
    text = redact(F.col("doc.text"), F.col("secret_spans"))
    changed = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return marked.select(F.when(F.col("secret_spans").isNull(), F.col("doc")).otherwise(changed).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next."""
    docs, folder = read(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
