"""The operators applied to the tables of a data folder, as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import language_id
from roadflow.llm.decontamination import find_contained
from roadflow.llm.filter_audit import audit_filters
from roadflow.llm.license_scan import scan_licenses
from roadflow.llm.lm_scoring import score_documents
from roadflow.llm.minhash_dedup import group_near_duplicates
from roadflow.llm.ngram_join import link_similar
from roadflow.llm.packing import pack_documents
from roadflow.llm.quality_rules import COUNTS, learn_rules, rule_number, text_statistics
from roadflow.llm.repeated_spans import remove_repeated_spans
from roadflow.llm.secret_scan import scan_secrets
from roadflow.llm.url_filter import judge_urls
from roadflow.llm.vector_codes import compress_vectors
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")
#: Gambling, pharmacy, adult, spam and ad hosts, blocked with their subdomains where no rule fits.
BLOCKED_HOSTS = tuple(
    f"{name}.example.{end}"
    for name in ("casino-win", "free-bets", "cheap-pills", "adult-x", "spam-farm", "ads-track")
    for end in ("com", "net", "org")
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url: by the rule that fits best, else by the list of hosts."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    entries = lambda names: spark.createDataFrame([(n,) for n in names], "entry string")
    ruled = judge_urls(pages, entries(ALLOWED), entries(BLOCKED)).withColumnsRenamed({"entry": "rule", "verdict": "ruled"})
    judged = judge_urls(ruled, entries(()), entries(BLOCKED_HOSTS))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "verdict", F.lit("allow")).alias("verdict"))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document looks like the labelled good, non-toxic ones than like the rest."""
    good = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        ((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("target")
    )
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs.join(broadcast_if_small(good.where("target")), "doc_id", "left"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def base_failed() -> Column:
    """Too short, or mostly made of repeated word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the fixed and the learned rules."""
    stats = reliable_checkpoint(text_statistics(read(spark, data_dir, "documents")))
    rules = learn_rules(stats, read(spark, data_dir, "labels"))
    return stats.select(
        "doc_id", *COUNTS[:5], base_failed().alias("base_failed"), (~base_failed() & rule_number(rules).isNull()).alias("kept")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of fixed patterns, and all spans.

    Other random-looking strings are only given if they look live.
    """
    spans = F.filter("spans", lambda s: (s["kind"] != "random") | s["live"])
    base = F.filter("spans", lambda s: s["kind"] != "random")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(text(base), 256).alias("base_sha256"),
        text(spans).alias("spans"),
    )


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of 20 words that also start earlier in the corpus."""
    kept = remove_repeated_spans(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_contained(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    third = lambda: F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.train(docs.where(third() != 1))
    held_out = F.coalesce(third() == 1, F.lit(False)).alias("held_out")
    return language_id.identify(docs, model).select("doc_id", held_out, "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies, and how many documents it is a near copy of."""
    return link_similar(read(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates; the first of each group is kept."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code of eight hexadecimal digit pairs, its error, and its label's error."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    coded = reliable_checkpoint(coded)
    per_label = broadcast_if_small(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source, for every order of the filters."""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
