import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import url_filter
from roadflow.llm.queries import url_verdicts
from roadflow.llm.url_filter import build_cascades, judge_urls


def expected(url, allowed, blocked):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    path = rest.split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for entries, verdict in ((allowed, "allow"), (blocked, "block")):
        for e in entries:
            h, slash, p = e.partition("/")
            if host and (host == h or host.endswith("." + h)) and path.startswith(slash + p):
                best = max(best or (), (len(e), len(h), verdict == "block", e, verdict))
    return host, path, *(best[3:] if best else (None, None))


@pytest.mark.parametrize("max_bytes", [url_filter.MAX_FILTER_BYTES, 20])
def test_judges_like_plain_rules(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(url_filter, "MAX_FILTER_BYTES", max_bytes)  # the second splits the lists
    rng = random.Random(1)
    host = lambda: ".".join(rng.choice(["a", "b", "www", "shop", "com", "org"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice(["en/", "x/", "y"]) for _ in range(rng.randint(0, 3)))
    allowed = sorted({"com/", "www.b.com/en/", *(host() for _ in range(8))})
    blocked = sorted({"b.com/en/", "org/x/", "com/", *(host() + "/x/" for _ in range(12))})
    urls = [f"http://{host()}{path()}{rng.choice(['', '?q=://c.com/', '#/en/'])}" for _ in range(400)]
    urls += [None, "", "no scheme/a", "http://", "HTTP://A.B.COM", "x://É.Com/en/?", "http://com?/en/", "http:///en/", "a://b://com/", "http://a\nb.com/\nen/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("old"))
    entries = lambda e: spark.createDataFrame([(x,) for x in e], "entry string")
    got = {r.page_id: (r.host, r.path, r.entry, r.verdict) for r in judge_urls(pages, entries(allowed), entries(blocked)).collect()}
    assert got == {i: expected(u, allowed, blocked) for i, u in enumerate(urls)}


def test_empty_lists_and_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "entry string")
    assert [r.verdict for r in judge_urls(pages, none, none).collect()] == [None]
    assert judge_urls(pages.limit(0), none, pages.select(F.lit("com").alias("entry"))).count() == 0


def test_cascade_is_exact_for_the_corpus(spark):
    corpus = spark.range(60000).select(F.xxhash64("id").alias("hash"))
    [cascade] = build_cascades(corpus, spark.range(0, 60000, 7).select(F.xxhash64("id").alias("hash")))
    assert len(cascade.levels) > 2
    hashes = np.array([r.hash for r in corpus.select("hash").collect()])
    want = {r.hash for r in spark.range(0, 60000, 7).select(F.xxhash64("id").alias("hash")).collect()}
    assert (cascade.holds(hashes) == np.isin(hashes, list(want))).all()


def test_listed_hosts_are_blocked_where_no_rule_fits(spark, scratch):
    urls = ["http://m.adult-x.example.net/a", "http://spam-farm.example.org/", "http://alphabets.example.org/a", "http://my-ads-track.example.org/a"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.verdict for r in url_verdicts(spark, scratch).collect()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "allow"}
