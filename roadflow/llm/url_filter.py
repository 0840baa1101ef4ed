"""Judge urls by lists of hosts and folders, with cascades of Bloom filters.

A list entry is a host, which stands for its subdomains too, or a host and a folder that
ends with a slash: ``example.com`` or ``example.com/en/``.  A url fits an entry if one of
its own keys, made of the ends of its host and the beginnings of its path, is listed.

A Bloom filter alone would also say yes to some keys that are not listed.  The cascade
removes these: level 1 encodes the listed keys, level 2 the keys of the corpus that pass
level 1 by mistake, level 3 the listed keys that pass level 2, and so on until a level has
no false positives.  Since the keys of all urls took part, membership is exact for them,
and no url is joined with a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import reliable_checkpoint

#: Bits for each key of the first level, which meets the whole corpus, and of the others.
FIRST_BITS, LATER_BITS = 12, 4
#: Largest filter sent to tasks at once; longer lists are split by the keys' hashes.
MAX_FILTER_BYTES = 64 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A to Z in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Keys a list may hold for a url: array of (length, host length, key).

    Hosts' last 1 to ``labels`` labels, each alone and with the path's first 1 to
    ``folders`` parts that end with a slash.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    upto = lambda most, n: F.when(F.least(n, F.lit(most)) > 0, F.sequence(F.lit(1), F.least(n, F.lit(most)))).otherwise(F.array().cast("array<int>"))
    hosts = F.transform(upto(labels, F.size(names)), lambda k: F.array_join(F.slice(names, -k, k), "."))
    starts = F.transform(upto(folders, F.size(parts) - 1), lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
    starts = F.concat(F.array(F.lit("")), starts)
    key = lambda h: F.transform(starts, lambda s: F.struct((F.length(h) + F.length(s)).alias("length"), F.length(h).alias("host_length"), F.concat(h, s).alias("key")))
    return F.when(host != "", F.flatten(F.transform(hosts, key)))


@dataclass
class Cascade:
    """Bloom filters of alternating kinds; the keys' part decides which cascade holds them."""

    levels: list[np.ndarray] = field(default_factory=list)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        listed, undecided = np.zeros(len(hashes), bool), np.arange(len(hashes))
        for depth, bits in enumerate(self.levels):
            inside = passes(bits, depth, hashes[undecided])
            # who fails an odd level is not listed; who fails an even one is no false positive
            listed[undecided[~inside]] = depth % 2 == 1
            undecided = undecided[inside]
        listed[undecided] = len(self.levels) % 2 == 1
        return listed


def positions(hashes: np.ndarray, depth: int, size: int) -> np.ndarray:
    """Bits of each key in a level's filter."""
    h = hashes.view(np.uint64) * np.uint64(2 * depth + 1) + np.uint64(depth)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    low, high = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
    turns = np.arange(8 if depth == 0 else 3, dtype=np.uint64)
    return ((low[:, None] + turns * high[:, None]) % np.uint64(size)).astype(np.int64)


def passes(bits: np.ndarray, depth: int, hashes: np.ndarray) -> np.ndarray:
    at = positions(hashes, depth, 8 * len(bits))
    return ((bits[at >> 3] >> (at & 7)) & 1).all(1)


def build_cascades(corpus: DataFrame, listed: DataFrame) -> list[Cascade]:
    """Cascades that tell the ``listed`` keys from all other keys of the ``corpus``.

    Both have a column ``hash`` (64 bits).  There is one cascade unless the list is long.
    """
    listed = reliable_checkpoint(listed.select("hash").distinct())
    others = reliable_checkpoint(corpus.select("hash").distinct().join(listed, "hash", "left_anti"))
    parts = 1 + listed.count() * FIRST_BITS // (8 * MAX_FILTER_BYTES)
    return [_build(*(keys.where(part_of(parts) == part) for keys in (listed, others))) for part in range(parts)]


def part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("hash"), F.lit(parts))


def _build(listed: DataFrame, others: DataFrame) -> Cascade:
    cascade, inside, outside = Cascade(), listed, others
    while n := inside.count():
        depth = len(cascade.levels)
        size = max(8, n * (LATER_BITS if depth else FIRST_BITS) // 8)
        cascade.levels.append(_filter(inside, depth, size))
        # the other side's keys that pass are the next level's content
        inside, outside = outside.mapInArrow(lambda b, d=depth, f=cascade.levels[-1]: _passing(b, d, f), "hash long"), inside
        inside = reliable_checkpoint(inside)
    return cascade


def _filter(keys: DataFrame, depth: int, size: int) -> np.ndarray:
    """The filter's bytes, combined from those that tasks have set."""

    def set_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            at = positions(batch.column("hash").to_numpy(), depth, 8 * size).ravel()
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        used = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].astype(np.int32))], ["at", "bits"])

    rows = keys.mapInArrow(set_bytes, "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(size, np.uint8)
    out[rows["at"]] = rows["bits"]
    return out


def _passing(batches: Iterator[pa.RecordBatch], depth: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(passes(bits, depth, batch.column("hash").to_numpy())))


def judge_urls(pages: DataFrame, allowed: DataFrame, blocked: DataFrame) -> DataFrame:
    """``pages`` with host, path, entry (the longest listed key that fits) and verdict.

    ``pages`` needs url; ``allowed`` and ``blocked`` have a column ``entry``.  Of two
    entries of equal length the longer host wins, of equal entries the blocked one.  A url
    that fits nothing has a null entry and verdict, as has one without a ``://``.  Columns
    of ``pages`` with these names are replaced.
    """
    lists = allowed.select("entry", F.lit(False).alias("block")).union(blocked.select("entry", F.lit(True).alias("block")))
    host, path = F.split("entry", "/")[0], F.split("entry", "/")
    labels, folders = lists.agg(F.max(F.size(F.split(host, r"\."))), F.max(F.size(path) - 1)).first()
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    pages = pages.withColumn("keys", url_keys(F.col("host"), F.col("path"), labels or 0, folders or 0))
    corpus = pages.select("host", F.explode("keys.key").alias("key")).select(F.xxhash64("key").alias("hash")).distinct()
    corpus = reliable_checkpoint(corpus)
    pages = pages.withColumns({"allow_fits": F.lit(None).cast("array<boolean>"), "block_fits": F.lit(None).cast("array<boolean>")})
    for name, entries in (("allow_fits", allowed), ("block_fits", blocked)):
        cascades = build_cascades(corpus, entries.select(F.xxhash64("entry").alias("hash")))
        for part, cascade in enumerate(cascades):
            pages = pages.withColumn(name, _fits(pages, cascade, part, len(cascades), F.col(name)))
            if len(cascades) > 1:  # one filter in memory at a time
                pages = reliable_checkpoint(pages)
    fits = F.transform("keys", lambda k, i: F.struct(k["length"], k["host_length"], F.get("block_fits", i).alias("block"), F.get("allow_fits", i).alias("allow"), k["key"].alias("key")))
    best = F.array_max(F.filter(fits, lambda k: k["block"] | k["allow"]))
    return (
        pages.withColumn("best", best)
        .withColumns({"entry": F.col("best.key"), "verdict": F.when(F.col("best.block"), "block").when(F.col("best.allow"), "allow")})
        .drop("keys", "allow_fits", "block_fits", "best")
    )


def _fits(pages: DataFrame, cascade: Cascade, part: int, parts: int, before: Column) -> Column:
    """Whether each of a url's keys is in the cascade, or was in an earlier one."""
    shared = pages.sparkSession.sparkContext.broadcast(cascade)

    @F.arrow_udf("array<boolean>")
    def listed(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.append(0, np.cumsum(hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shared.value.holds(flat)))

    hashes = F.transform("keys", lambda k: F.xxhash64(k["key"]))
    here = listed(F.coalesce(hashes, F.array().cast("array<bigint>")))
    if parts == 1:
        return here
    mine = F.transform(hashes, lambda h: F.pmod(F.xxhash64(h), F.lit(parts)) == part)
    here = F.zip_with(here, mine, lambda a, b: a & b)
    return F.coalesce(F.zip_with(before, here, lambda a, b: a | b), here)
