"""Find credentials in texts and tell live-looking ones from widely copied examples.

Each text is scanned for three fixed patterns and for other long random-looking strings.
The values' hashes are counted over the whole corpus by distinct repositories and owners:
a value that many owners hold in texts of their own is an example from some manual; one that
few hold looks live, also if a document with it was copied.  Only hashes and places are
shuffled, never texts or values.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import span_hashes, text_chunks
from roadflow.session import reliable_checkpoint

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "random")
#: Pattern, group that holds the value, its least length.
PATTERNS = {
    "assign": (
        re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        1,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
    "random": (re.compile(r"[A-Za-z0-9+/_=-]+"), 0, 24),
}
_WORDS = re.compile(rb"password|passwd|secret|token|api_?key")
_VALUE = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
_SHORTEST_RUN = 20

_FOUND = "array<struct<kind:string,start:long,end:long,value:long>>"


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 5) -> DataFrame:
    """Secrets of each document, with how widely their values are held.

    ``docs`` needs doc_id, text and the columns named by ``owner`` and ``repository``.
    Returns one row per row: doc_id, text_key (MD5 of the text) and spans, an array of
    (start, rank, kind, end, owners, repositories, live) in order; start and end count
    code points, rank is the kind's place in KINDS.  ``owners`` counts different texts only:
    all copies of one text belong to one owner.  A value is live if it has fewer than
    ``example_owners`` of them.  Null texts have no spans; a null owner or
    repository counts as one more.
    """
    scanned = docs.select(
        "doc_id",
        F.md5(F.coalesce("text", F.lit(""))).alias("text_key"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        "text",
    ).mapInArrow(_scan, f"doc_id long, text_key string, owner long, repository long, found {_FOUND}")
    scanned = reliable_checkpoint(scanned.withColumn("row", F.monotonically_increasing_id()))
    keys = ("row", "text_key", "owner", "repository")
    spans = scanned.select(*keys, F.explode("found").alias("f")).select(*keys, "f.*")
    number = lambda df, of: df.select("value", of).distinct().groupBy("value").agg(F.count("*").alias(of))
    texts = spans.groupBy("value", "text_key").agg(F.min("owner").alias("owners"))
    held = number(texts, "owners").join(number(spans.withColumnRenamed("repository", "repositories"), "repositories"), "value")
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "kind", "end", "owners", "repositories", (F.col("owners") < example_owners).alias("live"))
    judged = spans.join(held, "value").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast(judged.schema["spans"].dataType)
    return scanned.join(judged, "row", "left").select("doc_id", "text_key", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each of its ``spans``, or each run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    between = lambda a, b: F.substr(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))

    def add(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        out = F.when(new, F.concat(done["out"], between(done["at"], span["start"]), F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int"))))


def find_spans(text: str, long_run: bool = True, keyword: bool = True) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every match, those of a kind not overlapping.

    A "random" span is only given where no other kind covers it, and needs capitals,
    small letters and digits.
    """
    found: list[tuple[str, int, int, str]] = []
    for kind in [*(["assign"] * keyword), *(["access", "hex", "random"] * long_run)]:
        pattern, group, least = PATTERNS[kind]
        if kind == "random":  # starts of the other spans, and how far those up to each reach
            starts = sorted(start for _, start, _, _ in found)
            reach = list(accumulate((end for _, _, end, _ in sorted(found, key=lambda f: f[1])), max))
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) < least:
                continue
            value = m[group]
            if kind == "random" and (
                not (re.search("[A-Z]", value) and re.search("[a-z]", value) and len(re.findall("[0-9]", value)) > 2)
                or ((before := bisect_left(starts, m.end())) and reach[before - 1] > m.start())
            ):
                continue
            found.append((kind, m.start(), m.end(), value))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch.column("text")):
            runs = np.diff(np.concatenate([[0], _VALUE[data].view(np.int8), [0]]))
            begin, end = np.flatnonzero(runs == 1), np.flatnonzero(runs == -1)
            begin, end = (edge[end - begin >= _SHORTEST_RUN] for edge in (begin, end - 1))
            long_run = np.zeros(high - low + 1, np.int64)  # a run may go on in the next text
            np.add.at(long_run, np.searchsorted(offsets, begin, "right") - 1, 1)
            np.add.at(long_run, np.searchsorted(offsets, end, "right"), -1)
            long_run = (np.cumsum(long_run) > 0).tolist()
            out = []
            for i in range(high - low):
                raw = data[offsets[i] : offsets[i + 1]].tobytes()
                keyword = _WORDS.search(raw.lower()) is not None
                found = find_spans(raw.decode(), long_run[i], keyword) if keyword or long_run[i] else []
                out.append([dict(zip(("kind", "start", "end", "value"), (k, s, e, _hash(v)))) for k, s, e, v in found])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
            columns = ("doc_id", "text_key", "owner", "repository")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(low, high - low) for c in columns), pa.array(out, kind)], [*columns, "found"]
            )


def _hash(value: str) -> int:
    codes = np.frombuffer(value.encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    return int(span_hashes(codes, np.array([0]), np.array([len(codes)])).view(np.int64)[0])
