"""Replay a landed topic through a running stream in arrival order.

Backfills and audits sometimes need exactly what a stream would have stored had it
consumed a topic as it was published.  The landed records are split by publish time once,
in parallel, next to an empty topic folder.  While one query watches that folder, the parts
are moved through it in order, each whole, and the next follows when the query has caught up.
So each part becomes one micro-batch, with the watermark and the late drops of a live run.

The query's own progress reports say which watermark was in force for each part, from which
:func:`late_contributions` finds the readings that the query dropped.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import floor_minute
from roadflow.operators.sizing import broadcast_if_small
from roadflow.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, assign_windows
from roadflow.sources.topics import Topic

# Lower cut of the first part when explicit cuts are given.
BEGINNING = datetime.datetime(1, 1, 1, tzinfo=datetime.timezone.utc)
# A replay is many micro-batches: none without records.  A live query runs one without records
# after each other, from which on the new watermark also drops late rows; with a single stateful
# operator, Spark can do so at once.
REPLAY_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
# Records that one task of a micro-batch handles well; smaller parts aren't split.
RECORDS_PER_TASK = 5_000
# Records that one task stores well when a topic is split into its parts.
RECORDS_PER_WRITER = 200_000


@dataclass(frozen=True)
class Part:
    """One part of a replayed topic, as the query reported it.

    ``watermark`` was in force while the query processed the part, ``watermark_after`` for
    what came next; None before any record with an event time.
    """

    part: int
    records: int
    watermark: datetime.datetime | None
    watermark_after: datetime.datetime | None


def replay(
    landed: DataFrame, part: Column, out: str, start: Callable[[Topic], StreamingQuery], conf: dict | None = None
) -> list[Part]:
    """Feed ``landed`` to the query that ``start`` starts, one value of ``part`` (a long)
    after the other; ``out`` is a new folder for the topic.  Records without a part stay out.

    Each part is stored in as many files as a mean part needs, or more if it is larger, up to
    one per core.  The state holds far fewer rows, already counted, and each of its partitions
    costs a commit in every micro-batch, so it has a quarter as many.  ``conf`` holds further
    session settings for the query.
    """
    spark = landed.sparkSession
    topic, staged, done = (f"{out}/{name}" for name in ("topic", "staged", "done"))
    parts = landed.withColumn("_part", part).where("_part is not null")
    sizes = dict(parts.groupBy("_part").count().collect())  # a number for each micro-batch
    cores = spark.sparkContext.defaultParallelism
    tasks = tasks_per_part(sum(sizes.values()), len(sizes), cores)
    files_of = {n: max(tasks, tasks_per_part(size, 1, cores)) for n, size in sizes.items()}
    state_partitions = max(min(tasks, 2), tasks // 4)
    writers = max(1, min(sum(files_of.values()), max(cores, sum(sizes.values()) // RECORDS_PER_WRITER)))
    # the files of a part go to writers next to each other, so that no two become one
    numbered = zip(files_of.items(), accumulate(files_of.values(), initial=0))
    wanted = spark.createDataFrame([(n, files, first) for (n, files), first in numbered], "_part long, _files int, _first long")
    file = F.col("_first") + F.pmod(F.xxhash64("partition", "offset"), "_files")
    writer = F.pmod(file, F.lit(writers)).cast("int")
    dealt = parts.join(F.broadcast(wanted), "_part").repartitionById(writers, writer)
    dealt.drop("_files", "_first").write.partitionBy("_part").parquet(staged)
    landed.limit(0).write.parquet(f"{staged}/last")
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(out).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(path(topic))
    files.mkdirs(path(done))

    def move(name: str, source: str, target: str) -> None:
        if not files.rename(path(f"{source}/{name}"), path(f"{target}/{name}")):
            raise OSError(f"could not move {source}/{name} to {target}")

    names = [s.getPath().getName() for s in files.listStatus(path(staged)) if s.getPath().getName().startswith("_part=")]
    numbers = sorted(int(name.split("=")[1]) for name in names)
    settings = REPLAY_CONF | {"spark.sql.shuffle.partitions": str(state_partitions)} | (conf or {})
    query = _started_with(spark, settings, lambda: start(Topic(topic)))
    reports: dict[int, object] = {}
    try:
        # the last part has no records: it only lets the query finish what the others closed
        for i, name in enumerate([*(f"_part={n}" for n in numbers), "last"]):
            move(name, staged, topic)
            query.processAllAvailable()
            move(name, topic, done)  # so that the query never lists more than one part
            if i % 50 == 49 or i == len(numbers):  # a query remembers its last 100 reports
                reports |= {p.batchId: p for p in query.recentProgress if "addBatch" in p.durationMs}
    finally:
        query.stop()
    marks = [_instant(reports[i].eventTime.get("watermark")) for i in range(len(numbers) + 1)]
    return [Part(n, reports[i].numInputRows, marks[i], marks[i + 1]) for i, n in enumerate(numbers)]


def tasks_per_part(records: int, parts: int, cores: int) -> int:
    """Tasks among which each part of a replayed topic is dealt."""
    return max(1, min(cores, records // (max(parts, 1) * RECORDS_PER_TASK)))


def _instant(text: str | None) -> datetime.datetime | None:
    """A watermark as reported; the epoch stands for none."""
    instant = datetime.datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None
    return instant if instant and instant.timestamp() > 0 else None


def _started_with(spark: SparkSession, conf: dict, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query under other session settings, which it keeps."""
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        return start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def arrival_part(published: Column, cuts=None) -> Column:
    """The part of a record published at ``published``, as microseconds: its UTC minute, or
    the last of ``cuts`` (instants) at or before it.  Earlier records form the first part."""
    if cuts is None:
        return F.unix_micros(floor_minute(published))
    start = F.lit(BEGINNING).cast("timestamp")
    for cut in sorted(cuts):
        start = F.when(published >= F.lit(cut).cast("timestamp"), F.lit(cut).cast("timestamp")).otherwise(start)
    return F.when(published.isNotNull(), F.unix_micros(start))


def part_table(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """The parts as rows: part, records, watermark, watermark_after."""
    micros = lambda t: None if t is None else round(t.timestamp() * 1_000_000)
    rows = [(p.part, p.records, micros(p.watermark), micros(p.watermark_after)) for p in parts]
    raw = spark.createDataFrame(rows, "part long, records long, watermark long, watermark_after long")
    return raw.withColumns({c: F.timestamp_micros(c) for c in ("watermark", "watermark_after")})


def late_contributions(
    clean: DataFrame, parts: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Every (clean reading, window) that the replayed query dropped as late, with the
    ``watermark`` in force: the window had ended by then.  ``clean`` has ``part`` and ``ts``."""
    marks = parts.where("watermark is not null").select("part", "watermark")
    # a window ends after each of its readings, so only readings behind the watermark can be late
    behind = clean.join(broadcast_if_small(marks), "part").where("ts < watermark")
    return assign_windows(behind, "ts", size, slide).where("window_end <= watermark")


def watermarks_at(parts: list[Part], every_seconds: int) -> Iterator[tuple[datetime.datetime, datetime.datetime | None]]:
    """The watermark reached at each whole multiple of ``every_seconds`` after the first part
    and up to the last, for parts that are minutes."""
    if not parts:
        return
    step = every_seconds * 1_000_000
    at, watermark, i = parts[0].part // step * step + step, None, 0
    while at <= parts[-1].part // step * step:
        while i < len(parts) and parts[i].part < at:
            watermark = parts[i].watermark_after
            i += 1
        yield datetime.datetime.fromtimestamp(at / 1_000_000, datetime.timezone.utc), watermark
        at += step
