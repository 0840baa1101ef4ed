"""Message topics, read and written in the broker's record layout.

A topic is either a Kafka topic (format ``kafka``, reached through Spark's
Kafka connector) or a folder of landed records in the same layout (format
``parquet``), which is what tests and replays use.  Records keep their
``partition`` and ``offset``, so every record stays identifiable.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import TOPIC_RECORD
from roadflow.sources.landed import leaves_cores_idle, split_source_path, spread

# A file topic may hold folders of its own, one for each published micro-batch.
NESTED = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``fmt`` is ``kafka`` or a file format.  For Kafka, ``name`` is the topic and
    ``options`` carries ``kafka.bootstrap.servers`` and the like; for files,
    ``name`` is the folder (or one landed file).
    """

    name: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read every record of a topic as a batch DataFrame."""
    if topic.fmt == "kafka":
        return (
            spark.read.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
    return spread(spark.read.format(topic.fmt).options(**NESTED).options(**topic.options).load(topic.name))


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    latest_after=None,
    checkpoint: str | None = None,
    spread_partitions: bool = False,
) -> DataFrame:
    """Read a topic as a stream.

    ``starting_offsets`` is ``earliest`` or ``latest`` and only matters for a
    new query; a restarted one continues after its checkpointed offsets.  A file
    topic has no offsets of its own, so ``latest`` there keeps only records
    published after ``latest_after``, by default the instant at which the query
    first started, which is kept in its ``checkpoint`` folder.
    ``spread_partitions`` deals each micro-batch of a file topic round-robin
    over the cores if, at the start, the topic's files are too few to occupy them.
    """
    if topic.fmt == "kafka":
        # Split topic partitions into one Spark partition per core without a shuffle.
        return (
            spark.readStream.format("kafka")
            .option("minPartitions", str(spark.sparkContext.defaultParallelism))
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    folder, name_filter = split_source_path(spark, topic.name)
    reader = spark.readStream.format(topic.fmt).schema(TOPIC_RECORD).options(**NESTED).options(**topic.options)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.load(folder)
    stored = spark.read.format(topic.fmt).schema(TOPIC_RECORD).options(**NESTED).options(**topic.options)
    if spread_partitions and leaves_cores_idle(stored.load(topic.name)):
        records = records.repartition(spark.sparkContext.defaultParallelism)
    if starting_offsets == "latest":
        records = records.where(F.col("timestamp") > F.lit(latest_after or _first_start(spark, checkpoint)))
    return records


def _first_start(spark: SparkSession, checkpoint: str | None) -> datetime.datetime:
    """When the query of this checkpoint first started: now, unless it is a restart."""
    now = datetime.datetime.now(datetime.timezone.utc)
    if checkpoint is None:
        return now
    path = f"{checkpoint}/first_start"
    try:
        micros = spark.read.parquet(path).first()[0]
    except AnalysisException:
        micros = int(now.timestamp() * 1_000_000)
        spark.createDataFrame([(micros,)], "micros long").coalesce(1).write.parquet(path)
    return datetime.datetime.fromtimestamp(micros / 1_000_000, datetime.timezone.utc)


def as_records(messages: DataFrame, topic_name: str) -> DataFrame:
    """Shape ``key``/``value`` text messages as topic records (bytes)."""
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic_name).alias("topic"),
    )


def write_messages(messages: DataFrame, topic: Topic, batch: str | None = None) -> None:
    """Publish ``key``/``value`` messages to a topic (batch).

    Kafka assigns partitions and offsets.  A file topic gets the same columns: the
    writing task as partition, offsets that grow with the time of publishing, and
    that time.  ``batch`` names a micro-batch that may be published again after a
    failure.  A file topic then replaces what it holds of the batch; in Kafka, as for
    a consumer that has already read the files, its messages arrive at least once.
    """
    records = as_records(messages, topic.name)
    if topic.fmt == "kafka":
        records.write.format("kafka").options(**topic.options).option("topic", topic.name).save()
        return
    now = datetime.datetime.now(datetime.timezone.utc)
    in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    records = records.withColumns(
        {
            "partition": F.spark_partition_id(),
            "offset": in_task + (int(now.timestamp() * 1000) << 20),
            "timestamp": F.lit(now),
            "timestampType": F.lit(0),
        }
    )
    folder, mode = (f"{topic.name}/batch={batch}", "overwrite") if batch else (topic.name, "append")
    records.write.mode(mode).format(topic.fmt).options(**topic.options).save(folder)
