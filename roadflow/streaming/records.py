"""Record pass-through: copy a topic's records into a table exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.sources.topics import Topic, read_topic_stream

RECORD_COLUMNS = ("key", "value", "partition", "offset", "timestamp")


def start_record_stream(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    starting_offsets: str = "earliest",
    available_now: bool = True,
    latest_after=None,
) -> StreamingQuery:
    """Append every record of a topic (key and value bytes, partition, offset,
    publish time) to a Parquet table.  The file sink commits each micro-batch
    with the checkpoint, so a restart continues after the last committed
    records and nothing is lost or written twice."""
    records = read_topic_stream(spark, topic, starting_offsets, latest_after=latest_after, checkpoint=checkpoint).select(*RECORD_COLUMNS)
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)
