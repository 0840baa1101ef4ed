"""The upserting congestion stream: every micro-batch stores the windows it changed (running
count, mean and label, open windows included), and readers take each window's latest row."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.windows import ALLOWED_LATENESS, with_window_date
from roadflow.schemas import CONGESTION_COLUMNS, CONGESTION_TABLE
from roadflow.sources.topics import Topic, read_topic_stream
from roadflow.streaming.congestion import PARTITIONED_BY, congestion_windows_stream, trigger_options
from roadflow.streaming.tables import StoredTable, as_table, batch_name, latest_rows

WINDOW_KEYS = ("window_start", "station_id")
UPSERTED_TABLE = f"{CONGESTION_TABLE}, stored_at BIGINT"


def start_upsert_stream(
    spark: SparkSession,
    topic: Topic,
    table: StoredTable | str,
    checkpoint: str,
    lateness: str = ALLOWED_LATENESS,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Run the congestion aggregation in update mode into a table keyed by window and
    station.  Late contributions are dropped per window exactly as in the appending stream."""
    table = as_table(table)
    windows = congestion_windows_stream(read_topic_stream(spark, topic, checkpoint=checkpoint), lateness)
    table.create(spark, UPSERTED_TABLE, PARTITIONED_BY)

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = with_window_date(batch).withColumn("stored_at", F.lit(time.time_ns()))
        table.write_batch(changed, batch_name(checkpoint, batch_id), PARTITIONED_BY)

    writer = windows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger_options(trigger)).start() if trigger else writer.start()


def read_upserted_windows(spark: SparkSession, table: StoredTable | str) -> DataFrame:
    """Each window as last stored."""
    stored = as_table(table).read(spark, UPSERTED_TABLE)
    return latest_rows(stored, WINDOW_KEYS, ("stored_at",)).select(*CONGESTION_COLUMNS)
