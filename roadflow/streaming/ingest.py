"""Streaming ingest: landed live-feed documents to the readings topic, and landed catalog
pages to the station topic, as they land, with skipped parts reported alongside."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators import ingest as ing
from roadflow.session import reliable_checkpoint
from roadflow.sources.landed import split_source_path
from roadflow.sources.topics import Topic, write_messages
from roadflow.streaming.tables import batch_name

POLL_COLUMNS = "poll_id BIGINT, fetched_at TIMESTAMP, body STRING"
PAGE_COLUMNS = "page_id BIGINT, fetch_id BIGINT, page_no INT, fetched_at TIMESTAMP, body STRING"


def read_documents_stream(spark: SparkSession, path: str, columns: str, fmt: str = "parquet") -> DataFrame:
    """Landed documents as a stream (a folder, or one landed file)."""
    folder, name_filter = split_source_path(spark, path)
    reader = spark.readStream.format(fmt).schema(columns)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.load(folder)


def distinct_documents_stream(docs: DataFrame, id_col: str, repeat_horizon: str | None) -> DataFrame:
    """The first copy of each document.

    Without a horizon every id is remembered, at one small row per document fetched; with
    one, only ids of documents fetched within it, and older documents are dropped as late.
    """
    if repeat_horizon is None:
        return docs.dropDuplicates([id_col])
    return docs.withWatermark("fetched_at", repeat_horizon).dropDuplicatesWithinWatermark([id_col])


def start_poll_ingest_stream(
    spark: SparkSession,
    polls_path: str,
    topic: Topic,
    rejects_path: str,
    checkpoint: str,
    repeat_horizon: str | None = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Publish one reading message per readable sensor of each new document.

    A document landed again within ``repeat_horizon`` of its first copy is
    dropped (see :func:`distinct_documents_stream`).  Each micro-batch
    publishes its messages and stores its rejects under its own name, so one that is
    retried replaces what it left; the checkpoint records which documents were
    handled, so a restart resumes after them.
    """
    polls = read_documents_stream(spark, polls_path, POLL_COLUMNS)
    distinct = distinct_documents_stream(polls, "poll_id", repeat_horizon)
    return _publishing(distinct, ing.reading_messages_from_polls, ing.poll_rejects, topic, rejects_path, checkpoint, available_now)


def start_catalog_ingest_stream(
    spark: SparkSession, pages_path: str, topic: Topic, rejects_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish one station message per usable feature of each new catalog page, a page landed
    again once; restarts and retries are as for the polls."""
    pages = distinct_documents_stream(read_documents_stream(spark, pages_path, PAGE_COLUMNS), "page_id", None)
    return _publishing(pages, ing.station_messages_from_catalog, ing.catalog_rejects, topic, rejects_path, checkpoint, available_now)


def _publishing(
    docs: DataFrame,
    messages: Callable[[DataFrame], DataFrame],
    rejects: Callable[[DataFrame], DataFrame],
    topic: Topic,
    rejects_path: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(checkpoint, batch_id)
        batch = reliable_checkpoint(batch)  # two results from one reading of the documents
        write_messages(messages(batch).select("key", "value"), topic, name)
        rejects(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch={name}")

    writer = docs.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
