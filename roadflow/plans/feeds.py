"""The whole way from the feeds to the map, as one restartable chain of streams.

    live-feed documents -> readings topic -> finished congestion windows ─┐
    catalog pages       -> station topic  -> station table ───────────────┴-> map

Each job reads only what the one before it has stored, and keeps its progress in a checkpoint
of its own.  A run handles what has landed since the last one; without new documents it adds
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.congestion import congestion_color
from roadflow.operators.snapshot import enrich_with_stations
from roadflow.session import run_dir
from roadflow.sources.landed import STATION_CATALOG, TRAFFIC_POLLS, table_path
from roadflow.sources.topics import Topic
from roadflow.streaming.congestion import read_congestion_table, start_congestion_stream
from roadflow.streaming.ingest import start_catalog_ingest_stream, start_poll_ingest_stream
from roadflow.streaming.stations import read_station_table, start_station_table_stream
from roadflow.streaming.tables import StoredTable


@dataclass(frozen=True)
class FeedChain:
    """Where the chain keeps its topics, tables, reports and checkpoints, below ``folder``.

    ``fmt`` and ``options`` are the storage format of the window and station tables.  The
    topics are folders of messages, unless ``readings`` and ``stations`` name others (in
    Kafka, for example).
    """

    folder: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    readings: Topic | None = None
    stations: Topic | None = None

    def table(self, name: str) -> StoredTable:
        return StoredTable(f"{self.folder}/{name}", self.fmt, self.options)

    def run(self, spark: SparkSession, polls_path: str, catalog_path: str) -> None:
        """Handle every document that has landed since the last run.

        What the ingest skips is reported in ``poll_rejects`` and ``catalog_rejects``.
        """
        at = self.folder
        readings, stations = self.readings or Topic(f"{at}/readings"), self.stations or Topic(f"{at}/stations")
        ingests = [
            start_poll_ingest_stream(spark, polls_path, readings, f"{at}/poll_rejects", f"{at}/checkpoints/polls", None),
            start_catalog_ingest_stream(spark, catalog_path, stations, f"{at}/catalog_rejects", f"{at}/checkpoints/catalog"),
        ]
        for query in ingests:
            query.awaitTermination()
        loads = [
            start_congestion_stream(spark, readings, self.table("windows"), f"{at}/checkpoints/windows"),
            start_station_table_stream(spark, stations, self.table("station_table"), f"{at}/checkpoints/stations"),
        ]
        for query in loads:
            query.awaitTermination()

    def map(self, spark: SparkSession) -> DataFrame:
        """Every stored window with its colour and the coordinates of each station row of its id."""
        windows = read_congestion_table(spark, self.table("windows"))
        located = enrich_with_stations(windows, read_station_table(spark, self.table("station_table")))
        return located.withColumn("color", congestion_color(F.col("congestion_state")))


def congestion_map_from_feeds(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the chain over the landed feed and catalog documents and draw the map."""
    chain = FeedChain(run_dir(spark, "feeds"), fmt)
    chain.run(spark, table_path(data_dir, TRAFFIC_POLLS), table_path(data_dir, STATION_CATALOG))
    return chain.map(spark)
