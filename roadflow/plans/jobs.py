"""Command-line entry points for the production jobs.

    python -m roadflow.plans.jobs <job> [options]

Jobs:

* ``ingest-polls``    landed live-feed documents -> readings topic + reject report
* ``ingest-polls-stream``  the same, continuously, as documents land
* ``ingest-catalog``  landed catalog pages -> station topic + reject report
* ``congestion``      readings topic -> finished congestion windows (stream)
* ``stations``        station topic -> station table (stream)
* ``windows-batch``   readings topic -> all congestion windows (batch recompute)
* ``serve``           logged map requests -> located snapshots as JSON Lines
* ``live-map``        every ``--every`` seconds, markers for the current range
* ``report``          one window report over the stored window (and station) tables
* ``feeds-to-map``    all steps from landed documents to the map, as one restartable chain
* ``repair-windows``  stored windows that lost late readings, recomputed from the topic

Every path, zone and time is an option.  Topics are folders of landed records
unless ``--kafka`` names the bootstrap servers, in which case the topic
options are Kafka topic names.  Streams keep their progress in
``--checkpoint`` and can be stopped and restarted at any time.  Stored tables are Parquet
unless ``--format`` names another format, with ``--option name=value`` for its options.
"""

from __future__ import annotations

import argparse
import datetime
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _topic(name: str, kafka: str | None):
    from roadflow.sources.topics import Topic

    if kafka:
        return Topic(name, "kafka", {"kafka.bootstrap.servers": kafka})
    return Topic(name)


def _table(path: str, args):
    """A stored table in the format that the command line names."""
    from roadflow.streaming.tables import StoredTable

    return StoredTable(path, args.format, dict(o.split("=", 1) for o in args.option))


def _session(app: str) -> SparkSession:
    from roadflow.session import apply_recommended_conf

    spark = SparkSession.builder.appName(app).getOrCreate()
    apply_recommended_conf(spark)
    return spark


def ingest_polls(args) -> None:
    """Publish the reading messages of landed polls and append the skip report."""
    from roadflow.operators import ingest as ing
    from roadflow.sources.topics import write_messages

    spark = _session("roadflow-ingest-polls")
    polls = ing.distinct_documents(spark.read.parquet(args.polls), "poll_id")
    write_messages(ing.reading_messages_from_polls(polls).select("key", "value"), _topic(args.topic, args.kafka))
    ing.poll_rejects(polls).write.mode("append").parquet(args.rejects)


def ingest_polls_stream(args) -> None:
    """Publish reading messages continuously as poll documents land."""
    from roadflow.streaming.ingest import start_poll_ingest_stream

    spark = _session("roadflow-ingest-polls-stream")
    query = start_poll_ingest_stream(
        spark, args.polls, _topic(args.topic, args.kafka), args.rejects, args.checkpoint, available_now=args.once
    )
    query.awaitTermination()


def ingest_catalog(args) -> None:
    """Publish the station messages of landed catalog pages and append the skip report."""
    from roadflow.operators import ingest as ing
    from roadflow.sources.topics import write_messages

    spark = _session("roadflow-ingest-catalog")
    pages = spark.read.parquet(args.pages)
    write_messages(ing.station_messages_from_catalog(pages).select("key", "value"), _topic(args.topic, args.kafka))
    ing.catalog_rejects(pages).write.mode("append").parquet(args.rejects)


def congestion(args) -> None:
    """Run the congestion stream: finished windows appended to the window table."""
    from roadflow.streaming.congestion import configure_state, start_congestion_stream

    spark = _session("roadflow-congestion")
    configure_state(spark, rocksdb=args.rocksdb, state_partitions=args.state_partitions)
    trigger = "available_now" if args.once else args.trigger
    query = start_congestion_stream(
        spark, _topic(args.topic, args.kafka), _table(args.table, args), args.checkpoint, trigger=trigger,
        starting_offsets=args.starting_offsets or ("latest" if args.kafka else "earliest"), lateness=args.lateness, size=args.size, slide=args.slide,
        spread_partitions=args.spread,
    )
    query.awaitTermination()


def stations(args) -> None:
    """Run the station stream: every station message appended to the station table."""
    from roadflow.streaming.stations import start_station_table_stream

    spark = _session("roadflow-stations")
    query = start_station_table_stream(
        spark, _topic(args.topic, args.kafka), _table(args.table, args), args.checkpoint,
        starting_offsets=args.starting_offsets, available_now=args.once,
    )
    query.awaitTermination()


def windows_batch(args) -> None:
    """Recompute every window of a topic, open ones included, into a date-partitioned table."""
    from roadflow.operators.readings import clean_readings, decode_reading_messages
    from roadflow.operators.windows import congestion_windows, write_window_table
    from roadflow.sources.topics import read_topic

    spark = _session("roadflow-windows-batch")
    records = read_topic(spark, _topic(args.topic, args.kafka))
    clean = clean_readings(decode_reading_messages(records))
    write_window_table(congestion_windows(clean, size=args.size, slide=args.slide), args.table)


def serve(args) -> None:
    """Answer logged map requests from the stored tables as JSON Lines, one folder per request."""
    from roadflow.operators import snapshot as snap
    from roadflow.streaming.congestion import read_congestion_table
    from roadflow.streaming.stations import read_station_table

    spark = _session("roadflow-serve")
    requests = spark.read.parquet(args.requests)
    windows = read_congestion_table(spark, _table(args.windows, args))
    stations_df = read_station_table(spark, _table(args.stations, args))
    shape = snap.window_shape(windows)
    records = snap.snapshot_json(snap.serve_snapshot_requests(requests, windows, stations_df, args.zone, shape))
    snap.write_snapshot_json(records, args.out)


def live_markers(spark: SparkSession, windows, stations, now: datetime.datetime, shape: tuple[int, int]):
    """The markers of the range that ends at ``now``; only the dates that it touches are read."""
    from roadflow.operators import snapshot as snap
    from roadflow.streaming.congestion import read_congestion_table
    from roadflow.streaming.stations import read_station_table

    located = snap.traffic_snapshot(read_congestion_table(spark, windows), read_station_table(spark, stations), now, shape=shape)
    return snap.map_markers(located, keep=())


def live_map(args) -> None:
    """Every ``--every`` seconds, write the markers for the range ending at the current time."""
    spark = _session("roadflow-live-map")
    windows, stations_table = _table(args.windows, args), _table(args.stations, args)
    refreshes = 0
    while args.refreshes is None or refreshes < args.refreshes:
        now = datetime.datetime.now(datetime.timezone.utc)
        markers = live_markers(spark, windows, stations_table, now, (args.size_seconds, args.slide_seconds))
        stamp = now.strftime("%Y%m%dT%H%M%SZ")
        markers.withColumn("refreshed_at", F.lit(now)).write.mode("overwrite").json(f"{args.out}/{stamp}")
        refreshes += 1
        if args.refreshes is None or refreshes < args.refreshes:
            time.sleep(args.every)


# Window reports a data team runs over the stored tables: name -> (needs current
# station locations, report function).
def _reports():
    from roadflow.operators import analytics as an

    return {
        "station_congestion_summary": (False, an.station_congestion_summary),
        "hourly_congestion_profile": (False, an.hourly_congestion_profile),
        "congestion_episodes": (False, an.congestion_episodes),
        "congestion_state_transitions": (False, an.congestion_state_transitions),
        "congestion_onset_alerts": (False, an.congestion_onsets),
        "travel_time_index": (False, an.travel_time_index),
        "top_congested_stations": (True, an.top_congested_stations),
        "regional_congestion_grid": (True, an.regional_congestion_grid),
        "latest_station_state": (True, an.latest_window_per_station),
    }


def report(args) -> None:
    """Run one window report over the stored tables and write it as Parquet."""
    from roadflow.operators.stations import current_station_locations
    from roadflow.streaming.congestion import read_congestion_table

    spark = _session(f"roadflow-report-{args.name}")
    needs_stations, run = _reports()[args.name]
    windows = read_congestion_table(spark, _table(args.windows, args)).drop("window_date")
    if needs_stations:
        if not args.station_topic:
            raise SystemExit(f"{args.name} needs --station-topic")
        from roadflow.operators.stations import decode_station_messages
        from roadflow.sources.topics import read_topic

        records = read_topic(spark, _topic(args.station_topic, args.kafka))
        locations = current_station_locations(decode_station_messages(records, keep=("partition", "offset", "timestamp")))
        result = run(windows, locations, args.k) if args.name == "top_congested_stations" else run(windows, locations)
    elif args.name == "hourly_congestion_profile":
        result = run(windows, args.zone)
    else:
        result = run(windows)
    result.write.mode("overwrite").parquet(args.out)


def feeds_to_map(args) -> None:
    """Handle the documents landed since the last run and write the map of all stored windows."""
    from roadflow.plans.feeds import FeedChain

    spark = _session("roadflow-feeds-to-map")
    table = _table(args.folder, args)
    chain = FeedChain(args.folder, table.fmt, table.options)
    chain.run(spark, args.polls, args.pages)
    chain.map(spark).write.mode("overwrite").parquet(args.out)


def repair_windows(args) -> None:
    """Recompute the stored windows of ``--since`` to ``--until`` and replace those that differ."""
    from roadflow.operators.readings import clean_readings, decode_reading_messages
    from roadflow.operators.windows import congestion_windows
    from roadflow.sources.topics import read_topic
    from roadflow.streaming.repair import repair_window_table

    spark = _session("roadflow-repair-windows")
    clean = clean_readings(decode_reading_messages(read_topic(spark, _topic(args.topic, args.kafka)), keep=()))
    instant = lambda text: F.lit(datetime.datetime.fromisoformat(text))
    windows = congestion_windows(clean, size=args.size, slide=args.slide)
    windows = windows.where((F.col("window_start") >= instant(args.since)) & (F.col("window_end") <= instant(args.until)))
    report = repair_window_table(spark, _table(args.table, args), windows)
    report.write.mode("overwrite").parquet(args.out)


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="roadflow.plans.jobs", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest-polls")
    p.add_argument("--polls", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--kafka")
    p.set_defaults(run=ingest_polls)

    p = sub.add_parser("ingest-polls-stream")
    p.add_argument("--polls", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--kafka")
    p.add_argument("--once", action="store_true")
    p.set_defaults(run=ingest_polls_stream)

    p = sub.add_parser("ingest-catalog")
    p.add_argument("--pages", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--kafka")
    p.set_defaults(run=ingest_catalog)

    p = sub.add_parser("congestion")
    p.add_argument("--topic", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--kafka")
    p.add_argument("--starting-offsets", help="earliest or latest; default: latest for Kafka, earliest for a folder")
    p.add_argument("--lateness", default="1 minute")
    p.add_argument("--size", default="5 minutes", help="window length")
    p.add_argument("--slide", default="1 minute", help="window slide")
    p.add_argument("--trigger", default=None, help="processing-time interval; default: Spark's default trigger")
    p.add_argument("--once", action="store_true", help="drain what is available and stop")
    p.add_argument("--rocksdb", action="store_true", help="keep window state in RocksDB")
    p.add_argument("--spread", action="store_true", help="deal each micro-batch over the cores (few large files)")
    p.add_argument("--state-partitions", type=int, default=None, help="fixed by the first run of a checkpoint")
    p.set_defaults(run=congestion)

    p = sub.add_parser("stations")
    p.add_argument("--topic", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--kafka")
    p.add_argument("--starting-offsets", default="earliest")
    p.add_argument("--once", action="store_true")
    p.set_defaults(run=stations)

    p = sub.add_parser("windows-batch")
    p.add_argument("--topic", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--size", default="5 minutes", help="window length")
    p.add_argument("--slide", default="1 minute", help="window slide")
    p.add_argument("--kafka")
    p.set_defaults(run=windows_batch)

    p = sub.add_parser("serve")
    p.add_argument("--requests", required=True)
    p.add_argument("--windows", required=True)
    p.add_argument("--stations", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--zone", default="Europe/Helsinki")
    p.set_defaults(run=serve)

    p = sub.add_parser("live-map")
    p.add_argument("--windows", required=True)
    p.add_argument("--stations", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--every", type=int, default=300)
    p.add_argument("--refreshes", type=int, default=None)
    p.add_argument("--size-seconds", type=int, default=300, help="length of the stored windows")
    p.add_argument("--slide-seconds", type=int, default=60, help="slide of the stored windows")
    p.set_defaults(run=live_map)

    p = sub.add_parser("report")
    p.add_argument("--name", required=True, choices=sorted(_reports()))
    p.add_argument("--windows", required=True, help="stored window table")
    p.add_argument("--station-topic", help="station topic, for reports that locate stations")
    p.add_argument("--zone", default="Europe/Helsinki", help="zone of local hours (hourly profile)")
    p.add_argument("--k", type=int, default=20, help="stations to rank (top congested stations)")
    p.add_argument("--out", required=True)
    p.add_argument("--kafka")
    p.set_defaults(run=report)

    p = sub.add_parser("feeds-to-map")
    p.add_argument("--polls", required=True)
    p.add_argument("--pages", required=True)
    p.add_argument("--folder", required=True, help="topics, tables, reports and checkpoints of the chain")
    p.add_argument("--out", required=True)
    p.set_defaults(run=feeds_to_map)

    p = sub.add_parser("repair-windows")
    p.add_argument("--topic", required=True)
    p.add_argument("--table", required=True, help="window table that the congestion job stores")
    p.add_argument("--since", required=True, help="ISO instant with offset")
    p.add_argument("--until", required=True, help="ISO instant with offset, no later than the stream's watermark")
    p.add_argument("--size", default="5 minutes", help="window length")
    p.add_argument("--slide", default="1 minute", help="window slide")
    p.add_argument("--out", required=True, help="report of the windows with their values before and after")
    p.add_argument("--kafka")
    p.set_defaults(run=repair_windows)

    for p in sub.choices.values():
        p.add_argument("--format", default="parquet", help="storage format of tables")
        p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that format")

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
