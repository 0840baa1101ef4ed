"""Streams: restarts, arrival in several micro-batches, late readings and their repair."""

import datetime
import glob
import json
import os

from pyspark.sql import functions as F
from support import assert_same_rows, duck, spark_rows

from roadflow.plans import streams
from roadflow.plans.stations import station_table
from roadflow.schemas import TOPIC_RECORD
from roadflow.sources.landed import READINGS, read_landed
from roadflow.sources.topics import Topic, read_topic, write_messages
from roadflow.streaming import replay as replays
from roadflow.streaming.tables import StoredTable, latest_rows

UTC = datetime.timezone.utc
CUTS = [datetime.datetime(2025, 3, 4, *at, tzinfo=UTC) for at in ((4, 40), (5, 20), (6, 10))]


def sql_with_cuts(template, cuts):
    """Reference SQL of a stream whose micro-batches are the intervals between cuts."""
    cases = "".join(f" WHEN {{t}} >= TIMESTAMPTZ '{c.isoformat()}' THEN TIMESTAMPTZ '{c.isoformat()}'" for c in sorted(cuts, reverse=True))
    return streams._batched(template, f"CASE{cases} ELSE TIMESTAMPTZ '0001-01-01 00:00:00+00' END")


def test_windows_of_few_large_micro_batches(spark, small_dir):
    sql = sql_with_cuts(streams.CLOSED_ARRIVAL_WINDOWS_TEMPLATE, CUTS)
    assert_same_rows(streams.congestion_windows_by_arrival(spark, small_dir, CUTS), duck(small_dir), sql)
    sql = sql_with_cuts(streams.ARRIVAL_WINDOWS_TEMPLATE, CUTS)
    assert_same_rows(streams.upsert_congestion_windows(spark, small_dir, CUTS), duck(small_dir), sql)


def test_default_trigger_stream_matches_its_slices(spark, small_dir):
    landed = read_landed(spark, small_dir, READINGS)
    span = landed.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    step = (span[1] - span[0]) // 3 + 1
    epoch = datetime.datetime(1970, 1, 1, tzinfo=UTC)
    cuts = [epoch + datetime.timedelta(microseconds=span[0] + step * i) for i in (1, 2)]
    got = streams.congestion_windows_default_trigger(spark, small_dir, slices=3)
    assert_same_rows(got, duck(small_dir), sql_with_cuts(streams.CLOSED_ARRIVAL_WINDOWS_TEMPLATE, cuts))


def reading(offset, published, event_time, value=50.0):
    """A made-up clean reading of station 7; times are minutes past midnight."""
    at = lambda minute: datetime.datetime(2024, 1, 1, minute // 60, minute % 60, tzinfo=UTC)
    payload = {"event_time": at(event_time).isoformat(), "station_id": 7, "entry_id": 1, "station_id_sensor_value": 7,
               "sensor_name": "SPEED", "sensor_short_name": "v", "unit": "km/h", "value": value}
    return b"7", json.dumps(payload).encode(), "readings", 0, offset, at(published), 0


def test_late_readings_are_found_and_repaired(spark, scratch):
    # the third comes when windows up to 00:19 are finished, the fourth a little late only
    rows = [reading(0, 1, 10, 40.0), reading(1, 2, 20), reading(2, 3, 10, 60.0), reading(3, 4, 18), reading(4, 5, 40)]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{scratch}/tms_readings.parquet")
    late = streams.late_window_contributions(spark, scratch).collect()
    minute = lambda t: t.hour * 60 + t.minute
    assert sorted((r.offset, minute(r.window_start), minute(r.watermark)) for r in late) == (
        [(2, m, 19) for m in range(6, 11)] + [(3, 14, 19)]
    )
    repaired = {minute(r.window_start): r for r in streams.repair_stored_windows(spark, scratch).collect()}
    assert sorted(repaired) == [6, 7, 8, 9, 10, 14]
    assert (repaired[6].old_vehicle_count, repaired[6].old_avg_speed) == (1, 40.0)
    assert (repaired[6].vehicle_count, repaired[6].avg_speed) == (2, 50.0)
    assert (repaired[14].old_vehicle_count, repaired[14].vehicle_count) == (None, 1)


def test_a_replay_keeps_its_state_in_few_partitions(spark, small_dir, monkeypatch):
    monkeypatch.setattr(replays, "tasks_per_part", lambda *_: 8)
    table, parts = streams._replayed(spark, small_dir, CUTS)
    out = os.path.dirname(table)
    assert len(glob.glob(f"{out}/checkpoint/state/0/[0-9]*")) == 2
    assert all(2 < len(glob.glob(f"{out}/done/_part={p.part}/*.parquet")) <= 8 for p in parts)


def test_each_part_of_a_replay_is_stored_in_all_its_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(replays, "tasks_per_part", lambda *_: 8)
    cuts = [datetime.datetime(2025, 3, 4, 5, minute, tzinfo=UTC) for minute in (20, 25, 30, 35)]
    table, parts = streams._replayed(spark, small_dir, cuts)
    out = os.path.dirname(table)
    assert [len(glob.glob(f"{out}/done/_part={p.part}/*.parquet")) for p in parts] == [8] * len(parts)


def test_only_readings_behind_the_watermark_are_expanded_to_windows(spark):
    clean = spark.range(3).selectExpr("id AS part", "timestamp_seconds(id * 600) AS ts")
    marks = spark.range(3).selectExpr("id AS part", "timestamp_seconds(900) AS watermark")
    late = replays.late_contributions(clean, marks)
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join")  # the join comes first, below
    assert sorted(r.part for r in late.collect()) == [0] * 5 + [1] * 5


def test_retried_batches_replace_themselves_and_latest_rows_count(spark, scratch):
    table = StoredTable(f"{scratch}/t", "orc")
    schema = "k int, v string, at int, batch string"
    table.create(spark, schema)
    assert table.read(spark, schema).count() == 0
    rows = lambda *r: spark.createDataFrame(r, "k int, v string, at int")
    table.write_batch(rows((1, "a", 0), (2, "b", 0)), "q-0")
    for _ in range(2):
        table.write_batch(rows((2, "c", 1)), "q-1")
    assert table.read(spark, schema).count() == 3
    latest = latest_rows(table.read(spark, schema), ["k"], ["at"])
    assert sorted(map(tuple, latest.collect())) == [(1, "a", 0), (2, "c", 1)]


def test_latest_offsets_skip_existing_records(spark, small_dir):
    latest = streams.read_reading_stream(spark, small_dir, starting_offsets="latest")
    assert latest.count() == 0
    assert os.path.isdir(small_dir)


def test_current_locations_stream_matches_batch(spark, small_dir):
    from roadflow.plans.stations import current_station_locations

    merged = streams.current_station_locations_stream(spark, small_dir)
    assert spark_rows(merged) == spark_rows(current_station_locations(spark, small_dir))


def test_record_stream_restart_continues_after_committed_offsets(spark, small_dir, scratch):
    from roadflow.streaming.records import start_record_stream

    landed = read_landed(spark, small_dir, READINGS)
    cut = F.lit(datetime.datetime(2025, 3, 4, 5, 30, tzinfo=UTC))
    topic = f"{scratch}/topic"
    landed.where(F.col("timestamp") < cut).write.mode("append").parquet(topic)
    start_record_stream(spark, Topic(topic), f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    first = spark.read.parquet(f"{scratch}/table").count()
    landed.where(F.col("timestamp") >= cut).write.mode("append").parquet(topic)
    start_record_stream(spark, Topic(topic), f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    stored = spark.read.parquet(f"{scratch}/table")
    assert 0 < first < stored.count() == landed.count()
    assert stored.select("partition", "offset").distinct().count() == landed.count()


def test_latest_start_survives_a_restart(spark, scratch):
    from roadflow.streaming.records import start_record_stream

    message = lambda text: spark.createDataFrame([("k", text)], "key string, value string")
    topic = Topic(f"{scratch}/topic")
    run = lambda: start_record_stream(spark, topic, f"{scratch}/table", f"{scratch}/ck", "latest").awaitTermination()
    write_messages(message("before"), topic)
    run()
    write_messages(message("while stopped"), topic)
    run()
    write_messages(message("later"), topic)
    run()
    values = [bytes(r.value).decode() for r in spark.read.parquet(f"{scratch}/table").collect()]
    assert sorted(values) == ["later", "while stopped"]


def test_a_repeated_ingest_batch_replaces_itself(spark, scratch):
    message = spark.createDataFrame([("k", "v")], "key string, value string")
    topic = Topic(f"{scratch}/topic")
    for batch in ("q-0", "q-1", "q-1"):
        write_messages(message, topic, batch)
    assert read_topic(spark, topic).count() == 2


def utc_dt(*args):
    return datetime.datetime(*args, tzinfo=UTC)


def test_latest_on_a_file_topic_keeps_records_published_after_the_start(spark, small_dir, scratch):
    from roadflow.streaming.records import start_record_stream

    start = datetime.datetime(2025, 3, 4, 6, 0, tzinfo=UTC)
    start_record_stream(
        spark, streams.readings_topic(small_dir), f"{scratch}/table", f"{scratch}/ck",
        starting_offsets="latest", latest_after=start,
    ).awaitTermination()
    landed = read_landed(spark, small_dir, READINGS)
    stored = spark.read.parquet(f"{scratch}/table")
    assert stored.count() == landed.where(F.col("timestamp") > F.lit(start)).count() > 0


def test_live_map_shows_only_what_was_known(spark, small_dir, scratch):
    """Messages published at or after a refresh never change its markers."""
    at = datetime.datetime(2025, 3, 4, 5, 30, tzinfo=UTC)
    for table in (READINGS, "station_messages"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.where(F.col("timestamp") <= F.lit(at)).write.parquet(f"{scratch}/{table}.parquet")
    # made up: one reading at the refresh itself, so that the shorter topic reaches it
    late = spark.read.parquet(f"{small_dir}/{READINGS}.parquet").limit(1).withColumn("timestamp", F.lit(at))
    late.withColumn("offset", F.lit(-1).cast("long")).write.mode("append").parquet(f"{scratch}/{READINGS}.parquet")
    until = lambda d: spark_rows(streams.live_map_refresh(spark, d).where(F.col("refresh_at") <= F.lit(at)))
    shown = until(small_dir)
    assert shown and shown == until(scratch)


