"""Streaming queries: the congestion and station streams run over the landed topics, at once
or replayed in arrival order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import analytics as an
from roadflow.operators import snapshot as snap
from roadflow.operators.sizing import broadcast_if_small
from roadflow.operators.readings import clean_readings, decode_reading_messages
from roadflow.plans.readings import CLEAN_READINGS_ALL_SQL, DECODED_READINGS_SQL, clean
from roadflow.plans.stations import CURRENT_STATION_LOCATIONS_SQL, STATION_ROWS_SQL, current_locations, decoded_stations
from roadflow.plans.windows import CONGESTION_WINDOWS_BATCH_SQL, WINDOW_CONTRIBUTIONS_SQL
from roadflow.schemas import CONGESTION_COLUMNS, CONGESTION_TABLE
from roadflow.session import reliable_checkpoint, run_dir
from roadflow.sources.landed import READINGS, STATION_MESSAGES, read_landed, table_path
from roadflow.sources.topics import Topic
from roadflow.streaming import congestion as cs
from roadflow.streaming import stations as ss
from roadflow.streaming.repair import recompute_windows, repair_window_table
from roadflow.streaming.replay import Part, arrival_part, late_contributions, part_table, replay, watermarks_at
from roadflow.streaming.upsert import read_upserted_windows, start_upsert_stream

UTC = datetime.timezone.utc
DEFAULT_RESTART_AT = datetime.datetime(2025, 3, 4, 5, 30, tzinfo=UTC)


# The landed readings topic is one large file: spread each micro-batch over the cores.
SPREAD = {"spread_partitions": True}


def readings_topic(data_dir: str) -> Topic:
    """The landed readings topic of a data folder."""
    return Topic(table_path(data_dir, READINGS))


def stations_topic(data_dir: str) -> Topic:
    """The landed station topic of a data folder."""
    return Topic(table_path(data_dir, STATION_MESSAGES))


# --- real streams over the landed topics -------------------------------------


def congestion_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the congestion stream over the readings topic until drained and
    return the finished windows it appended."""
    out = run_dir(spark, "congestion_stream")
    cs.run_congestion_stream(spark, readings_topic(data_dir), f"{out}/table", f"{out}/checkpoint", **SPREAD)
    return cs.read_congestion_table(spark, f"{out}/table").select(*CONGESTION_COLUMNS)


def congestion_windows_default_trigger(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The congestion stream as deployed: Spark's default trigger (a new
    micro-batch whenever the previous one ends) while messages keep arriving.

    The topic is a folder that grows in ``slices`` parts by publish time, each
    moved there while the query runs; the query is stopped once it has caught up
    with the last part.  Windows finish as the watermark passes
    them, and contributions arriving after their window finished are dropped.
    """
    out = run_dir(spark, "congestion_stream_default")
    landed = read_landed(spark, data_dir, READINGS)
    us = F.unix_micros("timestamp")
    first, last = landed.agg(F.min(us), F.max(us)).first()
    step = ((last or 0) - (first or 0)) // slices + 1
    start = lambda topic: cs.start_congestion_stream(spark, topic, f"{out}/table", f"{out}/checkpoint", trigger=None)
    replay(landed, F.floor((us - F.lit(first or 0)) / step), out, start)
    return cs.read_congestion_table(spark, f"{out}/table").select(*CONGESTION_COLUMNS)


def read_reading_stream(spark: SparkSession, data_dir: str, starting_offsets: str = "earliest") -> DataFrame:
    """Pass every record of the readings topic through a checkpointed stream
    into a table, once each."""
    from roadflow.streaming.records import start_record_stream

    out = run_dir(spark, "reading_stream")
    start_record_stream(spark, readings_topic(data_dir), f"{out}/table", f"{out}/checkpoint", starting_offsets).awaitTermination()
    schema = "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    return spark.read.schema(schema).parquet(f"{out}/table")


def load_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every station message to the stored station table (stream)."""
    out = run_dir(spark, "station_table")
    ss.start_station_table_stream(spark, stations_topic(data_dir), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return ss.read_station_table(spark, f"{out}/table")


def resume_after_restart(spark: SparkSession, data_dir: str, restart_at=DEFAULT_RESTART_AT) -> DataFrame:
    """Consume the records published before ``restart_at``, stop, then restart
    from the same checkpoint and consume the rest; returns the stored windows.

    The topic is staged as a folder that grows: the second part arrives only
    after the first run has committed, as it would on a live topic.
    """
    out = run_dir(spark, "congestion_restart")
    topic_dir, table, checkpoint = f"{out}/topic", f"{out}/table", f"{out}/checkpoint"
    landed = read_landed(spark, data_dir, READINGS)
    cut = F.lit(restart_at).cast("timestamp")
    landed.where(F.col("timestamp") < cut).write.mode("append").parquet(topic_dir)
    cs.run_congestion_stream(spark, Topic(topic_dir), table, checkpoint, **SPREAD)
    landed.where(F.col("timestamp") >= cut).write.mode("append").parquet(topic_dir)
    cs.run_congestion_stream(spark, Topic(topic_dir), table, checkpoint, **SPREAD)
    return cs.read_congestion_table(spark, table).select(*CONGESTION_COLUMNS)


def congestion_state_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per (window, label), maintained by a second stream that reads
    the finished windows the congestion stream appends."""
    out = run_dir(spark, "state_counts")
    cs.run_congestion_stream(spark, readings_topic(data_dir), f"{out}/windows", f"{out}/windows_checkpoint", **SPREAD)
    finished = spark.readStream.schema(CONGESTION_TABLE).parquet(f"{out}/windows")
    counts = an.state_counts(finished)

    done: list[int] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        # each batch holds all counts; the last complete one stays readable if the next fails
        batch.write.mode("overwrite").parquet(f"{out}/counts/{batch_id}")
        done.append(batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{out}/counts_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/counts/{done[-1]}").select("window_start", "congestion_state", "stations")


def latest_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live board: each station's newest finished window with its location."""
    finished = congestion_windows_stream(spark, data_dir)
    return an.latest_window_per_station(finished, current_locations(spark, data_dir))


def current_station_locations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station locations maintained by merging station messages."""
    out = run_dir(spark, "current_locations")
    ss.start_current_location_stream(spark, stations_topic(data_dir), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return ss.read_current_locations(spark, f"{out}/table")


# --- the topic replayed in arrival order ------------------------------------------


def _replayed(spark: SparkSession, data_dir: str, cuts=None, start=cs.start_congestion_stream) -> tuple[str, list[Part]]:
    """Run a stream over the readings topic in arrival order, one micro-batch for each
    interval between ``cuts`` (default: each publish minute); its table and its reports."""
    out = run_dir(spark, "replay")
    run = lambda topic: start(spark, topic, f"{out}/table", f"{out}/checkpoint", trigger=None)
    parts = replay(read_landed(spark, data_dir, READINGS), arrival_part(F.col("timestamp"), cuts), out, run)
    return f"{out}/table", parts


def _late(spark: SparkSession, data_dir: str, parts: list[Part], cuts=None) -> DataFrame:
    """The (reading, window) contributions that the replayed stream dropped."""
    records = read_landed(spark, data_dir, READINGS)
    readings = clean_readings(decode_reading_messages(records, keep=("partition", "offset", "timestamp")))
    placed = readings.select("partition", "offset", "station_id", "ts", arrival_part(F.col("timestamp"), cuts).alias("part"))
    return late_contributions(placed, part_table(spark, parts))


def congestion_windows_by_arrival(spark: SparkSession, data_dir: str, cuts=None) -> DataFrame:
    """Windows the stream appends when it consumes the topic in arrival order."""
    table, _ = _replayed(spark, data_dir, cuts)
    return cs.read_congestion_table(spark, table).select(*CONGESTION_COLUMNS)


def upsert_congestion_windows(spark: SparkSession, data_dir: str, cuts=None) -> DataFrame:
    """The window table that the upserting stream keeps current in arrival order: every window
    with a contribution that was not late, open windows included."""
    table, _ = _replayed(spark, data_dir, cuts, start_upsert_stream)
    return read_upserted_windows(spark, table)


def late_window_contributions(spark: SparkSession, data_dir: str, cuts=None) -> DataFrame:
    """Every (reading, window) contribution the stream drops as late, with the watermark in force."""
    _, parts = _replayed(spark, data_dir, cuts)
    return _late(spark, data_dir, parts, cuts).select("partition", "offset", "window_start", "watermark")


def watermark_progress(spark: SparkSession, data_dir: str, cuts=None) -> DataFrame:
    """Per arrival-ordered micro-batch: records, watermark after it and contributions dropped in it."""
    _, parts = _replayed(spark, data_dir, cuts)
    dropped = _late(spark, data_dir, parts, cuts).groupBy("part").agg(F.count(F.lit(1)).alias("dropped"))
    return part_table(spark, parts).join(dropped, "part", "left").select(
        F.timestamp_micros("part").alias("batch_start"),
        "records",
        F.col("watermark_after").alias("watermark"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
    )


def repair_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window for which the stream dropped late readings, recomputed from the whole topic
    and merged into the stream's table, with its values before and after."""
    table, parts = _replayed(spark, data_dir)
    lost = reliable_checkpoint(_late(spark, data_dir, parts).select("window_start", "station_id").distinct())
    return repair_window_table(spark, table, recompute_windows(clean(spark, data_dir), lost))


# --- live map -------------------------------------------------------------------


def live_map_refresh(spark: SparkSession, data_dir: str, every_seconds: int = snap.RANGE_SECONDS) -> DataFrame:
    """The live map replayed over the landed topics: markers at each refresh.

    A refresh (``refresh_at``) shows the range that ends there, from what was known by
    then: windows that the congestion stream had finished, and stations published before.
    A finished window never changes, so one pass over the history serves all refreshes.
    The live job does the same for the current time (see ``roadflow.plans.jobs``)."""
    table, parts = _replayed(spark, data_dir)
    refreshes = spark.createDataFrame(list(watermarks_at(parts, every_seconds)), "refresh_at timestamp, watermark timestamp")
    refreshes = refreshes.select(
        "refresh_at",
        "watermark",
        (F.col("refresh_at") - F.expr(f"INTERVAL {every_seconds} SECONDS")).alias("range_start"),
        F.col("refresh_at").alias("range_end"),
    )
    windows = cs.read_congestion_table(spark, table)
    shown = snap.select_windows_for_ranges(refreshes, windows, keep=("refresh_at", "watermark")).where("window_end <= watermark")
    stations = decoded_stations(spark, data_dir).select(F.col("station_id").alias("id"), "timestamp", "longitude", "latitude")
    known = (F.col("station_id") == F.col("id")) & (F.col("timestamp") < F.col("refresh_at"))
    located = snap.station_text_key(shown).join(broadcast_if_small(stations), known, "left")
    return snap.map_markers(located, keep=("refresh_at",))


# Reference SQL (DuckDB).  The stream's output is the batch windows cut at the
# final watermark; the arrival-order queries follow the per-minute batches.

CONGESTION_WINDOWS_STREAM_SQL = f"""
SELECT * FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w
WHERE window_end <= (SELECT max(ts) FROM ({CLEAN_READINGS_ALL_SQL}) c) - INTERVAL 1 MINUTE
"""

CONGESTION_STATE_COUNTS_STREAM_SQL = f"""
SELECT window_start, congestion_state, count(*) AS stations FROM ({CONGESTION_WINDOWS_STREAM_SQL}) w GROUP BY 1, 2
"""

LATEST_STATION_STATE_SQL = f"""
SELECT w.station_id, w.window_start, w.window_end, w.vehicle_count, w.avg_speed, w.congestion_state,
       l.longitude, l.latitude
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY window_start DESC) AS rn
      FROM ({CONGESTION_WINDOWS_STREAM_SQL}) s) w
LEFT JOIN ({CURRENT_STATION_LOCATIONS_SQL}) l ON CAST(w.station_id AS VARCHAR) = l.station_id
WHERE rn = 1
"""

READ_READING_STREAM_SQL = """
SELECT key, value, "partition", "offset", "timestamp" FROM tms_readings
"""

LOAD_STATION_TABLE_SQL = f"""
SELECT station_id, longitude, latitude, altitude FROM ({STATION_ROWS_SQL}) s
"""

# Batch of a record published at "timestamp": its UTC minute, or for the restart
# query the side of the restart instant it falls on.
MINUTE_BATCH_SQL = """date_trunc('minute', {t})"""
RESTART_BATCH_SQL = """CASE WHEN {t} < TIMESTAMPTZ '2025-03-04 05:30:00+00' THEN TIMESTAMPTZ '0001-01-01 00:00:00+00'
     ELSE TIMESTAMPTZ '2025-03-04 05:30:00+00' END"""

ARRIVAL_BATCHES_TEMPLATE = f"""
SELECT batch_start, records,
  max(cand) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before,
  max(cand) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_after
FROM (SELECT @BATCH_D@ AS batch_start, count(*) AS records,
             max(c.ts) - INTERVAL 1 MINUTE AS cand
      FROM ({DECODED_READINGS_SQL}) d
      LEFT JOIN ({CLEAN_READINGS_ALL_SQL}) c USING ("partition", "offset")
      GROUP BY 1) b
"""

ARRIVAL_CONTRIBUTIONS_TEMPLATE = f"""
SELECT w.*, b.wm_before, coalesce(w.window_end <= b.wm_before, false) AS late
FROM ({WINDOW_CONTRIBUTIONS_SQL}) w JOIN ({ARRIVAL_BATCHES_TEMPLATE}) b
  ON b.batch_start = @BATCH_W@
"""

ARRIVAL_WINDOWS_TEMPLATE = f"""
SELECT window_start, window_end, station_id, vehicle_count, avg_speed,
  CASE WHEN avg_speed <= 5 AND vehicle_count > 100 THEN 'Full stop'
       WHEN (avg_speed > 5 AND avg_speed <= 15) OR (vehicle_count > 50 AND vehicle_count <= 100) THEN 'Heavy traffic'
       WHEN (avg_speed > 15 AND avg_speed <= 35) OR (vehicle_count > 20 AND vehicle_count <= 50) THEN 'Slightly congested'
       ELSE 'Not congested' END AS congestion_state
FROM (SELECT window_start, window_end, station_id, count(entry_id) AS vehicle_count, avg(value) AS avg_speed
      FROM ({ARRIVAL_CONTRIBUTIONS_TEMPLATE}) c WHERE NOT late GROUP BY 1, 2, 3) a
"""

CLOSED_ARRIVAL_WINDOWS_TEMPLATE = f"""
SELECT * FROM ({ARRIVAL_WINDOWS_TEMPLATE}) w
WHERE window_end <= (SELECT max(wm_after) FROM ({ARRIVAL_BATCHES_TEMPLATE}) b)
"""

def _batched(template: str, batch: str) -> str:
    return template.replace("@BATCH_D@", batch.format(t='d."timestamp"')).replace(
        "@BATCH_W@", batch.format(t='w."timestamp"')
    )


ARRIVAL_BATCHES_SQL = _batched(ARRIVAL_BATCHES_TEMPLATE, MINUTE_BATCH_SQL)
ARRIVAL_CONTRIBUTIONS_SQL = _batched(ARRIVAL_CONTRIBUTIONS_TEMPLATE, MINUTE_BATCH_SQL)
UPSERT_CONGESTION_WINDOWS_SQL = _batched(ARRIVAL_WINDOWS_TEMPLATE, MINUTE_BATCH_SQL)
CONGESTION_WINDOWS_BY_ARRIVAL_SQL = _batched(CLOSED_ARRIVAL_WINDOWS_TEMPLATE, MINUTE_BATCH_SQL)
RESUME_AFTER_RESTART_SQL = _batched(CLOSED_ARRIVAL_WINDOWS_TEMPLATE, RESTART_BATCH_SQL)

LATE_WINDOW_CONTRIBUTIONS_SQL = f"""
SELECT "partition", "offset", window_start, wm_before AS watermark FROM ({ARRIVAL_CONTRIBUTIONS_SQL}) c WHERE late
"""

WATERMARK_PROGRESS_SQL = f"""
SELECT b.batch_start, b.records, b.wm_after AS watermark, coalesce(l.dropped, 0) AS dropped
FROM ({ARRIVAL_BATCHES_SQL}) b
LEFT JOIN (SELECT date_trunc('minute', "timestamp") AS batch_start, count(*) AS dropped
           FROM ({ARRIVAL_CONTRIBUTIONS_SQL}) c WHERE late GROUP BY 1) l USING (batch_start)
"""

# The live map replayed: refreshes every five minutes of the publish span, each drawing the
# windows finished by then that overlap or touch the range ending there.
LIVE_MAP_REFRESH_SQL = f"""
WITH w AS ({UPSERT_CONGESTION_WINDOWS_SQL}),
s AS ({STATION_ROWS_SQL}),
m AS ({ARRIVAL_BATCHES_SQL}),
r AS (
  SELECT unnest(generate_series(
           to_timestamp((epoch_us(min("timestamp")) // 300000000) * 300 + 300),
           to_timestamp((epoch_us(max("timestamp")) // 300000000) * 300),
           INTERVAL 5 MINUTE)) AS refresh_at
  FROM tms_readings),
b AS (SELECT refresh_at, max(wm_after) AS watermark FROM r JOIN m ON batch_start < refresh_at GROUP BY 1)
SELECT b.refresh_at, s.latitude, s.longitude,
  CASE w.congestion_state WHEN 'Full stop' THEN 'black' WHEN 'Heavy traffic' THEN 'red'
       WHEN 'Slightly congested' THEN 'yellow' WHEN 'Not congested' THEN 'green' ELSE 'gray' END AS color,
  'Station ID: ' || w.station_id || '<br>Vehicle Count: ' || w.vehicle_count || '<br>Avg Speed: '
  || printf('%.2f', floor(w.avg_speed * 100 + 0.5) / 100) || '<br>Congestion: ' || w.congestion_state AS popup
FROM b JOIN w ON w.window_start <= b.refresh_at AND w.window_end >= b.refresh_at - INTERVAL 5 MINUTE
            AND w.window_end <= b.watermark
LEFT JOIN s ON CAST(w.station_id AS VARCHAR) = s.station_id AND s."timestamp" < b.refresh_at
"""

# Windows with late contributions: as the stream stored them, and over all readings.
REPAIR_STORED_WINDOWS_SQL = f"""
SELECT b.window_start, b.window_end, b.station_id, s.vehicle_count AS old_vehicle_count, s.avg_speed AS old_avg_speed,
       s.congestion_state AS old_congestion_state, b.vehicle_count, b.avg_speed, b.congestion_state
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b
LEFT JOIN ({CONGESTION_WINDOWS_BY_ARRIVAL_SQL}) s USING (window_start, station_id)
WHERE (b.window_start, b.station_id) IN (SELECT (window_start, station_id) FROM ({ARRIVAL_CONTRIBUTIONS_SQL}) c WHERE late)
"""
