"""Queries over sliding congestion windows computed in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import windows as win
from roadflow.plans.readings import CLEAN_READINGS_ALL_SQL, clean
from roadflow.schemas import CONGESTION_COLUMNS
from roadflow.session import run_dir


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled windows over the whole history (lazy, not stored)."""
    return win.congestion_windows(clean(spark, data_dir))


def stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled windows, store them, and read the stored table."""
    path = run_dir(spark, "congestion_windows")
    win.write_window_table(windows(spark, data_dir), path)
    return win.read_window_table(spark, path)


def congestion_windows_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every labelled window, open ones included, into a stored table."""
    return stored_windows(spark, data_dir).select(*CONGESTION_COLUMNS)


def sliding_window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading with a time, once per window containing it."""
    return win.assign_windows(clean(spark, data_dir).select("partition", "offset", "ts")).select(
        "partition", "offset", "window_start", "window_end"
    )


def window_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (window, station): clean readings with a sensor id."""
    return win.window_stats(clean(spark, data_dir)).select("window_start", "station_id", "vehicle_count")


def window_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (window, station): mean value of the clean readings."""
    return win.window_stats(clean(spark, data_dir)).select("window_start", "station_id", "avg_speed")


def classify_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's label from its unrounded mean speed and reading count."""
    return windows(spark, data_dir).select(
        "window_start", "station_id", "avg_speed", "vehicle_count", "congestion_state"
    )


def congestion_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's marker colour by its label."""
    from roadflow.functions.congestion import congestion_color as color

    return windows(spark, data_dir).select(
        "window_start", "station_id", color(F.col("congestion_state")).alias("color")
    )


def marker_popup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's map popup text."""
    from roadflow.functions.congestion import marker_popup as popup

    return windows(spark, data_dir).select(
        "window_start",
        "station_id",
        popup(F.col("station_id"), F.col("vehicle_count"), F.col("avg_speed"), F.col("congestion_state")).alias(
            "popup"
        ),
    )


# Reference SQL (DuckDB) for the window queries.  The five windows of a reading
# start at its minute and the four minutes before it.
WINDOW_CONTRIBUTIONS_SQL = f"""
SELECT c.*, date_trunc('minute', ts) - to_minutes(k) AS window_start,
       date_trunc('minute', ts) - to_minutes(k) + INTERVAL 5 MINUTE AS window_end
FROM ({CLEAN_READINGS_ALL_SQL}) c, range(5) o(k)
WHERE ts IS NOT NULL
"""

CONGESTION_WINDOWS_BATCH_SQL = f"""
SELECT window_start, window_end, station_id, vehicle_count, avg_speed,
  CASE WHEN avg_speed <= 5 AND vehicle_count > 100 THEN 'Full stop'
       WHEN (avg_speed > 5 AND avg_speed <= 15) OR (vehicle_count > 50 AND vehicle_count <= 100) THEN 'Heavy traffic'
       WHEN (avg_speed > 15 AND avg_speed <= 35) OR (vehicle_count > 20 AND vehicle_count <= 50) THEN 'Slightly congested'
       ELSE 'Not congested' END AS congestion_state
FROM (SELECT window_start, window_end, station_id, count(entry_id) AS vehicle_count, avg(value) AS avg_speed
      FROM ({WINDOW_CONTRIBUTIONS_SQL}) w GROUP BY window_start, window_end, station_id) a
"""

SLIDING_WINDOW_ASSIGNMENT_SQL = f"""
SELECT "partition", "offset", window_start, window_end FROM ({WINDOW_CONTRIBUTIONS_SQL}) w
"""

WINDOW_VEHICLE_COUNT_SQL = f"""
SELECT window_start, station_id, vehicle_count FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b
"""

WINDOW_AVG_SPEED_SQL = f"""
SELECT window_start, station_id, avg_speed FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b
"""

CLASSIFY_CONGESTION_SQL = f"""
SELECT window_start, station_id, avg_speed, vehicle_count, congestion_state
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b
"""

CONGESTION_COLOR_SQL = f"""
SELECT window_start, station_id,
  CASE congestion_state WHEN 'Full stop' THEN 'black' WHEN 'Heavy traffic' THEN 'red'
       WHEN 'Slightly congested' THEN 'yellow' WHEN 'Not congested' THEN 'green' ELSE 'gray' END AS color
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b
"""

MARKER_POPUP_SQL = f"""
SELECT window_start, station_id,
  'Station ID: ' || station_id || '<br>Vehicle Count: ' || vehicle_count || '<br>Avg Speed: '
  || printf('%.2f', floor(avg_speed * 100 + 0.5) / 100) || '<br>Congestion: ' || congestion_state AS popup
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b
"""
