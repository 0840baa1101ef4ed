"""Sliding event-time windows, per-station counts and mean speeds, labels.

Windows are half-open, ``size`` long and start at every multiple of ``slide``
since the epoch, so with the defaults (5 minutes sliding by 1 minute) each
reading falls in five windows.  Spark expands each reading into its windows
and aggregates them with a partial (map-side) and a final hash aggregate,
shuffling on (window, station): a busy station is spread over its windows
rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds, congestion_state
from roadflow.functions.times import utc_date

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
ALLOWED_LATENESS = "1 minute"


def assign_windows(
    readings: DataFrame, ts: str = "ts", size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Every reading with a time, once per window containing it, with
    ``window_start`` and ``window_end`` added.  Readings without a time give
    no rows."""
    with_window = readings.where(F.col(ts).isNotNull()).withColumn("window", F.window(ts, size, slide))
    cols = [c for c in readings.columns]
    return with_window.select(
        *cols, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def window_stats(
    readings: DataFrame, ts: str = "ts", size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Per (window, station): ``vehicle_count`` (readings with a sensor id;
    repeats count again) and ``avg_speed`` (mean value over all readings)."""
    grouped = readings.groupBy(F.window(ts, size, slide).alias("window"), F.col("station_id")).agg(
        F.count("entry_id").alias("vehicle_count"),
        F.avg("value").alias("avg_speed"),
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "station_id",
        "vehicle_count",
        "avg_speed",
    )


def classify_windows(windows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add ``congestion_state`` from the unrounded mean speed and the count."""
    return windows.withColumn(
        "congestion_state", congestion_state(F.col("avg_speed"), F.col("vehicle_count"), thresholds)
    )


def congestion_windows(
    clean: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Labelled windows over all clean readings, with no watermark cut."""
    return classify_windows(window_stats(clean, "ts", size, slide), thresholds)


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add ``window_date``, the UTC date of the window start (the partition key
    of the stored window table)."""
    return windows.withColumn("window_date", utc_date(F.col("window_start")))


def write_window_table(windows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store windows as Parquet, partitioned by the UTC date of their start, so
    time-range lookups read only the dates they need.  Rows are sorted by
    date and start within each task and an hour's windows meet in one task, so a date
    has at most 24 files and each file's row groups cover narrow time ranges that pushed-down filters
    on ``window_start`` can skip."""
    dated = with_window_date(windows).repartition("window_date", F.hour("window_start"))
    dated = dated.sortWithinPartitions("window_date", "window_start")
    dated.write.mode(mode).partitionBy("window_date").parquet(path)


def read_window_table(spark, path: str) -> DataFrame:
    """Read a stored window table (``window_date`` stays available for pruning)."""
    return spark.read.parquet(path)
