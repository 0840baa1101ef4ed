"""Per-station time series of clean readings: minutely series, percentiles,
distinct counts, coverage gaps and forward filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import minutes, floor_minute, floor_time



def station_speed_minutely(clean: DataFrame) -> DataFrame:
    """Per station and UTC minute with readings: count, count with a sensor id,
    and mean speed."""
    timed = clean.where(F.col("ts").isNotNull()).withColumn("minute", floor_minute(F.col("ts")))
    return timed.groupBy("station_id", "minute").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("entry_id").alias("readings_with_sensor"),
        F.avg("value").alias("mean_speed"),
    )


def speed_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 85th percentile speed per station and UTC hour.

    ``percentile_approx`` returns values of the group, within ``1/accuracy`` of
    the exact rank, and merges partial sketches, so a busy station's hour is
    summarised on every partition before the shuffle.
    """
    timed = clean.where(F.col("ts").isNotNull()).withColumn("hour", floor_time(F.col("ts"), 3600))
    return (
        timed.groupBy("station_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("value", [0.5, 0.85], accuracy).alias("p"),
        )
        .select("station_id", "hour", "readings", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p85"))
    )


def active_stations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations with readings per UTC minute (HyperLogLog++)."""
    timed = clean.where(F.col("ts").isNotNull()).withColumn("minute", floor_minute(F.col("ts")))
    return timed.groupBy("minute").agg(F.approx_count_distinct("station_id", rsd).alias("stations"))


def coverage_gaps(minutely: DataFrame) -> DataFrame:
    """Runs of whole minutes without readings between a station's first and
    last reading minute: first missing minute, end (exclusive) and length.

    Ordering is per station over its distinct reading minutes, which a
    station has at most one of per minute of the history.
    """
    nxt = F.lead("minute").over(Window.partitionBy("station_id").orderBy("minute"))
    spans = minutely.select("station_id", "minute").withColumn("next_minute", nxt)
    missing = (F.unix_micros(F.col("next_minute")) - F.unix_micros(F.col("minute"))) / F.lit(60 * 1000 * 1000) - 1
    return spans.where(F.col("next_minute") > F.col("minute") + minutes(1)).select(
        "station_id",
        (F.col("minute") + minutes(1)).alias("gap_start"),
        F.col("next_minute").alias("gap_end"),
        missing.cast("long").alias("minutes"),
    )


def forward_filled_speed(minutely: DataFrame) -> DataFrame:
    """A regular per-minute series per station from its first to last minute;
    minutes without readings carry the last known minute's mean speed.

    Built from the gaps: each gap takes the value of the minute just before it
    (an equi-join), and its minutes are generated and unioned with the
    observed ones, so no per-station running scan is needed for the fill.
    """
    observed = minutely.select("station_id", "minute", "mean_speed", F.lit(False).alias("filled"))
    gaps = coverage_gaps(minutely)
    before = minutely.select(
        "station_id", (F.col("minute") + minutes(1)).alias("gap_start"), F.col("mean_speed").alias("carried")
    )
    filled = gaps.join(before, ["station_id", "gap_start"]).select(
        "station_id",
        F.explode(F.sequence(F.col("gap_start"), F.col("gap_end") - minutes(1), minutes(1))).alias("minute"),
        F.col("carried").alias("mean_speed"),
        F.lit(True).alias("filled"),
    )
    return observed.unionByName(filled)
