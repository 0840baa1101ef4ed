"""Data-quality reports over the readings topic and the station feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import seconds_between
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def repeated_messages(records: DataFrame) -> DataFrame:
    """Messages published more than once with byte-identical key and value.

    Grouping is on the raw bytes, so payloads that differ only in spacing,
    case or number format stay apart.  Only messages whose hash occurs again
    are shuffled with their payload; most occur once.
    """
    hashed = records.select("key", "value", "timestamp", F.xxhash64("key", "value").alias("hash"))
    again = reliable_checkpoint(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    return (
        hashed.join(broadcast_if_small(again), "hash", "left_semi")
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_published"),
            F.max("timestamp").alias("last_published"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "copies",
            "first_published",
            "last_published",
        )
    )


def publish_lag_report(clean: DataFrame) -> DataFrame:
    """Per station, how far behind their measurement time clean readings were
    published (``timestamp - ts`` in whole seconds, truncated toward zero)."""
    lagged = clean.where(F.col("ts").isNotNull()).select(
        "station_id", seconds_between(F.col("timestamp"), F.col("ts")).alias("lag")
    )
    return lagged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(F.col("lag") > 60).alias("late_1min"),
        _count_if(F.col("lag") > 300).alias("late_5min"),
        _count_if(F.col("lag") < 0).alias("future"),
        F.max("lag").alias("max_lag_seconds"),
        F.min("lag").alias("min_lag_seconds"),
    )


def stale_sensors(clean: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    """Per station sensor: newest measurement and newest publish time, and
    whether the measurement lags the publishing by more than the threshold."""
    latest = (
        clean.where(F.col("ts").isNotNull() & F.col("entry_id").isNotNull())
        .groupBy("station_id", "entry_id")
        .agg(F.max("ts").alias("last_measured"), F.max("timestamp").alias("last_published"))
    )
    gap = F.unix_micros(F.col("last_published")) - F.unix_micros(F.col("last_measured"))
    return latest.withColumn("stale", gap > F.lit(threshold_minutes * 60 * 1000 * 1000))
