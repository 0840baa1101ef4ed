"""Stored hourly summaries of station speeds, and answers for longer periods from them.

A summary holds the count, the sum and a quantile sketch (KLL) of a station's clean speed
readings in one UTC hour.  All three can be merged, so that a period of any number of hours
is answered without reading the readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.times import floor_time, utc_date

# Rank error of about 0.3 % of a period's readings.
SKETCH_SIZE = 1000
PERIOD_HOURS = (1, 6, 24)
SUMMARY_TABLE = "station_id INT, hour TIMESTAMP, readings BIGINT, speeds DOUBLE, sketch BINARY, hour_date DATE"


def hourly_summaries(clean: DataFrame) -> DataFrame:
    """One summary per station and UTC hour with readings; partial sketches are merged, so a
    busy station's hour is never gathered."""
    timed = clean.where("ts is not null").withColumn("hour", floor_time(F.col("ts"), 3600))
    return timed.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("value").alias("speeds"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries by UTC date; summarising a date again replaces only that date."""
    dated = summaries.withColumn("hour_date", utc_date(F.col("hour")))
    writer = dated.repartition("hour_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("hour_date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_TABLE).parquet(path)


def speed_by_period(summaries: DataFrame, period_hours=PERIOD_HOURS) -> DataFrame:
    """Speed statistics of every period that ends at a whole hour and holds readings: exact
    count and mean, median and 85th percentile as values that occur in the period."""
    periods = [(hours, i) for hours in period_hours for i in range(1, hours + 1)]
    end = lambda i: F.timestamp_seconds(F.unix_seconds("hour") + i * 3600)
    ends = F.array(*[F.struct(F.lit(hours).alias("period_hours"), end(i).alias("period_end")) for hours, i in periods])
    each = summaries.select("station_id", "readings", "speeds", "sketch", F.inline(ends))
    merged = each.groupBy("station_id", "period_hours", "period_end").agg(
        F.sum("readings").alias("readings"), F.sum("speeds").alias("speeds"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    at = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return merged.select(
        "station_id", "period_hours", "period_end", "readings", (F.col("speeds") / F.col("readings")).alias("mean_speed"),
        at(0.5).alias("p50"), at(0.85).alias("p85"),
    )
