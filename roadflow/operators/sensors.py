"""Sensors that began to read too high or too low.

A sensor is compared with the others of its station, minute by minute, so slowdowns that all
of them see cancel out.  A lasting change shows as a step in the series of deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import floor_minute


def sensor_deviations(clean: DataFrame) -> DataFrame:
    """Per sensor and UTC minute, the mean of its values minus that of all others of its
    station; ``deviation`` is null in minutes without others."""
    minutely = (
        clean.where("ts is not null and entry_id is not null")
        .groupBy("station_id", "entry_id", floor_minute(F.col("ts")).alias("minute"))
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )
    station = Window.partitionBy("station_id", "minute")  # one row per sensor
    others = F.sum("n").over(station) - F.col("n")
    others_mean = F.try_divide(F.sum("total").over(station) - F.col("total"), others)
    return minutely.select("station_id", "entry_id", "minute", (F.col("total") / F.col("n") - others_mean).alias("deviation"))


def sensor_drift(
    deviations: DataFrame, least_side: int = 10, least_shift: float = 5.0, least_score: float = 6.0
) -> DataFrame:
    """The strongest step in each sensor's deviations, and whether it is a drift.

    Every split with ``least_side`` minutes on both sides is scored by the shift of the mean,
    weighted by the sizes of the sides; running sums score all splits of a sensor in one pass
    over its minutes.  ``drifted`` needs a shift of ``least_shift`` km/h that also stands out
    from the noise around both means.
    """
    sensor = ["station_id", "entry_id"]
    points = deviations.where("deviation is not null")
    before, after = Window.partitionBy(*sensor).orderBy("minute"), Window.partitionBy(*sensor)
    so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k, n = F.row_number().over(before), F.count(F.lit(1)).over(after)
    running = points.select(
        *sensor, "minute", "deviation", k.alias("k"), n.alias("n"),
        F.sum("deviation").over(so_far).alias("sum_before"), F.sum("deviation").over(after).alias("sum_all"),
        F.lead("minute").over(before).alias("next_minute"),
    )
    shift = (F.col("sum_all") - F.col("sum_before")) / (F.col("n") - F.col("k")) - F.col("sum_before") / F.col("k")
    inside = (F.col("k") >= least_side) & (F.col("n") - F.col("k") >= least_side)
    scored = running.withColumn("shift", F.when(inside, shift))
    scored = scored.withColumn("score", F.abs("shift") * F.sqrt(F.col("k") * (F.col("n") - F.col("k")) / F.col("n")))
    best = F.col("score") >= F.max("score").over(after) - 1e-9
    split = F.min(F.when(best, F.struct("k", "next_minute", "shift", "score"))).over(after)
    sides = scored.withColumn("split", split).groupBy(*sensor, (F.col("k") <= F.col("split.k")).alias("first_side")).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("deviation").alias("spread"), F.first("split").alias("split")
    )
    steps = sides.groupBy(*sensor).agg(
        F.sum("n").alias("points"), F.first("split").alias("split"), F.sqrt(F.sum(F.col("n") * F.col("spread")) / F.sum("n")).alias("noise")
    )
    found = (F.abs("split.shift") >= least_shift) & (F.col("split.score") >= least_score * F.col("noise"))
    every = deviations.select(*sensor).distinct()
    return every.join(steps, sensor, "left").select(
        *sensor,
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.col("split.next_minute").alias("changed_at"),
        F.col("split.shift").alias("shift"),
        F.coalesce(found, F.lit(False)).alias("drifted"),
    )
