"""Warning before a jam: how likely traffic that still flows turns slow within half an hour.

The chance is read from what happened at other stations: among their free-flowing windows at
the same time of day, with a like speed and trend, the share that was followed by a slow one.
Each station's own history is subtracted from the counts, so a station is never predicted from
itself, and one pass of small aggregates serves all stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.times import minutes
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

SLOW_SPEED = 35.0
# Minutes ahead, both included.
AHEAD = (5, 30)
SPEED_EDGES = (42.0, 50.0, 60.0, 70.0, 80.0)
# From coarse to fine: what is alike in each level of the counts.
LEVELS = ((), ("quarter",), ("quarter", "speed"), ("quarter", "speed", "trend"))
# Weight of the coarser level's share, in windows.
PRIOR_WINDOWS = 30.0


def _band(x: Column, edges) -> Column:
    return sum((F.when(x > edge, 1).otherwise(0) for edge in edges), F.lit(0))


def onset_examples(windows: DataFrame) -> DataFrame:
    """Free-flowing windows whose station goes on reporting, whether a slow one follows
    (``jam_follows``) and what is known at their time: quarter of an hour, speed band, trend."""
    slow = F.coalesce(F.col("avg_speed") <= SLOW_SPEED, F.lit(False))
    first, last = AHEAD
    # each window tells the windows it follows, so no station's history is ordered
    later = windows.select("station_id", "window_start", slow.alias("slow")).withColumn("ahead", F.explode(F.sequence(F.lit(first), F.lit(last))))
    later = later.select("station_id", F.timestamp_seconds(F.unix_seconds("window_start") - F.col("ahead") * 60).alias("window_start"), "slow")
    follows = later.groupBy("station_id", "window_start").agg(F.max("slow").alias("jam_follows"))
    before = windows.select("station_id", (F.col("window_start") + minutes(5)).alias("window_start"), F.col("avg_speed").alias("speed_before"))
    known = windows.where(~slow).join(follows, ["station_id", "window_start"]).join(before, ["station_id", "window_start"], "left")
    change = F.col("avg_speed") - F.col("speed_before")
    return known.select(
        "station_id", "window_start", "jam_follows",
        F.floor(F.pmod(F.unix_seconds("window_start"), F.lit(86400)) / 900).alias("quarter"),
        _band(F.col("avg_speed"), SPEED_EDGES).alias("speed"),
        F.when(change < -5, -1).when(change > 5, 1).otherwise(0).alias("trend"),
    )


def predict_jam_onset(windows: DataFrame) -> DataFrame:
    """Each example with its ``risk``, learnt from all other stations.

    Each level of likeness corrects the coarser one, the more the more windows it has; without
    any other station the risk is one half.
    """
    rows = reliable_checkpoint(onset_examples(windows))
    jams = F.sum(F.col("jam_follows").cast("long"))
    risk = F.lit(0.5)
    for level in LEVELS:
        own = rows.groupBy("station_id", *level).agg(F.count(F.lit(1)).alias("own_n"), jams.alias("own_jams"))
        own = own.withColumn("all", F.lit(0))  # the coarsest level has a single group
        every = own.groupBy("all", *level).agg(F.sum("own_n").alias("n"), F.sum("own_jams").alias("jams"))
        counts = own.join(broadcast_if_small(every), ["all", *level])
        others = counts.select("station_id", *level, (F.col("n") - F.col("own_n")).alias("others"), (F.col("jams") - F.col("own_jams")).alias("others_jams"))
        rows = rows.join(broadcast_if_small(others), ["station_id", *level])
        risk = (F.col("others_jams") + PRIOR_WINDOWS * risk) / (F.col("others") + PRIOR_WINDOWS)
        rows = rows.withColumn("risk", risk).drop("others", "others_jams")
        risk = F.col("risk")
    return rows.select("station_id", "window_start", "jam_follows", "risk")
