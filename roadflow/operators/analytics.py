"""Reports over labelled congestion windows.

Per-station orderings (episodes, transitions) only involve one station's
windows, and a station has at most one window per slide step of the history,
so their size is bounded by the length of the history, not by the number of
readings: a station that sends a third of all readings still has the same
number of windows as any other station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.congestion import FREE, FULL_STOP, HEAVY, SLIGHT, is_congested, severity, state_of_severity
from roadflow.functions.times import floor_time, local_hour, minutes
from roadflow.operators.readings import is_clean, is_station_consistent, with_event_time
from roadflow.operators.sizing import broadcast_if_small
from roadflow.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, classify_windows

FLOW_UNIT = "veh/h"

def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def station_congestion_summary(windows: DataFrame) -> DataFrame:
    """Per station: windows per label, lowest mean speed and highest count."""
    state = F.col("congestion_state")
    return windows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("windows"),
        _count_if(state == FULL_STOP).alias("full_stop"),
        _count_if(state == HEAVY).alias("heavy"),
        _count_if(state == SLIGHT).alias("slight"),
        _count_if(state == FREE).alias("free"),
        F.min("avg_speed").alias("min_avg_speed"),
        F.max("vehicle_count").alias("max_vehicle_count"),
    )


def hourly_congestion_profile(windows: DataFrame, zone: str = "Europe/Helsinki") -> DataFrame:
    """Per station and local hour of the window start: windows, congested
    windows, their share and the plain mean of the window mean speeds."""
    hourly = windows.withColumn("hour", local_hour(F.col("window_start"), zone))
    return (
        hourly.groupBy("station_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            _count_if(is_congested(F.col("congestion_state"))).alias("congested"),
            F.avg("avg_speed").alias("mean_avg_speed"),
        )
        .withColumn("congested_share", F.col("congested") / F.col("windows"))
        .select("station_id", "hour", "windows", "congested", "congested_share", "mean_avg_speed")
    )


def top_congested_stations(windows: DataFrame, locations: DataFrame, k: int = 20) -> DataFrame:
    """The k stations with the most congested windows, ranked (ties by id),
    with their current location.  Only the top k rows per partition reach the
    final ranking task."""
    counts = (
        windows.groupBy("station_id")
        .agg(_count_if(is_congested(F.col("congestion_state"))).alias("congested"))
        .where(F.col("congested") > 0)
    )
    top = counts.orderBy(F.col("congested").desc(), F.col("station_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("congested").desc(), F.col("station_id").asc()))
    )
    located = ranked.withColumn("station_key", F.col("station_id").cast("string")).join(
        broadcast_if_small(locations.select(F.col("station_id").alias("station_key"), "longitude", "latitude")),
        "station_key",
        "left",
    )
    return located.select(F.col("rank").cast("int"), "station_id", "congested", "longitude", "latitude")


def congestion_episodes(windows: DataFrame, slide_minutes: int = 1) -> DataFrame:
    """Runs of congested windows whose starts follow each other by exactly one
    slide, per station: start, end, length and the worst label in the run.

    Gaps and islands: within a run, window start minus the window's position
    (in slides) is constant, which identifies the run.
    """
    congested = windows.where(is_congested(F.col("congestion_state")))
    pos = F.row_number().over(Window.partitionBy("station_id").orderBy("window_start"))
    step_micros = slide_minutes * 60 * 1000 * 1000
    island = F.unix_micros(F.col("window_start")) - pos.cast("long") * F.lit(step_micros).cast("long")
    runs = congested.withColumn("island", island).groupBy("station_id", "island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max(severity(F.col("congestion_state"))).alias("worst"),
    )
    return runs.select(
        "station_id", "episode_start", "episode_end", "windows", state_of_severity(F.col("worst")).alias("worst_state")
    )


def congestion_state_transitions(windows: DataFrame) -> DataFrame:
    """Counts of label changes (and repeats) between a station's windows that
    start one minute apart, with each pair's share of its from-label.

    Consecutive windows are matched by an equi-join on (station, start), so no
    per-station ordering is needed."""
    prev = windows.select(
        "station_id",
        (F.col("window_start") + minutes(1)).alias("window_start"),
        F.col("congestion_state").alias("from_state"),
    )
    nxt = windows.select("station_id", "window_start", F.col("congestion_state").alias("to_state"))
    pairs = prev.join(nxt, ["station_id", "window_start"], "inner")
    counts = pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))
    per_from = Window.partitionBy("from_state")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(per_from))


def regional_congestion_grid(
    windows: DataFrame, locations: DataFrame, cell_lon: float = 0.5, cell_lat: float = 0.25
) -> DataFrame:
    """Windows of located stations aggregated onto a longitude-latitude grid."""
    located = locations.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "station_id",
        (F.floor(F.col("longitude") / cell_lon) * cell_lon).alias("cell_lon"),
        (F.floor(F.col("latitude") / cell_lat) * cell_lat).alias("cell_lat"),
    )
    joined = windows.withColumn("station_id", F.col("station_id").cast("string")).join(
        broadcast_if_small(located), "station_id"
    )
    return joined.groupBy("window_start", "cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("stations"),
        _count_if(is_congested(F.col("congestion_state"))).alias("congested"),
        F.avg("avg_speed").alias("mean_avg_speed"),
    )


def latest_window_per_station(windows: DataFrame, locations: DataFrame) -> DataFrame:
    """Each station's latest window with its current location (live board)."""
    cols = ["window_start", "window_end", "vehicle_count", "avg_speed", "congestion_state"]
    latest = windows.groupBy("station_id").agg(F.max_by(F.struct(*cols), F.col("window_start")).alias("w"))
    located = latest.withColumn("station_key", F.col("station_id").cast("string")).join(
        broadcast_if_small(locations.select(F.col("station_id").alias("station_key"), "longitude", "latitude")),
        "station_key",
        "left",
    )
    return located.select("station_id", *[F.col(f"w.{c}").alias(c) for c in cols], "longitude", "latitude")


def state_counts(windows: DataFrame) -> DataFrame:
    """Stations per (window start, label)."""
    return windows.groupBy("window_start", "congestion_state").agg(F.count(F.lit(1)).alias("stations"))


def congestion_onsets(windows: DataFrame, lead_minutes: int = 5) -> DataFrame:
    """Windows where a station turns congested: its window ``lead_minutes``
    earlier was 'Not congested' and this one is not.  Gives both labels and
    mean speeds and the drop between them (an equi-join on (station, start))."""
    before = windows.select(
        "station_id",
        (F.col("window_start") + minutes(lead_minutes)).alias("window_start"),
        F.col("congestion_state").alias("from_state"),
        F.col("avg_speed").alias("speed_before"),
    )
    now = windows.select(
        "station_id", "window_start", F.col("congestion_state").alias("to_state"), F.col("avg_speed").alias("speed_now")
    )
    pairs = before.join(now, ["station_id", "window_start"])
    onsets = pairs.where((F.col("from_state") == FREE) & is_congested(F.col("to_state")))
    return onsets.withColumn("speed_drop", F.col("speed_before") - F.col("speed_now"))


def travel_time_index(windows: DataFrame) -> DataFrame:
    """Per window: the station's free-flow speed (mean of its windows labelled
    'Not congested') and the travel time index, free-flow speed divided by the
    window's mean speed (1.0 is free flow, 2.0 means trips take twice as
    long).  Null where either speed is missing or the window speed is 0."""
    free_flow = (
        windows.where(F.col("congestion_state") == FREE)
        .groupBy("station_id")
        .agg(F.avg("avg_speed").alias("free_flow_speed"))
    )
    joined = windows.join(broadcast_if_small(free_flow), "station_id", "left")
    index = F.when(F.col("avg_speed") > 0, F.col("free_flow_speed") / F.col("avg_speed"))
    return joined.select(
        "window_start", "station_id", "avg_speed", "free_flow_speed", index.alias("travel_time_index")
    )


def rush_hour_delay(windows: DataFrame, segments: DataFrame) -> DataFrame:
    """Per station, the extra minutes its road segment takes in congested windows.

    Speeds are plain means over the congested and the free-flowing windows; the delay is
    null where one of them, or the segment's length, is missing or a speed is 0.
    """
    free = F.col("congestion_state") == "Not congested"
    speeds = windows.groupBy("station_id").agg(
        F.avg(F.when(~free, F.col("avg_speed"))).alias("congested_speed"),
        F.avg(F.when(free, F.col("avg_speed"))).alias("free_speed"),
    )
    lengths = segments.groupBy(F.col("station_id").cast("int").alias("station_id")).agg(F.min("length_m").alias("length_m"))
    per_km = F.lit(1.0) / F.nullif("congested_speed", F.lit(0.0)) - F.lit(1.0) / F.nullif("free_speed", F.lit(0.0))
    return speeds.join(lengths, "station_id", "left").select(
        "station_id", "length_m", "congested_speed", "free_speed", (60 * F.col("length_m") / 1000 * per_km).alias("delay_minutes")
    )


def vehicle_hours_lost(decoded: DataFrame, delays: DataFrame) -> DataFrame:
    """Per station and UTC hour, the vehicle-hours lost to slow traffic.

    ``decoded`` are decoded readings; ``delays`` has each station's free_speed and length_m
    (:func:`rush_hour_delay`).  Speed is the mean of the clean readings, flow the sum over
    flow sensors of their mean.  Hours as fast as free flow lose nothing; the loss is null
    where a part of it is missing or the speed is 0.
    """
    timed = with_event_time(decoded).where("ts is not null").withColumn("hour", floor_time(F.col("ts"), 3600))
    usable = F.coalesce(
        (F.col("unit") == FLOW_UNIT) & (F.col("value") >= 0) & (F.col("value") < float("inf")) & F.col("entry_id").isNotNull()
        & is_station_consistent(F.col("station_id"), F.col("station_id_sensor_value")), F.lit(False)
    )
    # one row per sensor and hour, from one pass over the readings
    kinds = timed.withColumn("kind", F.when(is_clean(), F.lit("speed")).when(usable, F.lit("flow"))).where("kind is not null")
    sensors = kinds.groupBy("station_id", "hour", "kind", "entry_id").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    speed, flow = F.col("kind") == "speed", F.col("kind") == "flow"
    hours = sensors.groupBy("station_id", "hour").agg(
        F.try_divide(F.sum(F.when(speed, F.col("total"))), F.sum(F.when(speed, F.col("n")))).alias("speed"),
        F.sum(F.when(flow, F.col("total") / F.col("n"))).alias("flow"),
    )
    placed = hours.where("speed is not null").join(broadcast_if_small(delays.select("station_id", "free_speed", "length_m")), "station_id", "left")
    slower = 1 / F.nullif("speed", F.lit(0.0)) - 1 / F.nullif("free_speed", F.lit(0.0))
    lost = F.col("flow") * (F.col("length_m") / 1000) * slower
    known = F.col("flow").isNotNull() & F.col("length_m").isNotNull() & F.col("free_speed").isNotNull()
    return placed.select(
        "station_id", "hour", "speed", "flow", "free_speed", "length_m",
        F.when(known & (F.col("speed") >= F.col("free_speed")) & (F.col("speed") > 0), F.lit(0.0)).otherwise(lost).alias("lost_vehicle_hours"),
    )


def direction_profiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Labelled windows of clean readings for each travel direction of a station.

    The direction is that of the reading's sensor in the register; readings of sensors
    without one are left out.
    """
    directions = sensors.groupBy(
        F.col("station_id").cast("int").alias("station_id"), F.col("sensor_id").cast("int").alias("entry_id")
    ).agg(F.min("direction").alias("direction"))
    directed = readings.where("ts is not null").join(
        broadcast_if_small(directions.where("direction is not null")), ["station_id", "entry_id"]
    )
    stats = directed.groupBy(F.window("ts", WINDOW_SIZE, WINDOW_SLIDE).alias("window"), "station_id", "direction").agg(
        F.count("entry_id").alias("vehicle_count"), F.avg("value").alias("avg_speed")
    )
    flat = stats.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "station_id", "direction", "vehicle_count", "avg_speed",
    )
    return classify_windows(flat)
