"""Learning over congestion windows: next-label prediction, speed forecasts
and station profiles.

The history is split in time at T, the minute halfway between the first and
last window start.  Models learn only from windows starting before T and are
scored on the later half.  Every feature of a row comes from windows starting
at or before the row's own start, looked up by equi-joins on (station, start
minus a lag), so nothing is ordered per station and the work spreads over all
tasks.  Learned parameters are small aggregates (one row per feature
combination or per candidate setting).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.congestion import severity
from roadflow.functions.times import minutes
from roadflow.session import reliable_checkpoint

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def split_instant(windows: DataFrame):
    """T = first start + (last start - first start) / 2, floored to the minute
    (one scalar aggregate)."""
    row = windows.agg(
        F.min(F.unix_micros("window_start")).alias("lo"), F.max(F.unix_micros("window_start")).alias("hi")
    ).first()
    if row.lo is None:
        return None
    mid = row.lo + (row.hi - row.lo) // 2
    mid -= mid % 60_000_000
    return EPOCH + datetime.timedelta(microseconds=mid)


def shifted(windows: DataFrame, lag_minutes: int, cols: dict) -> DataFrame:
    """Columns of each station's window ``lag_minutes`` later (negative: earlier),
    keyed to align with the row they describe."""
    return windows.select(
        "station_id",
        (F.col("window_start") - minutes(lag_minutes)).alias("window_start"),
        *[F.col(src).alias(dst) for src, dst in cols.items()],
    )


def with_lags(windows: DataFrame) -> DataFrame:
    """Add features of the same station's windows 5 and 10 minutes earlier."""
    prev5 = shifted(windows, -5, {"congestion_state": "state_5", "avg_speed": "speed_5"})
    prev10 = shifted(windows, -10, {"congestion_state": "state_10"})
    return windows.join(prev5, ["station_id", "window_start"], "left").join(prev10, ["station_id", "window_start"], "left")


# Band edges around the congestion rule's thresholds (speed km/h, reading count):
# how close a window is to a threshold says most about its next label.
SPEED_EDGES = (5.0, 10.0, 15.0, 25.0, 35.0, 45.0, 60.0, 80.0)
COUNT_EDGES = (20, 35, 50, 75, 100)


def _band(x: Column, edges) -> Column:
    """Index of the first edge that ``x`` does not exceed (len(edges) above all)."""
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(x <= edge, F.lit(i)) if expr is None else expr.when(x <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def _speed_band(speed: Column) -> Column:
    return _band(speed, SPEED_EDGES)


def _trend(now: Column, before: Column) -> Column:
    diff = now - before
    return F.when(before.isNull(), F.lit("none")).when(diff < -5, F.lit("down")).when(diff > 5, F.lit("up")).otherwise(
        F.lit("flat")
    )


FEATURES = ("congestion_state", "f_state_5", "f_band", "f_count", "f_trend")


def predict_next_label(windows: DataFrame, horizon_minutes: int = 5, min_support: int = 5, margin: float = 0.05):
    """Predict each later-half window's label ``horizon_minutes`` ahead.

    Learns, per feature combination of the earlier half, how often each next
    label followed; a combination predicts its most frequent next label only
    when that beat keeping the current label by ``margin`` of its support (and
    had ``min_support`` examples); otherwise the current label is kept.
    Returns (station_id, window_start, predicted_state) for every later-half
    window whose station has a window ``horizon_minutes`` later.
    """
    t = split_instant(windows)
    feats = with_lags(windows).select(
        "station_id",
        "window_start",
        "congestion_state",
        F.coalesce(F.col("state_5"), F.lit("none")).alias("f_state_5"),
        _speed_band(F.col("avg_speed")).alias("f_band"),
        _band(F.col("vehicle_count"), COUNT_EDGES).alias("f_count"),
        _trend(F.col("avg_speed"), F.col("speed_5")).alias("f_trend"),
    )
    target = shifted(windows, horizon_minutes, {"congestion_state": "target"})
    labelled = feats.join(target, ["station_id", "window_start"], "inner")
    if t is None:
        return labelled.select("station_id", "window_start", F.col("congestion_state").alias("predicted_state"))
    t_lit = F.lit(t).cast("timestamp")
    train = labelled.where(F.col("window_start") + minutes(horizon_minutes) < t_lit)
    counts = train.groupBy(*FEATURES, "target").agg(F.count(F.lit(1)).alias("n"))
    per_combo = counts.groupBy(*FEATURES).agg(
        F.sum("n").alias("support"),
        F.max_by(F.col("target"), F.struct(F.col("n"), -severity(F.col("target")))).alias("best"),
        F.max("n").alias("best_n"),
        F.sum(F.when(F.col("target") == F.col("congestion_state"), F.col("n")).otherwise(0)).alias("keep_n"),
    )
    rules = per_combo.where(
        (F.col("support") >= min_support) & (F.col("best_n") - F.col("keep_n") >= F.col("support") * margin)
    ).select(*FEATURES, "best")
    scored = labelled.where(F.col("window_start") >= t_lit).join(rules, list(FEATURES), "left")
    return scored.select(
        "station_id", "window_start", F.coalesce(F.col("best"), F.col("congestion_state")).alias("predicted_state")
    )


# Candidate (blend weight of the current speed, steadiness tolerance in km/h).
BLEND_GRID = tuple((a, g) for a in (0.0, 0.25, 0.5, 0.75) for g in (1.0, 2.0, 4.0))


def forecast_speed(
    windows: DataFrame,
    horizon_minutes: int = 15,
    grid=BLEND_GRID,
    lags=(5, 10, 15),
    stretches: int = 4,
    min_gain: float = 0.03,
):
    """Forecast each later-half window's mean speed ``horizon_minutes`` ahead.

    When a station's recent windows (starting 5, 10 and 15 minutes earlier)
    agree with the current one within a tolerance, traffic is steady and the
    forecast blends the current mean speed with their mean, which removes
    noise; otherwise traffic is changing and the current speed is kept.  The
    blend weight and the tolerance are chosen from ``grid`` by absolute error
    over the whole earlier half, dealt by half-hours into ``stretches``: a choice
    counts only if it beats keeping the current speed by ``min_gain`` in each of
    them, and without one the current speed is the forecast.  Only the row's own
    and earlier windows are used.
    """
    t = split_instant(windows)
    target = shifted(windows, horizon_minutes, {"avg_speed": "target"})
    rows = windows.select("station_id", "window_start", "avg_speed").join(target, ["station_id", "window_start"])
    if t is None:
        return rows.select("station_id", "window_start", F.col("avg_speed").alias("predicted_avg_speed"))
    for lag in lags:
        rows = rows.join(shifted(windows, -lag, {"avg_speed": f"speed_{lag}"}), ["station_id", "window_start"], "left")
    parts = [F.col("avg_speed")] + [F.col(f"speed_{lag}") for lag in lags]
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts[1:]), parts[0])
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parts[1:]), F.lit(1))
    spread = F.greatest(*[F.coalesce(F.abs(p - F.col("avg_speed")), F.lit(0.0)) for p in parts[1:]])
    rows = rows.withColumn("recent", total / present).withColumn("spread", spread)

    def forecast(a: float, g: float) -> Column:
        blend = F.lit(a) * F.col("avg_speed") + F.lit(1 - a) * F.col("recent")
        return F.when(F.col("spread") <= g, blend).otherwise(F.col("avg_speed"))

    t_lit = F.lit(t).cast("timestamp")
    train = rows.where(F.col("window_start") + minutes(horizon_minutes) < t_lit)
    stretch = F.pmod(F.floor(F.unix_seconds("window_start") / 1800), F.lit(stretches))
    error = lambda speed: F.sum(F.abs(speed - F.col("target")))
    errors = train.groupBy(stretch.alias("stretch")).agg(
        error(F.col("avg_speed")).alias("keep"),
        *[error(forecast(a, g)).alias(f"e{i}") for i, (a, g) in enumerate(grid)],
    ).collect()  # one row per stretch
    better = [i for i in range(len(grid)) if errors and all(e[f"e{i}"] <= e["keep"] * (1 - min_gain) for e in errors)]
    predicted = F.col("avg_speed")
    if better:
        predicted = forecast(*grid[min(better, key=lambda i: sum(e[f"e{i}"] for e in errors))])
    return rows.where(F.col("window_start") >= t_lit).select(
        "station_id", "window_start", predicted.alias("predicted_avg_speed")
    )


def station_speed_profiles(clean: DataFrame, zone: str = "Europe/Helsinki", slot_minutes: int = 30) -> DataFrame:
    """Per station, the mean clean speed in each local time-of-day slot, as
    one row per (station, slot)."""
    from roadflow.functions.times import local_minute_of_day

    slot = (local_minute_of_day(F.col("ts"), zone) / slot_minutes).cast("int")
    return (
        clean.where(F.col("ts").isNotNull())
        .groupBy("station_id", slot.alias("slot"))
        .agg(F.avg("value").alias("speed"), F.count(F.lit(1)).alias("readings"))
    )


PROFILE_NAMES = ("free-flowing", "rush-hour congested", "chronically slow")


def cluster_station_profiles(clean: DataFrame, k: int = 3, seed: int = 7, zone: str = "Europe/Helsinki") -> DataFrame:
    """Group stations by the shape of their speed over the day with k-means.

    Each station is described by its overall mean speed, its slowest and
    fastest slot mean and the spread between them (slots are local
    half-hours).  Clusters are named by their centres: the fastest is
    'free-flowing', the slowest 'chronically slow', and the one with the largest
    dip relative to its own speed 'rush-hour congested'; further clusters get
    numbered names.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    slots = station_speed_profiles(clean, zone)
    per_station = slots.groupBy("station_id").agg(
        (F.sum(F.col("speed") * F.col("readings")) / F.sum("readings")).alias("mean_speed"),
        F.min("speed").alias("slowest_slot_speed"),
        F.max("speed").alias("fastest_slot_speed"),
        F.count(F.lit(1)).alias("slots"),
    )
    per_station = per_station.withColumn(
        "dip", (F.col("fastest_slot_speed") - F.col("slowest_slot_speed")) / F.greatest(F.col("fastest_slot_speed"), F.lit(1.0))
    )
    per_station = reliable_checkpoint(per_station)  # fitting reads these few rows many times
    feature_cols = ["mean_speed", "slowest_slot_speed", "dip"]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="raw").transform(per_station)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    n_stations = per_station.count()
    k_eff = max(1, min(k, n_stations))
    model = KMeans(k=k_eff, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    centres = clustered.groupBy("cluster").agg(F.avg("mean_speed").alias("c_speed"), F.avg("dip").alias("c_dip"))
    names = _name_clusters([tuple(r) for r in centres.collect()])
    name_col = None
    for cluster, name in names.items():
        cond = F.col("cluster") == cluster
        name_col = F.when(cond, F.lit(name)) if name_col is None else name_col.when(cond, F.lit(name))
    return clustered.select(
        "station_id",
        F.col("cluster").cast("int"),
        name_col.alias("profile"),
        "mean_speed",
        "slowest_slot_speed",
        "fastest_slot_speed",
        "dip",
    )


def _name_clusters(centres):
    """Name clusters from their (cluster, mean speed, dip) centres."""
    names = {}
    remaining = sorted(centres, key=lambda c: c[1])
    if remaining:
        names[remaining[-1][0]] = PROFILE_NAMES[0]
        remaining = remaining[:-1]
    if remaining:
        names[remaining[0][0]] = PROFILE_NAMES[2]
        remaining = remaining[1:]
    if remaining:
        dip = max(remaining, key=lambda c: c[2])
        names[dip[0]] = PROFILE_NAMES[1]
        remaining = [c for c in remaining if c[0] != dip[0]]
    for i, c in enumerate(remaining):
        names[c[0]] = f"profile {i + 4}"
    return names
