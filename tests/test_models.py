"""Held-out quality of the learning queries, compared with persistence."""

import datetime

import pytest
from pyspark.sql import functions as F

from roadflow.operators import models as md
from roadflow.plans import models, windows


def _eval_rows(w, horizon, col, name):
    t = md.split_instant(w)
    target = md.shifted(w, horizon, {col: name})
    return w.where(F.col("window_start") >= F.lit(t)).join(target, ["station_id", "window_start"])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_next_label_at_least_persistence(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    w = windows.windows(spark, data_dir).cache()
    rows = _eval_rows(w, 5, "congestion_state", "target")
    pred = models.predict_next_window_congestion(spark, data_dir)
    scored = rows.join(pred, ["station_id", "window_start"], "left")
    r = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted_state").alias("predicted"),
        F.avg((F.col("predicted_state") == F.col("target")).cast("double")).alias("acc"),
        F.avg((F.col("congestion_state") == F.col("target")).cast("double")).alias("keep"),
    ).first()
    assert r.n == r.predicted == pred.count()
    assert r.acc >= r.keep - 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_speed_forecast_close_to_persistence_or_better(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    w = windows.windows(spark, data_dir).cache()
    rows = _eval_rows(w, 15, "avg_speed", "target")
    pred = models.forecast_station_speed(spark, data_dir)
    scored = rows.join(pred, ["station_id", "window_start"], "left")
    r = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted_avg_speed").alias("predicted"),
        F.avg(F.abs(F.col("predicted_avg_speed") - F.col("target"))).alias("mae"),
        F.avg(F.abs(F.col("avg_speed") - F.col("target"))).alias("keep"),
    ).first()
    assert r.n == r.predicted == pred.count()
    assert r.mae <= 1.05 * r.keep


def test_features_use_only_the_past(spark):
    # Made-up windows: a station that slows down after the split instant.
    rows = [(1, f"2025-03-04 05:{m:02d}:00", 80.0 if m < 30 else 10.0, 30, "Not congested" if m < 30 else "Heavy traffic")
            for m in range(0, 60)]
    w = spark.createDataFrame(rows, "station_id int, ws string, avg_speed double, vehicle_count long, congestion_state string")
    w = w.select("station_id", F.to_timestamp("ws").alias("window_start"),
                 (F.to_timestamp("ws") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                 "vehicle_count", "avg_speed", "congestion_state")
    pred = {r.window_start.minute: r.predicted_state for r in md.predict_next_label(w).collect()}
    # The split is at 05:29; the slowdown at 05:30 shows in the 05:34 target of
    # the 05:29 row but in none of the windows it may use.
    assert min(pred) == 29
    assert pred[29] == "Not congested"


def test_profiles_cover_every_station(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    profiles = models.cluster_station_profiles(spark, data_dir)
    names = {r.profile for r in profiles.collect()}
    assert names <= set(md.PROFILE_NAMES)
    from roadflow.plans.readings import clean

    stations = clean(spark, data_dir).where(F.col("ts").isNotNull()).select("station_id").distinct().count()
    assert profiles.count() == stations


def test_profile_names_follow_the_cluster_centres(spark, data_root):
    profiles = models.cluster_station_profiles(spark, f"{data_root}/sf0.1")
    means = {r.profile: r.speed for r in profiles.groupBy("profile").agg(F.avg("mean_speed").alias("speed")).collect()}
    assert set(means) == set(md.PROFILE_NAMES)
    assert means["free-flowing"] > means["chronically slow"]
    assert means["free-flowing"] == max(means.values()) and means["chronically slow"] == min(means.values())


def test_jam_onset_learns_from_other_stations_only(spark, mid_dir):
    from roadflow.operators.onset import predict_jam_onset
    from roadflow.plans.windows import windows

    stored = windows(spark, mid_dir).checkpoint()
    rows = predict_jam_onset(stored).toPandas()
    follows = rows["jam_follows"].astype(float)
    assert follows.sum() >= 100 and rows["risk"].between(0, 1).all()
    assert ((rows["risk"] - follows) ** 2).mean() <= 0.9 * follows.mean() * (1 - follows.mean())

    slow = {(r.station_id, r.window_start): r.avg_speed <= 35 for r in stored.collect()}
    minutes = lambda n: datetime.timedelta(minutes=n)
    want = {}
    for (station, start), is_slow in slow.items():
        later = [slow[station, start + minutes(n)] for n in range(5, 31) if (station, start + minutes(n)) in slow]
        if not is_slow and later:
            want[station, start] = any(later)
    assert {(r.station_id, r.window_start.to_pydatetime()): r.jam_follows for r in rows.itertuples()} == want

    # made up: a station that is slow from some time on; until then its risk stays what it was
    station, t = 20101, sorted(start for s, start in want if s == 20101)[len(want) // 100]
    later_slow = F.when((F.col("station_id") == station) & (F.col("window_start") > F.lit(t)), F.lit(1.0)).otherwise(F.col("avg_speed"))
    risks = lambda df: {r.window_start: r.risk for r in predict_jam_onset(df).where(F.col("station_id") == station).collect() if r.window_start <= t}
    before, after = risks(stored), risks(stored.withColumn("avg_speed", later_slow))
    assert before and all(abs(before[k] - after[k]) < 1e-12 for k in before)
