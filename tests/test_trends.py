"""Periods from stored summaries, drifting sensors and hours lost."""

import datetime
import math
import random

from pyspark.sql import functions as F

from roadflow.operators import sensors, summaries
from roadflow.plans import trends
from roadflow.plans.readings import clean

UTC = datetime.timezone.utc
START = datetime.datetime(2025, 3, 4, tzinfo=UTC)
READINGS = "station_id int, entry_id int, ts timestamp, value double"


def check_periods(readings, rows):
    """Exact counts and means; quantiles within the promised ranks."""
    hour = lambda t: int(t.timestamp()) // 3600
    expected = {}
    for station, ts, value in readings:
        for hours in (1, 6, 24):
            for end in range(hour(ts) + 1, hour(ts) + hours + 1):
                expected.setdefault((station, hours, end), []).append(value)
    assert len(rows) == len(expected)
    for r in rows:
        values = sorted(expected[r.station_id, r.period_hours, hour(r.period_end.replace(tzinfo=r.period_end.tzinfo or UTC))])
        n = len(values)
        assert r.readings == n and math.isclose(r.mean_speed, sum(values) / n, abs_tol=1e-9) and r.p50 <= r.p85
        for share, value in ((0.5, r.p50), (0.85, r.p85)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(i - math.ceil(share * n)) for i in ranks) <= 0.02 * n + 1


def test_periods_of_a_long_series(spark, scratch):
    rng = random.Random(6)
    rows = [(s, 1, START + datetime.timedelta(seconds=rng.randrange(30 * 3600)), rng.lognormvariate(4, 0.3)) for s in (1, 1, 1, 2) for _ in range(6000)]
    hourly = summaries.hourly_summaries(spark.createDataFrame(rows, READINGS).repartition(7))
    for _ in range(2):  # summarising the same dates again replaces them
        summaries.write_summaries(hourly, f"{scratch}/hours")
    got = summaries.speed_by_period(summaries.read_summaries(spark, f"{scratch}/hours")).collect()
    check_periods([(s, ts, v) for s, _, ts, v in rows], got)


def test_periods_of_the_topic(spark, small_dir):
    readings = [tuple(r) for r in clean(spark, small_dir).where("ts is not null").select("station_id", "ts", "value").collect()]
    readings = [(s, ts.replace(tzinfo=ts.tzinfo or UTC), v) for s, ts, v in readings]
    check_periods(readings, trends.station_speed_by_period(spark, small_dir).collect())


def test_planted_drift_is_found_and_steady_sensors_stay_quiet(spark):
    """Made-up speeds: all sensors slow down together at noon, sensor 2 also reads 12 km/h more from 16:40 on."""
    rng = random.Random(7)
    rows = []
    for minute in range(1200):
        road = 80 if minute < 720 else 30
        for sensor in (1, 2, 3, 4):
            extra = 12 if sensor == 2 and minute >= 1000 else 0
            rows.append((9, sensor, START + datetime.timedelta(minutes=minute), road + rng.gauss(0, 2) + extra))
    rows += [(10, 1, START, 50.0), (11, 1, START, 50.0), (11, 2, START, 52.0)]
    drift = {(r.station_id, r.entry_id): r for r in sensors.sensor_drift(sensors.sensor_deviations(spark.createDataFrame(rows, READINGS))).collect()}
    assert [k for k, r in drift.items() if r.drifted] == [(9, 2)]
    found = drift[9, 2]
    assert found.points == 1200 and abs(found.shift - 12) < 1
    assert found.changed_at.replace(tzinfo=UTC) == START + datetime.timedelta(minutes=1000)
    assert (drift[10, 1].points, drift[11, 1].points, drift[11, 1].shift) == (0, 1, None)


def test_doubled_flows_double_every_loss(spark, small_dir):
    from roadflow.operators.analytics import vehicle_hours_lost
    from roadflow.plans.readings import decoded
    from roadflow.plans.reports import station_rush_hour_delay

    delays = station_rush_hour_delay(spark, small_dir).checkpoint()
    readings = decoded(spark, small_dir)
    more = readings.withColumn("value", F.when(F.col("unit") == "veh/h", 2 * F.col("value")).otherwise(F.col("value")))
    losses = lambda df: {(r.station_id, r.hour): r.lost_vehicle_hours for r in vehicle_hours_lost(df, delays).collect()}
    once, twice = losses(readings), losses(more)
    assert once.keys() == twice.keys() and any(once.values())
    assert all(a is b is None or math.isclose(2 * a, b, abs_tol=1e-9) for a, b in ((once[k], twice[k]) for k in once))
