"""Neighbours, spreading jams, places at a time and map tiles."""

import contextlib
import datetime
import io
import math
import random

from pyspark.sql import functions as F

from roadflow.operators import places as pl
from roadflow.plans import places as plans

UTC = datetime.timezone.utc


def km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_stations_equal_brute_force(spark):
    rng = random.Random(4)
    at = [(rng.gauss(25, 0.1), rng.gauss(60, 0.1)) for _ in range(60)]  # a dense town
    at += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(40)]
    at += [(179.99, 10.0), (-179.99, 10.0), (0.0, 89.9), (180.0, 89.9), (25.0, 60.0), (25.0, 60.0), (25.0, 60.0)]
    stations = spark.createDataFrame([(i, *p) for i, p in enumerate(at)], "station_id int, longitude double, latitude double")
    got = {}
    for r in pl.nearest_stations(stations, 5).collect():
        got.setdefault(r.station_id, []).append((round(r.distance_km, 6), r.neighbour_id))
    for i, p in enumerate(at):
        assert sorted(got[i]) == sorted((round(km(p, q), 6), j) for j, q in enumerate(at) if j != i)[:5]


def test_fewer_stations_than_neighbours(spark):
    schema = "station_id int, longitude double, latitude double"
    three = spark.createDataFrame([(1, 0.0, 0.0), (2, 180.0, 0.0), (3, 1.0, 0.0)], schema)
    pairs = sorted((r.station_id, r.neighbour_id) for r in pl.nearest_stations(three, 5).collect())
    assert pairs == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert pl.nearest_stations(three.limit(1), 5).count() == pl.nearest_stations(three.limit(0), 5).count() == 0


def test_spread_counts_each_episode_once(spark):
    at = lambda minute: datetime.datetime(2025, 3, 4, 6, tzinfo=UTC) + datetime.timedelta(minutes=minute)
    episodes = spark.createDataFrame(
        [(1, at(0)), (1, at(40)), (2, at(0)), (2, at(5)), (2, at(15)), (2, at(56))], "station_id int, episode_start timestamp"
    )
    stations = spark.createDataFrame([(1, 25.0, 60.0), (2, 25.1, 60.0), (3, 25.2, 60.0)], "station_id int, longitude double, latitude double")
    spread = {(r.station_id, r.neighbour_id): (r.episodes, r.followed) for r in pl.congestion_spread(episodes, stations).collect()}
    assert spread[1, 2] == (2, 1) and spread[2, 1] == (4, 0) and spread[3, 1] == (0, 0)


def test_jams_join_in_chains_and_stay_apart_in_time(spark):
    at = lambda minute: datetime.datetime(2025, 3, 4, 6, tzinfo=UTC) + datetime.timedelta(minutes=minute)
    # stations 1 to 30 stand 15 km apart in a row, each jammed when the one before is; 40 has no location
    rows = [(i, at(10 * i), at(10 * i + 15), "Slightly congested") for i in range(1, 31)]
    rows += [(1, at(24 * 60), at(24 * 60 + 5), "Full stop"), (40, at(0), at(400), "Heavy traffic"), (40, at(399), at(420), "Full stop"), (2, at(24 * 60 + 5), at(24 * 60 + 9), "Heavy traffic")]
    episodes = spark.createDataFrame(rows, "station_id int, episode_start timestamp, episode_end timestamp, worst_state string")
    stations = spark.createDataFrame([(i, 25.0, 50 + i * 15 / 111.2) for i in range(1, 31)], "station_id int, longitude double, latitude double")
    jams = sorted((r.first_station_id, r.stations, r.episodes, r.worst_state) for r in pl.jam_events(episodes, stations).collect())
    assert jams == [(1, 1, 1, "Full stop"), (1, 30, 30, "Slightly congested"), (2, 1, 1, "Heavy traffic"), (40, 1, 2, "Full stop")]


def test_a_wide_jam_takes_few_steps(spark, monkeypatch):
    at = lambda minute: datetime.datetime(2025, 3, 4, 6, tzinfo=UTC) + datetime.timedelta(minutes=minute)
    # 40 stations in a row, each near the next; the first episode is furthest from the second
    places = [0, *range(39, 0, -1)]
    episodes = spark.createDataFrame(
        [(i, at(0), at(30), "Heavy traffic") for i in places], "station_id int, episode_start timestamp, episode_end timestamp, worst_state string"
    ).coalesce(1)
    stations = spark.createDataFrame([(i, 25.0, 50 + i * 15 / 111.2) for i in places], "station_id int, longitude double, latitude double")
    steps, checkpoint = [], type(episodes).checkpoint
    monkeypatch.setattr(type(episodes), "checkpoint", lambda df, *a, **k: steps.append(1) or checkpoint(df, *a, **k))
    assert [(r.stations, r.episodes) for r in pl.jam_events(episodes, stations).collect()] == [(40, 40)]
    assert len(steps) < 20


def test_spread_has_no_cross_join(spark, small_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plans.congestion_spread(spark, small_dir).explain(mode="formatted")
    assert "CartesianProduct" not in out.getvalue() and "NestedLoop" not in out.getvalue()


def test_a_window_gets_the_location_published_last_before_it(spark):
    at = lambda minute: datetime.datetime(2025, 3, 4, 6, minute, tzinfo=UTC)
    message = "partition int, offset long, timestamp timestamp, station_id string, longitude double, latitude double, altitude double"
    messages = [(0, 1, at(5), "7", 1.0, 1.0, 0.0), (0, 2, at(5), "7", 2.0, 2.0, 0.0), (1, 0, at(9), "7", None, None, 0.0), (0, 3, at(20), "7", 4.0, 4.0, 0.0)]
    windows = spark.createDataFrame([(at(m), s) for m in (4, 5, 8, 9, 19, 20) for s in (7, 8)], "window_start timestamp, station_id int")
    located = pl.windows_located_as_of(windows, spark.createDataFrame(messages, message)).collect()
    assert len(located) == 12 and all(r.located_at is None for r in located if r.station_id == 8)
    assert {r.window_start.minute: r.longitude for r in located if r.station_id == 7} == {4: None, 5: 2.0, 8: 2.0, 9: None, 19: None, 20: 4.0}


def test_tiles_add_up_from_level_to_level(spark, small_dir):
    tiles = plans.congestion_map_tiles(spark, small_dir).checkpoint()
    up = tiles.where("zoom > 0").groupBy(
        "window_start", (F.col("zoom") - 1).alias("zoom"), F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y")
    ).agg(F.sum("stations").alias("stations"), F.sum("congested").alias("congested"))
    keys = ["window_start", "zoom", "x", "y", "stations", "congested"]
    assert up.count() > 0 and up.select(keys).exceptAll(tiles.select(keys)).isEmpty()
    assert tiles.where("zoom < 19").select(keys).exceptAll(up.select(keys)).isEmpty()


def test_known_tile(spark):
    x, y = pl.tile_of(F.lit(24.9384), F.lit(60.1699), 10)  # Helsinki
    assert tuple(spark.range(1).select(x, y).first()) == (582, 296)
