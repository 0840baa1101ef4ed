"""Congestion in space: neighbouring stations, how jams spread between them, where a station
stood at some time, and map tiles.

Distances are great-circle distances on a sphere.  Neighbours are found on a grid: points are
put on the unit sphere and dealt to cubes, so that the grid has no edge at the date line or
the poles, and all points within a cube's width of a station lie in the 27 cubes around it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.congestion import congestion_color, is_congested, severity, state_of_severity
from roadflow.operators.components import connected_components
from roadflow.operators.sizing import broadcast_if_small
from roadflow.session import reliable_checkpoint

EARTH_KM = 6371.0
MAX_ZOOM = 19
# Tiles only reach this latitude.
MAX_LATITUDE = 85.0


def finite(x: Column) -> Column:
    """Neither null, NaN nor infinite."""
    return F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(stations: DataFrame) -> DataFrame:
    """Stations with their place on the unit sphere (``at``)."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    at = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return stations.select("station_id", "longitude", "latitude", at.alias("at"))


def _pairs_around(seeking: DataFrame, points: DataFrame, width: float) -> DataFrame:
    """Pairs of different stations in neighbouring cubes of that width (a chord of the unit
    sphere), with their distance; none closer than the width is missed."""
    cube = lambda shift: F.array(*[F.floor(F.col("at")[i] / width).cast("long") + s for i, s in enumerate(shift)])
    around = F.array(*[cube((x, y, z)) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    theirs = points.select(
        cube((0, 0, 0)).alias("cube"), F.col("station_id").alias("neighbour_id"),
        F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
    )
    pairs = seeking.select("station_id", "longitude", "latitude", F.explode(around).alias("cube")).join(theirs, "cube")
    distance = distance_km(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
    return pairs.where("station_id != neighbour_id").select("station_id", "neighbour_id", distance.alias("distance_km"))


def _chord(km: float) -> float:
    return 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)


def nearest_stations(stations: DataFrame, k: int, cell_km: float = 25.0) -> DataFrame:
    """Each station's ``k`` nearest others, ties by lower id: station_id, neighbour_id, distance_km.

    ``stations`` has station_id, longitude and latitude (finite, one row each); with fewer
    than ``k`` others, all are neighbours.  A station first looks into the cubes around it.
    While these may miss one of its nearest, it looks again on a grid four times as wide, so
    stations in dense areas never meet distant ones.
    """
    points = reliable_checkpoint(_on_sphere(stations))
    seeking, found, width = points, None, _chord(cell_km)
    nearest_first = Window.partitionBy("station_id").orderBy("distance_km", "neighbour_id")
    while True:
        whole = width >= 2  # no two points are further apart
        pairs = _pairs_around(seeking, points, width)
        best = pairs.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        if not whole:  # all within this distance have been seen
            seen_km = 2 * EARTH_KM * math.asin(width / 2)
            sure = best.where((F.col("rank") == k) & (F.col("distance_km") < seen_km * (1 - 1e-9))).select("station_id")
            best = best.join(sure, "station_id", "left_semi")
        best = reliable_checkpoint(best.drop("rank"))
        found = best if found is None else found.unionByName(best)
        seeking = reliable_checkpoint(seeking.join(best, "station_id", "left_anti"))
        if whole or seeking.isEmpty():
            return found
        width *= 4


def congestion_spread(
    episodes: DataFrame, stations: DataFrame, k: int = 5, lag_minutes: int = 15
) -> DataFrame:
    """How often an episode of a station is followed by one of a near station within the lag.

    ``episodes`` are those of :func:`roadflow.operators.analytics.congestion_episodes`,
    ``stations`` those with windows and a location.  Starts are matched by time bucket: what
    follows within the lag starts in the same bucket or in the next.
    """
    near = reliable_checkpoint(nearest_stations(stations, k))
    starts = reliable_checkpoint(episodes.select("station_id", "episode_start"))
    lag = lag_minutes * 60
    bucket = F.floor(F.unix_seconds("episode_start") / lag)
    own = starts.join(broadcast_if_small(near.select("station_id", "neighbour_id")), "station_id")
    own = own.withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))
    other = starts.select(F.col("station_id").alias("neighbour_id"), F.col("episode_start").alias("next_start"), bucket.alias("bucket"))
    after = F.unix_micros("next_start") - F.unix_micros("episode_start")
    followed = own.join(other, ["neighbour_id", "bucket"]).where((after > 0) & (after <= lag * 1_000_000))
    followed = followed.select("station_id", "neighbour_id", "episode_start").distinct()
    followed = followed.groupBy("station_id", "neighbour_id").agg(F.count(F.lit(1)).alias("followed"))
    counts = starts.groupBy("station_id").agg(F.count(F.lit(1)).alias("episodes"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return near.join(counts, "station_id", "left").join(followed, ["station_id", "neighbour_id"], "left").select(
        "station_id", "neighbour_id", "distance_km", zero("episodes"), zero("followed")
    )


def jam_events(episodes: DataFrame, stations: DataFrame, radius_km: float = 20.0, bucket_minutes: int = 60) -> DataFrame:
    """Episodes of near stations that overlap in time, merged into jams, directly or through others.

    ``episodes`` as in :func:`congestion_spread`, with their end and worst label; ``stations``
    those with a location.  A station without one is only near itself.  Overlapping episodes
    are found by the time buckets that both touch.
    """
    points = _on_sphere(stations)
    near = _pairs_around(points, points, _chord(radius_km) * (1 + 1e-9)).where(F.col("distance_km") <= radius_km)
    itself = episodes.select("station_id", F.col("station_id").alias("neighbour_id")).distinct()
    near = near.select("station_id", "neighbour_id").union(itself)
    stored = reliable_checkpoint(episodes.withColumn("id", F.monotonically_increasing_id()))
    bucket_of = lambda c: F.floor(F.unix_seconds(c) / (bucket_minutes * 60))
    buckets = F.sequence(bucket_of("episode_start"), bucket_of("episode_end"))
    placed = stored.select("station_id", "id", "episode_start", "episode_end", F.explode(buckets).alias("bucket"))
    other = placed.toDF("neighbour_id", "other", "other_start", "other_end", "bucket")
    pairs = placed.join(near, "station_id").join(other, ["neighbour_id", "bucket"]).where("id > other")
    overlap = (F.col("episode_start") < F.col("other_end")) & (F.col("other_start") < F.col("episode_end"))
    # a pair is taken once: in the bucket where its overlap begins
    once = F.col("bucket") == bucket_of(F.greatest("episode_start", "other_start"))
    groups = connected_components(pairs.where(overlap & once).select(F.col("id").alias("a"), F.col("other").alias("b")))
    grouped = stored.join(groups.withColumnRenamed("node", "id"), "id", "left")
    jams = grouped.groupBy(F.coalesce("component", "id").alias("jam")).agg(
        F.min(F.struct("episode_start", "station_id")).alias("first"),
        F.max("episode_end").alias("jam_end"),
        F.countDistinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("episodes"),
        F.max(severity(F.col("worst_state"))).alias("worst"),
    )
    return jams.select(
        F.col("first.station_id").alias("first_station_id"), F.col("first.episode_start").alias("jam_start"), "jam_end",
        "stations", "episodes", state_of_severity(F.col("worst")).alias("worst_state"),
    )


def location_intervals(decoded: DataFrame) -> DataFrame:
    """From when until when each station message was its station's latest one.

    Ordered by publish time, then partition and offset; ``valid_until`` is null for the
    newest.  ``decoded`` are all decoded station messages with partition, offset and timestamp.
    """
    in_order = Window.partitionBy("station_id").orderBy("timestamp", "partition", "offset")
    named = decoded.where("station_id is not null and timestamp is not null")
    return named.select(
        "station_id", "longitude", "latitude", "altitude",
        F.col("timestamp").alias("located_at"), F.lead("timestamp").over(in_order).alias("valid_until"),
    )


def windows_located_as_of(windows: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each window once, with the location its station had published last by the window's start
    (null if none)."""
    places = location_intervals(decoded).withColumnRenamed("station_id", "place_id")
    valid = (F.col("window_start") >= F.col("located_at")) & (
        F.col("valid_until").isNull() | (F.col("window_start") < F.col("valid_until"))
    )
    same = F.col("station_id").cast("string") == F.col("place_id")
    return windows.join(broadcast_if_small(places), same & valid, "left").drop("place_id", "valid_until")


def tile_of(longitude: Column, latitude: Column, zoom: int = MAX_ZOOM) -> tuple[Column, Column]:
    """Web map tile (x, y) of a point at a zoom level."""
    a = F.radians(latitude)
    x = (longitude + 180) / 360
    y = (1 - F.ln(F.tan(a) + 1 / F.cos(a)) / math.pi) / 2
    return tuple(F.floor(v * float(1 << zoom)).cast("int") for v in (x, y))


def congestion_map_tiles(windows: DataFrame, locations: DataFrame) -> DataFrame:
    """Windows per map tile at every zoom level: stations, congested ones, mean speed and the
    colour of the worst label.

    A tile's four children have one more bit in x and y, so all levels follow from the finest
    by dropping bits, and are combined before the shuffle.
    """
    usable = F.col("longitude").between(-180, 180) & (F.col("longitude") < 180) & F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE)
    x, y = tile_of(F.col("longitude"), F.col("latitude"))
    tiles = locations.where(usable).select("station_id", x.alias("x"), y.alias("y"))
    placed = windows.withColumn("station_id", F.col("station_id").cast("string")).join(broadcast_if_small(tiles), "station_id")
    finest = placed.groupBy("window_start", "x", "y").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(is_congested(F.col("congestion_state")).cast("long")).alias("congested"),
        F.sum("avg_speed").alias("speeds"),
        F.count("avg_speed").alias("with_speed"),
        F.max(severity(F.col("congestion_state"))).alias("worst"),
    )
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))))
    up = lambda c: F.expr(f"shiftright({c}, {MAX_ZOOM} - zoom)").alias(c)
    per_tile = levels.select("window_start", "zoom", up("x"), up("y"), "stations", "congested", "speeds", "with_speed", "worst")
    per_tile = per_tile.groupBy("window_start", "zoom", "x", "y").agg(
        *[F.sum(c).alias(c) for c in ("stations", "congested", "speeds", "with_speed")], F.max("worst").alias("worst")
    )
    return per_tile.select(
        "window_start", "zoom", "x", "y", "stations", "congested",
        F.try_divide("speeds", "with_speed").alias("mean_avg_speed"),
        congestion_color(state_of_severity(F.col("worst"))).alias("color"),
    )
