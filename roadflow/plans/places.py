"""Queries about congestion in space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import places as pl
from roadflow.operators.analytics import congestion_episodes
from roadflow.plans.reports import CONGESTION_EPISODES_SQL
from roadflow.plans.stations import CURRENT_STATION_LOCATIONS_SQL, STATION_ROWS_SQL, current_locations, decoded_stations
from roadflow.plans.windows import CONGESTION_WINDOWS_BATCH_SQL, windows
from roadflow.session import reliable_checkpoint


def _located(stored: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of these windows that have a location."""
    located = current_locations(spark, data_dir).where(pl.finite(F.col("longitude")) & pl.finite(F.col("latitude")))
    ids = stored.select("station_id").distinct().withColumn("key", F.col("station_id").cast("string"))
    return ids.join(located.withColumnRenamed("station_id", "key"), "key").select("station_id", "longitude", "latitude")


def congestion_spread(spark: SparkSession, data_dir: str, k: int = 5, lag_minutes: int = 15) -> DataFrame:
    """Per station and each of its nearest neighbours, how many of its congestion episodes are
    soon followed by one of the neighbour."""
    stored = reliable_checkpoint(windows(spark, data_dir))
    return pl.congestion_spread(congestion_episodes(stored), _located(stored, spark, data_dir), k, lag_minutes)


def jam_events(spark: SparkSession, data_dir: str, radius_km: float = 20.0) -> DataFrame:
    """Jams: overlapping congestion episodes of nearby stations as one event with its extent."""
    stored = reliable_checkpoint(windows(spark, data_dir))
    return pl.jam_events(congestion_episodes(stored), _located(stored, spark, data_dir), radius_km)


def windows_located_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each congestion window where its station stood at that time."""
    placed = pl.windows_located_as_of(windows(spark, data_dir), decoded_stations(spark, data_dir).drop("key"))
    return placed.select(
        "window_start", "station_id", "avg_speed", "congestion_state", "longitude", "latitude", "altitude", "located_at"
    )


def congestion_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion per window and map tile at every zoom level."""
    return pl.congestion_map_tiles(windows(spark, data_dir), current_locations(spark, data_dir))


# Reference SQL (DuckDB).

CONGESTION_SPREAD_SQL = f"""
WITH e AS ({CONGESTION_EPISODES_SQL}),
s AS (SELECT w.station_id, radians(longitude) AS lon, radians(latitude) AS lat
      FROM (SELECT DISTINCT station_id FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b) w
      JOIN ({CURRENT_STATION_LOCATIONS_SQL}) l ON CAST(w.station_id AS VARCHAR) = l.station_id
      WHERE isfinite(longitude) AND isfinite(latitude)),
p AS (SELECT a.station_id, b.station_id AS neighbour_id,
             2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                                  + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_km
      FROM s a JOIN s b ON a.station_id <> b.station_id),
n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) AS rank FROM p)
SELECT station_id, neighbour_id, distance_km,
  (SELECT count(*) FROM e WHERE e.station_id = n.station_id) AS episodes,
  (SELECT count(*) FROM e WHERE e.station_id = n.station_id AND EXISTS (
     SELECT 1 FROM e f WHERE f.station_id = n.neighbour_id AND f.episode_start > e.episode_start
                         AND f.episode_start <= e.episode_start + INTERVAL 15 MINUTE)) AS followed
FROM n WHERE rank <= 5
"""

JAM_EVENTS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY e.station_id, e.episode_start) AS id, e.*, isfinite(longitude) AND isfinite(latitude) AS located,
         radians(longitude) AS lon, radians(latitude) AS lat
  FROM ({CONGESTION_EPISODES_SQL}) e
  LEFT JOIN ({CURRENT_STATION_LOCATIONS_SQL}) l ON CAST(e.station_id AS VARCHAR) = l.station_id),
links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM e a JOIN e b
    ON a.episode_start < b.episode_end AND b.episode_start < a.episode_end
   AND (a.station_id = b.station_id OR a.located AND b.located
        AND 2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                                 + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 20)),
reached(id, other) AS (SELECT a, b FROM links UNION SELECT reached.id, b FROM reached JOIN links ON other = a),
j AS (SELECT id, min(other) AS jam FROM reached GROUP BY id)
SELECT arg_min(station_id, (episode_start, station_id)) AS first_station_id, min(episode_start) AS jam_start, max(episode_end) AS jam_end,
  count(DISTINCT station_id) AS stations, count(*) AS episodes,
  CASE max(CASE worst_state WHEN 'Full stop' THEN 3 WHEN 'Heavy traffic' THEN 2 WHEN 'Slightly congested' THEN 1 ELSE 0 END)
       WHEN 3 THEN 'Full stop' WHEN 2 THEN 'Heavy traffic' WHEN 1 THEN 'Slightly congested' ELSE 'Not congested' END AS worst_state
FROM e JOIN j USING (id) GROUP BY jam
"""

WINDOWS_LOCATED_AS_OF_SQL = f"""
WITH w AS ({CONGESTION_WINDOWS_BATCH_SQL}),
m AS (SELECT w.window_start, w.station_id, s.longitude, s.latitude, s.altitude, s."timestamp" AS located_at,
             row_number() OVER (PARTITION BY w.window_start, w.station_id
                                ORDER BY s."timestamp" DESC, s."partition" DESC, s."offset" DESC) AS rank
      FROM w JOIN ({STATION_ROWS_SQL}) s
        ON CAST(w.station_id AS VARCHAR) = s.station_id AND s."timestamp" <= w.window_start)
SELECT w.window_start, w.station_id, avg_speed, congestion_state, longitude, latitude, altitude, located_at
FROM w LEFT JOIN (SELECT * FROM m WHERE rank = 1) l USING (window_start, station_id)
"""

CONGESTION_MAP_TILES_SQL = f"""
WITH l AS (
  SELECT station_id, zoom::INTEGER AS zoom, floor((longitude + 180) / 360 * pow(2, zoom))::INTEGER AS x,
         floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * pow(2, zoom))::INTEGER AS y
  FROM ({CURRENT_STATION_LOCATIONS_SQL}) c, range(20) z(zoom)
  WHERE longitude >= -180 AND longitude < 180 AND latitude BETWEEN -85 AND 85)
SELECT window_start, zoom, x, y, count(*) AS stations,
  count(*) FILTER (WHERE congestion_state <> 'Not congested') AS congested, avg(avg_speed) AS mean_avg_speed,
  CASE WHEN bool_or(congestion_state = 'Full stop') THEN 'black' WHEN bool_or(congestion_state = 'Heavy traffic') THEN 'red'
       WHEN bool_or(congestion_state = 'Slightly congested') THEN 'yellow' ELSE 'green' END AS color
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w JOIN l ON CAST(w.station_id AS VARCHAR) = l.station_id
GROUP BY 1, 2, 3, 4
"""
