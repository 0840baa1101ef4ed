"""Reporting queries over windows and clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import analytics as an
from roadflow.operators import timeseries as tsr
from roadflow.plans.readings import CLEAN_READINGS_ALL_SQL, clean
from roadflow.plans.stations import CURRENT_STATION_LOCATIONS_SQL, current_locations
from roadflow.plans.windows import CONGESTION_WINDOWS_BATCH_SQL, WINDOW_CONTRIBUTIONS_SQL, windows
from roadflow.session import reliable_checkpoint
from roadflow.sources.landed import STATION_SEGMENTS, STATION_SENSORS, read_landed


def station_congestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: windows per label, lowest mean speed and highest count over the history."""
    return an.station_congestion_summary(windows(spark, data_dir))


def hourly_congestion_profile(spark: SparkSession, data_dir: str, zone: str = "Europe/Helsinki") -> DataFrame:
    """Per station and local hour: windows, congested share and mean of the window speeds."""
    return an.hourly_congestion_profile(windows(spark, data_dir), zone)


def top_congested_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k stations with the most congested windows, ranked, with their current location."""
    return an.top_congested_stations(windows(spark, data_dir), current_locations(spark, data_dir), k)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive congested windows per station, with start, end, length and worst label."""
    return an.congestion_episodes(windows(spark, data_dir))


def congestion_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label follows each label between a station's windows one minute apart."""
    return an.congestion_state_transitions(reliable_checkpoint(windows(spark, data_dir)))


def regional_congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of located stations aggregated per window onto a longitude-latitude grid."""
    return an.regional_congestion_grid(windows(spark, data_dir), current_locations(spark, data_dir))


def congestion_onset_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where a station turns congested from free-flowing 5 minutes earlier."""
    return an.congestion_onsets(reliable_checkpoint(windows(spark, data_dir)))


def travel_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's travel time index against its station's free-flow speed."""
    return an.travel_time_index(reliable_checkpoint(windows(spark, data_dir)))


def station_rush_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the extra minutes its road segment takes in congested windows."""
    return an.rush_hour_delay(windows(spark, data_dir), read_landed(spark, data_dir, STATION_SEGMENTS))


def station_direction_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled congestion windows for each travel direction of a station."""
    profiles = an.direction_profiles(clean(spark, data_dir), read_landed(spark, data_dir, STATION_SENSORS))
    return profiles.select(
        "window_start", "window_end", "station_id", "direction", "vehicle_count", "avg_speed", "congestion_state"
    )


def station_speed_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC minute with clean readings: counts and mean speed."""
    return tsr.station_speed_minutely(clean(spark, data_dir))


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 85th percentile speed per station and UTC hour."""
    return tsr.speed_percentiles(clean(spark, data_dir))


def active_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct stations with clean readings per UTC minute."""
    return tsr.active_stations(clean(spark, data_dir))


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of whole minutes without clean readings inside each station's reporting span."""
    return tsr.coverage_gaps(tsr.station_speed_minutely(clean(spark, data_dir)))


def forward_filled_station_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular per-minute speed series per station, gaps filled from the last known minute."""
    return tsr.forward_filled_speed(reliable_checkpoint(tsr.station_speed_minutely(clean(spark, data_dir))))


# Reference SQL (DuckDB).

STATION_CONGESTION_SUMMARY_SQL = f"""
SELECT station_id, count(*) AS windows,
  count(*) FILTER (WHERE congestion_state = 'Full stop') AS full_stop,
  count(*) FILTER (WHERE congestion_state = 'Heavy traffic') AS heavy,
  count(*) FILTER (WHERE congestion_state = 'Slightly congested') AS slight,
  count(*) FILTER (WHERE congestion_state = 'Not congested') AS free,
  min(avg_speed) AS min_avg_speed, max(vehicle_count) AS max_vehicle_count
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w GROUP BY station_id
"""

HOURLY_CONGESTION_PROFILE_SQL = f"""
SELECT station_id, hour, count(*) AS windows,
  count(*) FILTER (WHERE congestion_state <> 'Not congested') AS congested,
  count(*) FILTER (WHERE congestion_state <> 'Not congested') / count(*) AS congested_share,
  avg(avg_speed) AS mean_avg_speed
FROM (SELECT *, hour(timezone('Europe/Helsinki', window_start))::INTEGER AS hour
      FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w) x
GROUP BY station_id, hour
"""

TOP_CONGESTED_STATIONS_SQL = f"""
SELECT rank::INTEGER AS rank, c.station_id, congested, l.longitude, l.latitude FROM (
  SELECT station_id, congested, row_number() OVER (ORDER BY congested DESC, station_id) AS rank FROM (
    SELECT station_id, count(*) FILTER (WHERE congestion_state <> 'Not congested') AS congested
    FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w GROUP BY station_id) s
  WHERE congested > 0) c
LEFT JOIN ({CURRENT_STATION_LOCATIONS_SQL}) l ON CAST(c.station_id AS VARCHAR) = l.station_id
WHERE rank <= 20
"""

CONGESTION_EPISODES_SQL = f"""
SELECT station_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
  CASE max(CASE congestion_state WHEN 'Full stop' THEN 3 WHEN 'Heavy traffic' THEN 2
                WHEN 'Slightly congested' THEN 1 ELSE 0 END)
       WHEN 3 THEN 'Full stop' WHEN 2 THEN 'Heavy traffic' WHEN 1 THEN 'Slightly congested'
       ELSE 'Not congested' END AS worst_state
FROM (SELECT *, epoch_us(window_start) // 60000000
               - row_number() OVER (PARTITION BY station_id ORDER BY window_start) AS island
      FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w WHERE congestion_state <> 'Not congested') x
GROUP BY station_id, island
"""

CONGESTION_STATE_TRANSITIONS_SQL = f"""
WITH w AS ({CONGESTION_WINDOWS_BATCH_SQL}),
t AS (SELECT a.congestion_state AS from_state, b.congestion_state AS to_state, count(*) AS transitions
      FROM w a JOIN w b ON a.station_id = b.station_id AND b.window_start = a.window_start + INTERVAL 1 MINUTE
      GROUP BY 1, 2)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_state) AS share FROM t
"""

REGIONAL_CONGESTION_GRID_SQL = f"""
SELECT window_start, floor(l.longitude / 0.5) * 0.5 AS cell_lon, floor(l.latitude / 0.25) * 0.25 AS cell_lat,
  count(*) AS stations, count(*) FILTER (WHERE congestion_state <> 'Not congested') AS congested,
  avg(avg_speed) AS mean_avg_speed
FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w
JOIN ({CURRENT_STATION_LOCATIONS_SQL}) l ON CAST(w.station_id AS VARCHAR) = l.station_id
WHERE l.longitude IS NOT NULL AND l.latitude IS NOT NULL
GROUP BY 1, 2, 3
"""

STATION_SPEED_MINUTELY_SQL = f"""
SELECT station_id, date_trunc('minute', ts) AS minute, count(*) AS readings,
       count(entry_id) AS readings_with_sensor, avg(value) AS mean_speed
FROM ({CLEAN_READINGS_ALL_SQL}) c WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STATION_COVERAGE_GAPS_SQL = f"""
SELECT station_id, minute + INTERVAL 1 MINUTE AS gap_start, next_minute AS gap_end,
       (epoch_us(next_minute) - epoch_us(minute)) // 60000000 - 1 AS minutes
FROM (SELECT station_id, minute, lead(minute) OVER (PARTITION BY station_id ORDER BY minute) AS next_minute
      FROM ({STATION_SPEED_MINUTELY_SQL}) m) x
WHERE next_minute > minute + INTERVAL 1 MINUTE
"""

FORWARD_FILLED_STATION_SPEED_SQL = f"""
WITH m AS ({STATION_SPEED_MINUTELY_SQL}),
g AS (SELECT station_id, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
      FROM m GROUP BY station_id)
SELECT g.station_id, g.minute,
       coalesce(m.mean_speed, (SELECT p.mean_speed FROM m p WHERE p.station_id = g.station_id AND p.minute < g.minute
                               ORDER BY p.minute DESC LIMIT 1)) AS mean_speed,
       m.minute IS NULL AS filled
FROM g LEFT JOIN m ON g.station_id = m.station_id AND g.minute = m.minute
"""

CONGESTION_ONSET_ALERTS_SQL = f"""
WITH w AS ({CONGESTION_WINDOWS_BATCH_SQL})
SELECT b.station_id, b.window_start, a.congestion_state AS from_state, a.avg_speed AS speed_before,
       b.congestion_state AS to_state, b.avg_speed AS speed_now, a.avg_speed - b.avg_speed AS speed_drop
FROM w a JOIN w b ON a.station_id = b.station_id AND b.window_start = a.window_start + INTERVAL 5 MINUTE
WHERE a.congestion_state = 'Not congested' AND b.congestion_state <> 'Not congested'
"""

TRAVEL_TIME_INDEX_SQL = f"""
WITH w AS ({CONGESTION_WINDOWS_BATCH_SQL}),
f AS (SELECT station_id, avg(avg_speed) AS free_flow_speed FROM w
      WHERE congestion_state = 'Not congested' GROUP BY station_id)
SELECT w.window_start, w.station_id, w.avg_speed, f.free_flow_speed,
       CASE WHEN w.avg_speed > 0 THEN f.free_flow_speed / w.avg_speed END AS travel_time_index
FROM w LEFT JOIN f ON w.station_id = f.station_id
"""

STATION_RUSH_HOUR_DELAY_SQL = f"""
SELECT station_id, length_m, congested_speed, free_speed,
       60 * (length_m / 1000.0) * (1 / nullif(congested_speed, 0) - 1 / nullif(free_speed, 0)) AS delay_minutes
FROM (SELECT station_id, avg(avg_speed) FILTER (congestion_state <> 'Not congested') AS congested_speed,
             avg(avg_speed) FILTER (congestion_state = 'Not congested') AS free_speed
      FROM ({CONGESTION_WINDOWS_BATCH_SQL}) w GROUP BY 1) v
LEFT JOIN (SELECT station_id, min(length_m) AS length_m FROM station_segments GROUP BY 1) s USING (station_id)
"""

STATION_DIRECTION_PROFILES_SQL = f"""
SELECT window_start, window_end, station_id, direction, vehicle_count, avg_speed,
  CASE WHEN avg_speed <= 5 AND vehicle_count > 100 THEN 'Full stop'
       WHEN (avg_speed > 5 AND avg_speed <= 15) OR (vehicle_count > 50 AND vehicle_count <= 100) THEN 'Heavy traffic'
       WHEN (avg_speed > 15 AND avg_speed <= 35) OR (vehicle_count > 20 AND vehicle_count <= 50) THEN 'Slightly congested'
       ELSE 'Not congested' END AS congestion_state
FROM (SELECT window_start, window_end, c.station_id, direction, count(*) AS vehicle_count, avg(value) AS avg_speed
      FROM ({WINDOW_CONTRIBUTIONS_SQL}) c
      JOIN (SELECT station_id, sensor_id, min(direction) AS direction FROM station_sensors GROUP BY 1, 2) s
        ON s.station_id = c.station_id AND s.sensor_id = c.entry_id
      WHERE direction IS NOT NULL GROUP BY 1, 2, 3, 4) a
"""
