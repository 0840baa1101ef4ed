"""Queries over longer stretches of time: periods, drifting sensors and time lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import analytics as an
from roadflow.operators import sensors, summaries
from roadflow.plans.readings import CLEAN_READINGS_ALL_SQL, DECODED_READINGS_SQL, PARSE_EVENT_TIME_SQL, clean, decoded
from roadflow.plans.reports import STATION_RUSH_HOUR_DELAY_SQL, station_rush_hour_delay
from roadflow.session import run_dir


def station_speed_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed statistics for the last hour, six hours and day at every hour, from stored summaries."""
    path = run_dir(spark, "hourly_summaries")
    summaries.write_summaries(summaries.hourly_summaries(clean(spark, data_dir)), path)
    return summaries.speed_by_period(summaries.read_summaries(spark, path))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed sensors that began to read too high or too low against the others of their station."""
    return sensors.sensor_drift(sensors.sensor_deviations(clean(spark, data_dir)))


def vehicle_hours_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour, the vehicle-hours lost to slow traffic."""
    return an.vehicle_hours_lost(decoded(spark, data_dir), station_rush_hour_delay(spark, data_dir))


# Reference SQL (DuckDB).

SENSOR_DRIFT_SQL = f"""
WITH c AS (SELECT station_id, entry_id, date_trunc('minute', ts) AS minute, sum(value) AS total, count(*) AS n
           FROM ({CLEAN_READINGS_ALL_SQL}) r WHERE ts IS NOT NULL AND entry_id IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT a.station_id, a.entry_id, a.minute, any_value(a.total / a.n) - sum(b.total) / sum(b.n) AS deviation
      FROM c a JOIN c b ON a.station_id = b.station_id AND a.minute = b.minute AND a.entry_id <> b.entry_id GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER w AS k, lead(minute) OVER w AS next_minute, count(*) OVER (PARTITION BY station_id, entry_id) AS n
      FROM d WINDOW w AS (PARTITION BY station_id, entry_id ORDER BY minute)),
s AS (SELECT a.station_id, a.entry_id, a.k, a.n, a.next_minute,
        avg(b.deviation) FILTER (WHERE b.k > a.k) - avg(b.deviation) FILTER (WHERE b.k <= a.k) AS shift,
        sqrt((a.k * var_pop(b.deviation) FILTER (WHERE b.k <= a.k)
              + (a.n - a.k) * var_pop(b.deviation) FILTER (WHERE b.k > a.k)) / a.n) AS noise
      FROM k a JOIN k b USING (station_id, entry_id) WHERE a.k >= 10 AND a.n - a.k >= 10 GROUP BY 1, 2, 3, 4, 5),
t AS (SELECT *, abs(shift) * sqrt(k * (n - k) / n) AS score FROM s),
b AS (SELECT * FROM (SELECT *, max(score) OVER (PARTITION BY station_id, entry_id) AS top FROM t) x WHERE score >= top - 1e-9
      QUALIFY row_number() OVER (PARTITION BY station_id, entry_id ORDER BY k) = 1)
SELECT e.station_id, e.entry_id, coalesce(p.points, 0) AS points, b.next_minute AS changed_at, b.shift,
       coalesce(abs(b.shift) >= 5 AND b.score >= 6 * b.noise, false) AS drifted
FROM (SELECT DISTINCT station_id, entry_id FROM c) e
LEFT JOIN (SELECT station_id, entry_id, count(*) AS points FROM d GROUP BY 1, 2) p USING (station_id, entry_id)
LEFT JOIN b USING (station_id, entry_id)
"""

VEHICLE_HOURS_LOST_SQL = f"""
WITH v AS (SELECT station_id, date_trunc('hour', ts) AS hour, avg(value) AS speed
           FROM ({CLEAN_READINGS_ALL_SQL}) c WHERE ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT station_id, hour, sum(flow) AS flow
      FROM (SELECT d.station_id, date_trunc('hour', t.ts) AS hour, d.entry_id, avg(d.value) AS flow
            FROM ({DECODED_READINGS_SQL}) d JOIN ({PARSE_EVENT_TIME_SQL}) t USING ("partition", "offset")
            WHERE d.unit = 'veh/h' AND isfinite(d.value) AND d.value >= 0 AND d.station_id = d.station_id_sensor_value
              AND d.entry_id IS NOT NULL AND t.ts IS NOT NULL GROUP BY 1, 2, 3) s
      GROUP BY 1, 2)
SELECT v.station_id, v.hour, v.speed, f.flow, r.free_speed, r.length_m,
  CASE WHEN f.flow IS NULL OR r.length_m IS NULL OR r.free_speed IS NULL OR v.speed = 0 THEN NULL
       WHEN v.speed >= r.free_speed THEN 0
       ELSE f.flow * (r.length_m / 1000.0) * (1 / v.speed - 1 / r.free_speed) END AS lost_vehicle_hours
FROM v LEFT JOIN f USING (station_id, hour) LEFT JOIN ({STATION_RUSH_HOUR_DELAY_SQL}) r USING (station_id)
"""
