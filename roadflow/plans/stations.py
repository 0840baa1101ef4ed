"""Queries over the station topic and the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import stations as st
from roadflow.plans.windows import CONGESTION_WINDOWS_BATCH_SQL, windows
from roadflow.sources.landed import STATION_MESSAGES, read_landed

DECODED_STATION_COLUMNS = (
    "partition", "offset", "key", "timestamp", "station_id", "longitude", "latitude", "altitude",
)


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed station topic (one row per record)."""
    return read_landed(spark, data_dir, STATION_MESSAGES)


def decoded_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station record decoded, with partition, offset and publish time."""
    return st.decode_station_messages(station_records(spark, data_dir), keep=("partition", "offset", "timestamp"))


def station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored station table's rows: every station message decoded, as
    the station-loading stream appends them (batch equivalent)."""
    return st.station_rows(decoded_stations(spark, data_dir))


def current_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current location per station id, with the version that decided it."""
    return st.current_station_locations(decoded_stations(spark, data_dir))


def decode_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station record decoded, with partition, offset, key and publish time for auditing."""
    return decoded_stations(spark, data_dir).select(*DECODED_STATION_COLUMNS)


def conflicting_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids stored more than once, with how many different locations their rows give."""
    return st.conflicting_station_records(station_table(spark, data_dir))


def current_station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current location per station, newest message wins."""
    return current_locations(spark, data_dir).drop("version")


def unlocated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window station id that cannot be placed on a map: the reason and its window count."""
    return st.unlocated_windows(windows(spark, data_dir), station_table(spark, data_dir))


# Reference SQL (DuckDB) over a view ``station_messages`` of the landed table.

STATION_ROWS_SQL = r"""
SELECT "partition", "offset", "timestamp", decode(key) AS key,
  CASE json_type(j, '$.station_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.station_id')
       WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.station_id')::VARCHAR END AS station_id,
  CASE WHEN json_type(j, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(j, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.altitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.altitude') AS DOUBLE) END AS altitude
FROM (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM station_messages) m
"""

DECODE_STATION_MESSAGES_SQL = f"""
SELECT "partition", "offset", key, "timestamp", station_id, longitude, latitude, altitude
FROM ({STATION_ROWS_SQL}) s
"""

CONFLICTING_STATION_RECORDS_SQL = f"""
SELECT station_id, count(*) AS copies,
       count(DISTINCT coalesce(longitude::VARCHAR, '~') || '|' || coalesce(latitude::VARCHAR, '~')
                      || '|' || coalesce(altitude::VARCHAR, '~')) AS locations
FROM ({STATION_ROWS_SQL}) s WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
"""

CURRENT_STATION_LOCATIONS_SQL = f"""
SELECT station_id, longitude, latitude, altitude, "timestamp" AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({STATION_ROWS_SQL}) s WHERE station_id IS NOT NULL) x
WHERE rn = 1
"""

UNLOCATED_WINDOWS_SQL = f"""
WITH w AS (SELECT CAST(station_id AS VARCHAR) AS station_id, count(*) AS windows
           FROM ({CONGESTION_WINDOWS_BATCH_SQL}) b GROUP BY 1),
s AS (SELECT station_id, bool_or(longitude IS NOT NULL AND latitude IS NOT NULL) AS usable
      FROM ({STATION_ROWS_SQL}) r WHERE station_id IS NOT NULL GROUP BY 1)
SELECT w.station_id, CASE WHEN s.usable IS NULL THEN 'no_station' ELSE 'no_coordinates' END AS reason, w.windows
FROM w LEFT JOIN s ON w.station_id = s.station_id
WHERE s.usable IS NULL OR NOT s.usable
"""
