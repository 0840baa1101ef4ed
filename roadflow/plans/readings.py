"""Queries over the readings topic: decoding, cleaning and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.times import parse_iso_instant
from roadflow.operators import quality, readings as rd
from roadflow.session import run_dir
from roadflow.sources.landed import READINGS, read_landed
from roadflow.sources.topics import Topic, write_messages

DECODED_COLUMNS = (
    "partition", "offset", "key", "event_time", "station_id", "entry_id",
    "station_id_sensor_value", "sensor_name", "sensor_short_name", "unit", "value",
)
CLEAN_COLUMNS = (
    "partition", "offset", "station_id", "entry_id", "sensor_name", "sensor_short_name",
    "value", "event_time", "ts",
)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed readings topic (one row per record)."""
    return read_landed(spark, data_dir, READINGS)


def decoded(spark: SparkSession, data_dir: str, keep=rd.RECORD_ID) -> DataFrame:
    """Every reading record decoded, with the kept record columns."""
    return rd.decode_reading_messages(records(spark, data_dir), keep)


def clean(spark: SparkSession, data_dir: str, keep=rd.RECORD_ID) -> DataFrame:
    """Clean readings with ``ts`` and the kept record columns."""
    return rd.clean_readings(decoded(spark, data_dir, keep))


def decode_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading record decoded into the eight reading fields."""
    return decoded(spark, data_dir).select(*DECODED_COLUMNS)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's event time text and the instant it names (or null)."""
    return decoded(spark, data_dir).select(
        "partition", "offset", "event_time", parse_iso_instant(F.col("event_time")).alias("ts")
    )


def filter_speed_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids (partition, offset) of readings whose unit is exactly km/h."""
    return rd.filter_speed_unit(decoded(spark, data_dir)).select("partition", "offset")


def filter_valid_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids of readings with a usable speed value (not null, not NaN, 0 <= v < 150)."""
    return rd.filter_valid_speed(decoded(spark, data_dir)).select("partition", "offset")


def filter_station_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids of readings whose parent station id equals the sensor's own."""
    return rd.filter_station_consistency(decoded(spark, data_dir)).select("partition", "offset")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the congestion job uses: km/h, valid speed, consistent ids."""
    return clean(spark, data_dir).select(*CLEAN_COLUMNS)


def encode_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode decoded readings as keyed messages and publish them to a
    message folder; returns the messages with their source record ids."""
    messages = rd.encode_reading_messages(decoded(spark, data_dir))
    folder = run_dir(spark, "reading_messages")
    write_messages(messages, Topic(folder))
    return messages


def cleaning_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded station id: records, how many each cleaning rule removed, kept and kept without a time."""
    return rd.cleaning_drop_report(decoded(spark, data_dir))


def message_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable reading records into their own table."""
    failures = rd.message_decode_failures(records(spark, data_dir))
    path = run_dir(spark, "reading_quarantine")
    failures.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sensor_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station sensor: messages sent, dropped by each cleaning rule, kept."""
    return rd.sensor_reporting_rate(decoded(spark, data_dir))


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than once with byte-identical key and value, with first and last publish time."""
    return quality.repeated_messages(records(spark, data_dir))


def publish_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how far behind (or ahead of) their measurement time clean readings were published."""
    return quality.publish_lag_report(clean(spark, data_dir, keep=("partition", "offset", "timestamp")))


def stale_sensors(spark: SparkSession, data_dir: str, threshold_minutes: int = 15) -> DataFrame:
    """Per station sensor: newest measurement, newest publish time and whether the gap exceeds the threshold."""
    return quality.stale_sensors(
        clean(spark, data_dir, keep=("partition", "offset", "timestamp")), threshold_minutes
    )


# Reference SQL (DuckDB) for the reading queries, over a view ``tms_readings``
# of the landed table.  Tests compare the Spark queries with it.

DECODED_READINGS_SQL = r"""
SELECT "partition", "offset", "timestamp", decode(key) AS key,
  CASE json_type(j, '$.event_time') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_time')
       WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_time')::VARCHAR END AS event_time,
  CASE WHEN json_type(j, '$.station_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.station_id') AS INTEGER) END AS station_id,
  CASE WHEN json_type(j, '$.entry_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.entry_id') AS INTEGER) END AS entry_id,
  CASE WHEN json_type(j, '$.station_id_sensor_value') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.station_id_sensor_value') AS INTEGER) END AS station_id_sensor_value,
  CASE json_type(j, '$.sensor_name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.sensor_name')
       WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.sensor_name')::VARCHAR END AS sensor_name,
  CASE json_type(j, '$.sensor_short_name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.sensor_short_name')
       WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.sensor_short_name')::VARCHAR END AS sensor_short_name,
  CASE json_type(j, '$.unit') WHEN 'VARCHAR' THEN json_extract_string(j, '$.unit')
       WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.unit')::VARCHAR END AS unit,
  CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.value') AS DOUBLE) END AS value,
  j IS NULL AS unparsable, j AS payload
FROM (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM tms_readings) r
"""

PARSED_EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(trim(event_time, E' \t\n\r'),
       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
     THEN TRY_CAST(CASE WHEN regexp_matches(trim(event_time, E' \t\n\r'), '(Z|[+-]\d{2}:\d{2})$')
                        THEN trim(event_time, E' \t\n\r')
                        ELSE trim(event_time, E' \t\n\r') || 'Z' END AS TIMESTAMPTZ) END
"""

DECODE_READING_MESSAGES_SQL = f"""
SELECT "partition", "offset", key, event_time, station_id, entry_id, station_id_sensor_value,
       sensor_name, sensor_short_name, unit, value
FROM ({DECODED_READINGS_SQL}) d
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT "partition", "offset", event_time, {PARSED_EVENT_TIME_SQL} AS ts FROM ({DECODED_READINGS_SQL}) d
"""

FILTER_SPEED_UNIT_SQL = f"""
SELECT "partition", "offset" FROM ({DECODED_READINGS_SQL}) d WHERE unit = 'km/h'
"""

FILTER_VALID_SPEED_SQL = f"""
SELECT "partition", "offset" FROM ({DECODED_READINGS_SQL}) d
WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND value < 150
"""

FILTER_STATION_CONSISTENCY_SQL = f"""
SELECT "partition", "offset" FROM ({DECODED_READINGS_SQL}) d WHERE station_id = station_id_sensor_value
"""

CLEAN_READINGS_ALL_SQL = f"""
SELECT *, {PARSED_EVENT_TIME_SQL} AS ts FROM ({DECODED_READINGS_SQL}) d
WHERE unit = 'km/h' AND value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND value < 150
  AND station_id = station_id_sensor_value
"""

CLEAN_READINGS_SQL = f"""
SELECT "partition", "offset", station_id, entry_id, sensor_name, sensor_short_name, value, event_time, ts
FROM ({CLEAN_READINGS_ALL_SQL}) c
"""

CLEANING_DROP_REPORT_SQL = f"""
SELECT station_id, count(*) AS records,
  count(*) FILTER (WHERE r = 1) AS dropped_unit, count(*) FILTER (WHERE r = 2) AS dropped_value,
  count(*) FILTER (WHERE r = 3) AS dropped_station, count(*) FILTER (WHERE r = 0) AS kept,
  count(*) FILTER (WHERE r = 0 AND ts IS NULL) AS kept_without_time
FROM (
  SELECT station_id, {PARSED_EVENT_TIME_SQL} AS ts,
    CASE WHEN coalesce(unit = 'km/h', false) = false THEN 1
         WHEN NOT coalesce(value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND value < 150, false) THEN 2
         WHEN NOT coalesce(station_id = station_id_sensor_value, false) THEN 3
         ELSE 0 END AS r
  FROM ({DECODED_READINGS_SQL}) d) x
GROUP BY station_id
"""

REPEATED_MEASUREMENTS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS copies,
       min("timestamp") AS first_published, max("timestamp") AS last_published
FROM tms_readings GROUP BY key, value HAVING count(*) > 1
"""

PUBLISH_LAG_REPORT_SQL = f"""
SELECT station_id, count(*) AS readings, count(*) FILTER (WHERE lag > 60) AS late_1min,
       count(*) FILTER (WHERE lag > 300) AS late_5min, count(*) FILTER (WHERE lag < 0) AS future,
       max(lag) AS max_lag_seconds, min(lag) AS min_lag_seconds
FROM (SELECT station_id, trunc((epoch_us("timestamp") - epoch_us(ts)) / 1000000)::BIGINT AS lag
      FROM ({CLEAN_READINGS_ALL_SQL}) c WHERE ts IS NOT NULL) x
GROUP BY station_id
"""

STALE_SENSORS_SQL = f"""
SELECT station_id, entry_id, max(ts) AS last_measured, max("timestamp") AS last_published,
       epoch_us(max("timestamp")) - epoch_us(max(ts)) > 15 * 60 * 1000000 AS stale
FROM ({CLEAN_READINGS_ALL_SQL}) c WHERE ts IS NOT NULL AND entry_id IS NOT NULL
GROUP BY station_id, entry_id
"""

MESSAGE_DECODE_FAILURES_SQL = f"""
SELECT * FROM (
  SELECT r."partition", r."offset", r.key, r.value,
    CASE WHEN d.payload IS NULL THEN 'unparsable'
         WHEN coalesce(json_type(d.payload, '$.station_id') <> 'NULL' AND d.station_id IS NULL, false)
           OR coalesce(json_type(d.payload, '$.entry_id') <> 'NULL' AND d.entry_id IS NULL, false)
           OR coalesce(json_type(d.payload, '$.station_id_sensor_value') <> 'NULL'
                       AND d.station_id_sensor_value IS NULL, false)
           OR coalesce(json_type(d.payload, '$.value') <> 'NULL' AND d.value IS NULL, false) THEN 'wrong_type'
         WHEN NOT (json_keys(d.payload) @> ['event_time', 'station_id', 'entry_id', 'station_id_sensor_value',
                                            'sensor_name', 'sensor_short_name', 'unit', 'value'])
           THEN 'missing_field'
    END AS reason
  FROM tms_readings r JOIN ({DECODED_READINGS_SQL}) d ON r."partition" = d."partition" AND r."offset" = d."offset") x
WHERE reason IS NOT NULL
"""

SENSOR_REPORTING_RATE_SQL = f"""
SELECT station_id, entry_id, count(*) AS records,
  count(*) FILTER (WHERE r = 1) AS dropped_unit, count(*) FILTER (WHERE r = 2) AS dropped_value,
  count(*) FILTER (WHERE r = 3) AS dropped_station, count(*) FILTER (WHERE r = 0) AS kept,
  count(*) FILTER (WHERE r = 0) / count(*) AS kept_share
FROM (
  SELECT station_id, entry_id,
    CASE WHEN coalesce(unit = 'km/h', false) = false THEN 1
         WHEN NOT coalesce(value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND value < 150, false) THEN 2
         WHEN NOT coalesce(station_id = station_id_sensor_value, false) THEN 3
         ELSE 0 END AS r
  FROM ({DECODED_READINGS_SQL}) d) x
GROUP BY station_id, entry_id
"""
