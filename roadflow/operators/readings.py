"""Decoding and cleaning of reading messages.

A reading message is one sensor value: ``key`` is the parent station id as
text and ``value`` a JSON object with the eight reading fields.  Cleaning keeps
speed readings (unit exactly ``km/h``) with a usable value whose parent station
id equals the id the sensor itself reports, and parses the event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.messages import (
    encode_reading,
    parse_payload,
    payload_text,
    reading_decode_problem,
)
from roadflow.functions.times import parse_iso_instant
from roadflow.schemas import READING_FIELDS, READING_PAYLOAD

SPEED_UNIT = "km/h"
MIN_SPEED = 0.0
MAX_SPEED = 150.0  # exclusive

RECORD_ID = ("partition", "offset")


def decode_reading_messages(records: DataFrame, keep=RECORD_ID) -> DataFrame:
    """One row per topic record: the kept record columns, ``key`` as text and
    the eight decoded reading fields.

    The payload is parsed once per record: it is expanded through a generator,
    so filters on decoded fields are not pushed below it (which would parse the
    payload again for every filter).  Undecodable payloads keep their row, with
    null fields.
    """
    parsed = parse_payload(payload_text(F.col("value")), READING_PAYLOAD)
    return records.select(
        *[F.col(c) for c in keep],
        F.col("key").cast("string").alias("key"),
        F.inline(F.array(parsed)),
    )


def coerce_value(readings: DataFrame, col: str = "value") -> DataFrame:
    """Make ``value`` a double; text that is not a number becomes null.

    Decoded payloads already carry a double, so this only matters for inputs
    that hold the value as text (for example CSV exports)."""
    return readings.withColumn(col, F.col(col).try_cast("double"))


def with_event_time(readings: DataFrame, out: str = "ts") -> DataFrame:
    """Add the parsed event time (null unless strict ISO-8601)."""
    return readings.withColumn(out, parse_iso_instant(F.col("event_time")))


def is_speed_unit(unit: Column, expected: str = SPEED_UNIT) -> Column:
    """Unit is exactly ``km/h``: case and white space matter; null fails."""
    return F.coalesce(unit == F.lit(expected), F.lit(False))


def is_valid_speed(value: Column, lo: float = MIN_SPEED, hi: float = MAX_SPEED) -> Column:
    """Value is not null, not NaN, at least ``lo`` and below ``hi``."""
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & (value >= lo) & (value < hi), F.lit(False))


def is_station_consistent(station_id: Column, sensor_station_id: Column) -> Column:
    """Both ids present and equal (null never equals null here)."""
    return F.coalesce(station_id == sensor_station_id, F.lit(False))


def filter_speed_unit(readings: DataFrame, unit: str = SPEED_UNIT) -> DataFrame:
    """Keep readings whose unit is exactly ``unit`` (default ``km/h``)."""
    return readings.where(is_speed_unit(F.col("unit"), unit))


def filter_valid_speed(readings: DataFrame, lo: float = MIN_SPEED, hi: float = MAX_SPEED) -> DataFrame:
    """Keep readings with a usable value: not null, not NaN, in ``[lo, hi)``."""
    return readings.where(is_valid_speed(F.col("value"), lo, hi))


def filter_station_consistency(readings: DataFrame) -> DataFrame:
    """Keep readings whose parent station id equals the sensor's own (both present)."""
    return readings.where(is_station_consistent(F.col("station_id"), F.col("station_id_sensor_value")))


def is_clean(unit: str = SPEED_UNIT, lo: float = MIN_SPEED, hi: float = MAX_SPEED) -> Column:
    """The three cleaning rules as one predicate over decoded columns."""
    return (
        is_speed_unit(F.col("unit"), unit)
        & is_valid_speed(F.col("value"), lo, hi)
        & is_station_consistent(F.col("station_id"), F.col("station_id_sensor_value"))
    )


def clean_readings(
    decoded: DataFrame, unit: str = SPEED_UNIT, lo: float = MIN_SPEED, hi: float = MAX_SPEED
) -> DataFrame:
    """Keep clean readings and add their event time ``ts``.

    Readings without a valid time are kept (they join no window later); nothing
    is deduplicated, and stale or future-dated readings stay.
    """
    return with_event_time(decoded.where(is_clean(unit, lo, hi)))


def _first_failed_rule() -> Column:
    """0 when a reading is kept, else 1 (unit), 2 (value) or 3 (station ids),
    the first cleaning rule it fails."""
    return (
        F.when(~is_speed_unit(F.col("unit")), F.lit(1))
        .when(~is_valid_speed(F.col("value")), F.lit(2))
        .when(~is_station_consistent(F.col("station_id"), F.col("station_id_sensor_value")), F.lit(3))
        .otherwise(F.lit(0))
    )


def sensor_reporting_rate(decoded: DataFrame) -> DataFrame:
    """Per station sensor (station id, sensor id): how many messages it sent,
    how many each cleaning rule removed (first failing rule), how many were
    kept and the kept share.  Sensors that are mostly dropped point at broken
    or misconfigured equipment."""
    flagged = decoded.select("station_id", "entry_id", _first_failed_rule().alias("rule"))

    def n(rule: int) -> Column:
        return F.sum(F.when(F.col("rule") == rule, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return (
        flagged.groupBy("station_id", "entry_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            n(1).alias("dropped_unit"),
            n(2).alias("dropped_value"),
            n(3).alias("dropped_station"),
            n(0).alias("kept"),
        )
        .withColumn("kept_share", F.col("kept") / F.col("records"))
    )


def cleaning_drop_report(decoded: DataFrame) -> DataFrame:
    """Per decoded station id, how many records each cleaning rule removed.

    Each record counts once, under the first rule it fails: unit, then value,
    then station consistency.  Kept records without a valid time are counted
    as well.  Null station ids form their own group.
    """
    rule = _first_failed_rule()
    ts = parse_iso_instant(F.col("event_time"))
    flagged = decoded.select("station_id", rule.alias("rule"), ts.isNull().alias("no_time"))

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return flagged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("records"),
        n(F.col("rule") == 1).alias("dropped_unit"),
        n(F.col("rule") == 2).alias("dropped_value"),
        n(F.col("rule") == 3).alias("dropped_station"),
        n(F.col("rule") == 0).alias("kept"),
        n((F.col("rule") == 0) & F.col("no_time")).alias("kept_without_time"),
    )


def message_decode_failures(records: DataFrame) -> DataFrame:
    """Records whose payload cannot be fully decoded, with the reason.

    Keeps the raw key and value bytes so the records can be replayed once the
    producer is fixed.
    """
    text = payload_text(F.col("value"))
    decoded = parse_payload(text, READING_PAYLOAD)
    problem = reading_decode_problem(text, decoded)
    return records.select("partition", "offset", "key", "value", problem.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def encode_reading_messages(decoded: DataFrame, keep=RECORD_ID) -> DataFrame:
    """Keyed messages for decoded readings: the station id as decimal text
    (null when missing) and a JSON object with all eight fields, nulls written."""
    return decoded.select(
        *[F.col(c) for c in keep],
        F.col("station_id").cast("string").alias("key"),
        encode_reading({name: F.col(name) for name in READING_FIELDS}).alias("value"),
    )
