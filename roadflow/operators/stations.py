"""Station messages and the station table.

The catalog is republished at every poller start and the station table only
appends, so a station id can occur many times, with the same or a moved
location.  Joins that attach coordinates therefore fan out on repeated
stations unless they use :func:`current_station_locations`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.messages import parse_payload, payload_text
from roadflow.schemas import STATION_FIELDS, STATION_PAYLOAD


def decode_station_messages(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One row per station record: kept record columns, ``key`` as text and the
    decoded ``station_id`` (text), ``longitude``, ``latitude``, ``altitude``.

    A JSON number in ``station_id`` becomes its decimal text; a quoted number in
    a coordinate becomes null; undecodable payloads give all four null.
    """
    parsed = parse_payload(payload_text(F.col("value")), STATION_PAYLOAD)
    return records.select(
        *[F.col(c) for c in keep], F.col("key").cast("string").alias("key"), F.inline(F.array(parsed))
    )


def station_rows(decoded: DataFrame) -> DataFrame:
    """Station table rows: the four decoded fields, one row per message."""
    return decoded.select(*STATION_FIELDS)


def conflicting_station_records(stations: DataFrame) -> DataFrame:
    """Station ids stored more than once, with how many distinct locations
    (longitude, latitude, altitude; nulls equal) their rows give."""
    per_location = (
        stations.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "longitude", "latitude", "altitude")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_location.groupBy("station_id")
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("locations"))
        .where(F.col("copies") > 1)
    )


def current_station_locations(decoded: DataFrame) -> DataFrame:
    """One row per station id: the location of its newest message.

    Newest is the latest publish ``timestamp``, ties going to the higher
    (partition, offset).  The result does not depend on processing order, so
    merging the same messages again changes nothing.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = F.struct("longitude", "latitude", "altitude", F.col("timestamp").alias("updated_at"))
    return (
        decoded.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max_by(latest, order).alias("s"), F.max(order).alias("version"))
        .select("station_id", "s.longitude", "s.latitude", "s.altitude", "s.updated_at", "version")
    )


def unlocated_windows(windows: DataFrame, stations: DataFrame) -> DataFrame:
    """Per window station id that cannot be placed on a map: 'no_station' when
    no station row has the id, 'no_coordinates' when none of its rows has both
    longitude and latitude.  Counts the station's windows."""
    per_station = windows.groupBy(F.col("station_id").cast("string").alias("station_id")).agg(
        F.count(F.lit(1)).alias("windows")
    )
    usable = stations.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.max(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("usable")
    )
    joined = per_station.join(usable, "station_id", "left")
    reason = F.when(F.col("usable").isNull(), F.lit("no_station")).when(~F.col("usable"), F.lit("no_coordinates"))
    return joined.select("station_id", reason.alias("reason"), "windows").where(F.col("reason").isNotNull())
