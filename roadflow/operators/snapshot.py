"""Snapshot serving: which windows a map request sees, located on the map.

A request asks about an instant (its arrival for live requests, or a picked
wall-clock time).  Its range ends at that instant floored to five minutes and
starts five minutes earlier; it selects every window that overlaps **or
touches** the range, so up to 11 sliding windows per station.

Because window starts are whole multiples of the slide, the windows a range can
select start at a handful of known instants.  Each request is expanded into
those candidate starts and equi-joined with the windows, which Spark runs as a
hash join instead of comparing every request with every window.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.congestion import congestion_color, marker_popup
from roadflow.functions.times import floor_time, utc_date, wall_clock_to_utc
from roadflow.operators.sizing import broadcast_if_small
from roadflow.schemas import SNAPSHOT_COLUMNS

RANGE_SECONDS = 300
DEFAULT_ZONE = "Europe/Helsinki"
# Length and slide of the windows, in seconds.
DEFAULT_SHAPE = (300, 60)


def _instant(value) -> Column:
    """An instant given as a Column or a Python datetime."""
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def snapshot_range(as_of: Column, range_seconds: int = RANGE_SECONDS) -> tuple[Column, Column]:
    """(range_start, range_end): the instant floored to the range length, and
    one range length earlier."""
    end = floor_time(as_of, range_seconds)
    return end - F.expr(f"INTERVAL {range_seconds} SECONDS"), end


def resolve_requests(requests: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``live`` and ``as_of`` to map requests.

    A null or blank ``start`` is live, as of the arrival time.  Otherwise the
    start is read by :func:`roadflow.functions.times.wall_clock_to_utc` in
    ``zone``; text that does not parse gives a null ``as_of``.  The machine's
    clock is never read.
    """
    start = F.regexp_replace(F.col("start"), r"^\s+|\s+$", "")
    live = F.col("start").isNull() | (start == "")
    return requests.withColumn("live", live).withColumn(
        "as_of", F.when(F.col("live"), F.col("received_at")).otherwise(wall_clock_to_utc(F.col("start"), zone))
    )


def request_ranges(resolved: DataFrame, range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Requests with an instant, with their ``range_start`` and ``range_end``."""
    lo, hi = snapshot_range(F.col("as_of"), range_seconds)
    return resolved.where(F.col("as_of").isNotNull()).withColumn("range_start", lo).withColumn("range_end", hi)


def window_shape(windows: DataFrame) -> tuple[int, int]:
    """Length and slide, in seconds, of the windows a stored table holds."""
    start = F.unix_seconds("window_start")
    longest, starts = windows.agg(
        F.max(F.unix_seconds("window_end") - start), F.collect_set(F.pmod(start, F.lit(86400)))
    ).first()  # at most one number for each second of a day
    return (longest, math.gcd(86400, *starts)) if longest else DEFAULT_SHAPE


def overlaps(lo: Column, hi: Column) -> Column:
    """A window overlaps or touches [lo, hi] (both bounds inclusive)."""
    return (F.col("window_start") <= hi) & (F.col("window_end") >= lo)


def filter_window_overlap(windows: DataFrame, lo, hi, shape: tuple[int, int] = DEFAULT_SHAPE) -> DataFrame:
    """Windows overlapping or touching the range [lo, hi].

    On a stored window table the UTC-date partition column is constrained as
    well, so only the dates that can hold such windows are read.
    """
    lo_c, hi_c = _instant(lo), _instant(hi)
    selected = windows.where(overlaps(lo_c, hi_c))
    if "window_date" in windows.columns:
        earliest = lo_c - F.expr(f"INTERVAL {shape[0]} SECONDS")
        selected = selected.where(F.col("window_date").between(utc_date(earliest), utc_date(hi_c)))
    return selected


def candidate_starts(
    ranges: DataFrame,
    window_size_seconds: int = DEFAULT_SHAPE[0],
    slide_seconds: int = DEFAULT_SHAPE[1],
) -> DataFrame:
    """One row per (range, window start) that could overlap or touch it.

    A window [s, s + size) overlaps or touches [lo, hi] when
    lo - size <= s <= hi, and s is a whole multiple of the slide.
    """
    first = floor_time(F.col("range_start") - F.expr(f"INTERVAL {window_size_seconds} SECONDS"), slide_seconds)
    starts = F.sequence(first, F.col("range_end"), F.expr(f"INTERVAL {slide_seconds} SECONDS"))
    return ranges.withColumn("window_start", F.explode(starts)).where(
        F.col("window_start") >= F.col("range_start") - F.expr(f"INTERVAL {window_size_seconds} SECONDS")
    )


def select_windows_for_ranges(ranges: DataFrame, windows: DataFrame, keep=("request_id",), shape: tuple[int, int] = DEFAULT_SHAPE) -> DataFrame:
    """Windows each range selects, tagged with the range's kept columns.

    Equi-join on the window start (and on the window's UTC date when the window
    table is stored partitioned by it, so that dynamic partition pruning reads
    only the requested dates), then the exact overlap test.
    """
    cands = candidate_starts(ranges, *shape).select(*keep, "range_start", "range_end", "window_start")
    on = ["window_start"]
    if "window_date" in windows.columns:
        cands = cands.withColumn("window_date", utc_date(F.col("window_start")))
        on = ["window_date", "window_start"]
    joined = broadcast_if_small(cands).join(windows, on, "inner")
    return joined.where(overlaps(F.col("range_start"), F.col("range_end")))


def station_text_key(df: DataFrame) -> DataFrame:
    """Station id as decimal text, the key of the station table."""
    return df.withColumn("station_id", F.col("station_id").cast("string"))


def enrich_with_stations(windows: DataFrame, stations: DataFrame, keep=()) -> DataFrame:
    """Left join windows to station rows on the station id as text.

    Every window appears once per station row with its id (repeated
    publications multiply it) or once with null coordinates when there is none.
    """
    located = station_text_key(windows).join(
        broadcast_if_small(stations.select("station_id", "longitude", "latitude", "altitude")), "station_id", "left"
    )
    return located.select(*keep, *SNAPSHOT_COLUMNS)


def stations_with_traffic(stations: DataFrame, selected_windows: DataFrame) -> DataFrame:
    """Station rows whose id occurs among the selected windows (semi join;
    repeated station rows stay repeated, null ids never match)."""
    # The id list is an aggregate of the selected windows; adaptive execution
    # measures it once computed and broadcasts it when small.
    ids = selected_windows.select(F.col("station_id").cast("string").alias("station_id")).distinct()
    return stations.join(ids, "station_id", "left_semi")


def traffic_snapshot(windows: DataFrame, stations: DataFrame, as_of, range_seconds: int = RANGE_SECONDS, shape: tuple[int, int] = DEFAULT_SHAPE) -> DataFrame:
    """Located windows around one instant: the windows overlapping or touching
    the five minutes before ``as_of`` floored to five minutes."""
    lo, hi = snapshot_range(F.lit(as_of).cast("timestamp"), range_seconds)
    return enrich_with_stations(filter_window_overlap(windows, lo, hi, shape), stations)


def serve_snapshot_requests(
    requests: DataFrame,
    windows: DataFrame,
    stations: DataFrame,
    zone: str = DEFAULT_ZONE,
    shape: tuple[int, int] = DEFAULT_SHAPE,
    shown: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Every logged request answered with its located snapshot, tagged with
    its ``request_id``.  Requests that do not parse or match nothing give no rows.

    Many requests share a range, so its windows are located once, and then given to each
    request.  ``shown`` is what to make of them before that: :func:`map_markers` or
    :func:`snapshot_json`.
    """
    asked, located = snapshots_of_ranges(requests, windows, stations, zone, shape)
    if shown:
        located = shown(located, keep=("range_end",))
    return answer_requests(asked, located)


def snapshots_of_ranges(
    requests: DataFrame, windows: DataFrame, stations: DataFrame, zone: str = DEFAULT_ZONE, shape: tuple[int, int] = DEFAULT_SHAPE
) -> tuple[DataFrame, DataFrame]:
    """Each resolvable request with its ``range_end``, and the located snapshot of each
    different range, tagged with it."""
    ranges = request_ranges(resolve_requests(requests, zone)).select("request_id", "range_start", "range_end")
    selected = select_windows_for_ranges(ranges.select("range_start", "range_end").distinct(), windows, keep=("range_end",), shape=shape)
    # a stored table has few files, and each window becomes a row for every request
    selected = selected.repartition("range_end", "window_start", "station_id")
    return ranges.select("request_id", "range_end"), enrich_with_stations(selected, stations, keep=("range_end",))


def answer_requests(asked: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Give every request (request_id, range_end) the rows of its range's snapshot."""
    answered = snapshots.join(broadcast_if_small(asked), "range_end")
    return answered.select("request_id", *[c for c in snapshots.columns if c != "range_end"])


def _stations_per_range(
    requests: DataFrame, windows: DataFrame, zone: str, shape: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Each resolvable request's range end, and the stations with their number of windows
    (``n``) in each different range; many requests share a range, so it is searched once."""
    ranges = request_ranges(resolve_requests(requests, zone)).select("request_id", "range_start", "range_end")
    selected = select_windows_for_ranges(ranges.select("range_start", "range_end").distinct(), windows, keep=(), shape=shape)
    stations = selected.groupBy("range_end", "station_id").agg(F.count(F.lit(1)).alias("n"))
    return ranges.select("request_id", "range_end"), stations


def count_matched_windows(
    requests: DataFrame, windows: DataFrame, zone: str = DEFAULT_ZONE, shape: tuple[int, int] = DEFAULT_SHAPE
) -> DataFrame:
    """Per resolvable request: selected windows, distinct stations among them,
    and whether the selection is empty."""
    ranges, stations = _stations_per_range(requests, windows, zone, shape)
    counts = stations.groupBy("range_end").agg(
        F.sum("n").cast("long").alias("windows"), F.count(F.lit(1)).alias("stations")
    )
    out = ranges.join(counts, "range_end", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("windows"), F.lit(0).cast("long")).alias("windows"),
        F.coalesce(F.col("stations"), F.lit(0).cast("long")).alias("stations"),
        F.col("windows").isNull().alias("empty"),
    )


def distinct_snapshot_stations(
    requests: DataFrame, windows: DataFrame, zone: str = DEFAULT_ZONE, shape: tuple[int, int] = DEFAULT_SHAPE
) -> DataFrame:
    """The distinct station ids (as text) in each request's selected windows."""
    ranges, stations = _stations_per_range(requests, windows, zone, shape)
    located = ranges.distinct().join(stations, "range_end")
    return located.select("request_id", F.col("station_id").cast("string").alias("station_id"))


def map_markers(snapshot: DataFrame, keep=("request_id",)) -> DataFrame:
    """One marker per snapshot row: position, colour and popup text."""
    return snapshot.select(
        *keep,
        "latitude",
        "longitude",
        congestion_color(F.col("congestion_state")).alias("color"),
        marker_popup(F.col("station_id"), F.col("vehicle_count"), F.col("avg_speed"), F.col("congestion_state")).alias(
            "popup"
        ),
    )


# JSON written for snapshot rows: ISO-8601 UTC times, nulls kept.
SNAPSHOT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def snapshot_json(snapshot: DataFrame, keep=("request_id",)) -> DataFrame:
    """Each snapshot row as one JSON object: ``window`` {start, end},
    station_id, vehicle_count, avg_speed, congestion_state and coordinates."""
    record = F.struct(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        "station_id",
        "vehicle_count",
        "avg_speed",
        "congestion_state",
        "longitude",
        "latitude",
        "altitude",
    )
    return snapshot.select(*keep, F.to_json(record, SNAPSHOT_JSON_OPTIONS).alias("json"))


def write_snapshot_json(records: DataFrame, folder: str, by: str = "request_id") -> None:
    """Write JSON Lines, one sub-folder for each value of ``by``: the request, or the range
    that several requests share.  One without rows writes nothing.  Its rows meet in one file;
    Spark splits only those of a very large one."""
    records.hint("rebalance", by).write.mode("overwrite").partitionBy(by).text(folder)


def snapshot_history(
    windows: DataFrame, stations: DataFrame, range_seconds: int = RANGE_SECONDS, since=None, until=None
) -> DataFrame:
    """The located snapshot at every range boundary of the history.

    Boundaries E run over the multiples of the range length from the first one
    at or after the earliest window start to the last one at or before the
    latest window end.  A window is in the snapshot of E when it overlaps or
    touches [E - range, E], that is for E from its start rounded up to its end
    plus one range, so each window is expanded to its (at most three)
    boundaries instead of comparing every boundary with every window.  A
    window's first boundary is never before the history's first one, so only
    the last boundary needs the history's extent: one scalar aggregate.
    ``since`` and ``until`` (instants) further limit the boundaries.
    """
    step = F.expr(f"INTERVAL {range_seconds} SECONDS")
    if until is not None:
        latest_end = _instant(until)
    else:
        micros = windows.agg(F.max(F.unix_micros("window_end"))).first()[0]
        if micros is None:
            empty = windows.withColumn("range_end", F.col("window_start")).limit(0)
            return enrich_with_stations(empty, stations, keep=("range_end",))
        latest_end = F.timestamp_micros(F.lit(micros))
    last_boundary = floor_time(latest_end, range_seconds)
    first = floor_time(F.col("window_start") + step - F.expr("INTERVAL 1 MICROSECOND"), range_seconds)
    last = F.least(floor_time(F.col("window_end") + step, range_seconds), last_boundary)
    if since is not None:
        first = F.greatest(
            first, floor_time(_instant(since) + step - F.expr("INTERVAL 1 MICROSECOND"), range_seconds)
        )
    expanded = windows.where(first <= last).withColumn("range_end", F.explode(F.sequence(first, last, step)))
    return enrich_with_stations(expanded, stations, keep=("range_end",))
