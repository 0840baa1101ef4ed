"""Congestion labels, marker colours and popup text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_STOP = "Full stop"
HEAVY = "Heavy traffic"
SLIGHT = "Slightly congested"
FREE = "Not congested"

# The four labels from most to least severe.
STATES_BY_SEVERITY = (FULL_STOP, HEAVY, SLIGHT, FREE)

# Map marker colour per label; any other value is drawn gray.
STATE_COLORS = {
    FULL_STOP: "black",
    HEAVY: "red",
    SLIGHT: "yellow",
    FREE: "green",
}
UNKNOWN_COLOR = "gray"


@dataclass(frozen=True)
class Thresholds:
    """Speed (km/h) and reading-count limits of the congestion rule."""

    stop_speed: float = 5.0
    stop_count: int = 100
    heavy_speed: float = 15.0
    heavy_count_low: int = 50
    heavy_count_high: int = 100
    slight_speed: float = 35.0
    slight_count_low: int = 20
    slight_count_high: int = 50


DEFAULT_THRESHOLDS = Thresholds()


def congestion_state(avg_speed: Column, vehicle_count: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Label a window by the first rule that holds.

    1. Full stop: speed <= stop_speed and count > stop_count.
    2. Heavy traffic: stop_speed < speed <= heavy_speed, or heavy_count_low < count <= heavy_count_high.
    3. Slightly congested: heavy_speed < speed <= slight_speed, or slight_count_low < count <= slight_count_high.
    4. Not congested otherwise, including a null speed that no count rule catches.

    The rule is intentionally first-match and not monotonic: a slow window
    with few readings is 'Not congested'.
    """
    s, c = avg_speed, vehicle_count
    return (
        F.when((s <= t.stop_speed) & (c > t.stop_count), F.lit(FULL_STOP))
        .when(
            ((s > t.stop_speed) & (s <= t.heavy_speed)) | ((c > t.heavy_count_low) & (c <= t.heavy_count_high)),
            F.lit(HEAVY),
        )
        .when(
            ((s > t.heavy_speed) & (s <= t.slight_speed)) | ((c > t.slight_count_low) & (c <= t.slight_count_high)),
            F.lit(SLIGHT),
        )
        .otherwise(F.lit(FREE))
    )


def is_congested(state: Column) -> Column:
    """True for every label except 'Not congested' (null counts as congested only if not null)."""
    return F.coalesce(state != F.lit(FREE), F.lit(False))


def severity(state: Column) -> Column:
    """3 for Full stop down to 0 for Not congested; null for unknown text."""
    expr = None
    for rank, label in enumerate(reversed(STATES_BY_SEVERITY)):
        expr = (F.when(state == label, F.lit(rank)) if expr is None else expr.when(state == label, F.lit(rank)))
    return expr


def state_of_severity(rank: Column) -> Column:
    """Inverse of :func:`severity`."""
    expr = None
    for r, label in enumerate(reversed(STATES_BY_SEVERITY)):
        expr = F.when(rank == r, F.lit(label)) if expr is None else expr.when(rank == r, F.lit(label))
    return expr


def congestion_color(state: Column) -> Column:
    """Marker colour of a label; exact match, gray for null or other text."""
    expr = None
    for label, color in STATE_COLORS.items():
        expr = F.when(state == label, F.lit(color)) if expr is None else expr.when(state == label, F.lit(color))
    return expr.otherwise(F.lit(UNKNOWN_COLOR))


def two_decimals(x: Column) -> Column:
    """Text with exactly two decimals, rounded half up on the double value.

    ``floor(x * 100 + 0.5) / 100``: 0.125 shows 0.13 and 1.005 shows 1.00,
    because 1.005 is stored just below 1.005.
    """
    cents = F.floor(x * F.lit(100.0) + F.lit(0.5))
    return F.format_string("%.2f", cents / F.lit(100.0))


def marker_popup(station_id: Column, vehicle_count: Column, avg_speed: Column, state: Column) -> Column:
    """Popup text of a map marker, lines separated by ``<br>``."""
    return F.concat(
        F.lit("Station ID: "),
        station_id.cast("string"),
        F.lit("<br>Vehicle Count: "),
        vehicle_count.cast("string"),
        F.lit("<br>Avg Speed: "),
        two_decimals(avg_speed),
        F.lit("<br>Congestion: "),
        state,
    )
