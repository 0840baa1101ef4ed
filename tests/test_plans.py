"""Physical plans: no Python in the hot path, one shuffle for the windows,
pruned and pushed-down reads of stored tables."""

import contextlib
import datetime
import io

from roadflow.operators import snapshot as snap
from roadflow.plans import readings, stations, windows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_shuffles_once_on_window_and_station(spark, small_dir):
    text = plan_text(windows.windows(spark, small_dir))
    hash_exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert len(hash_exchanges) == 1 and "station_id" in hash_exchanges[0]
    assert "partial_count" in text and "Expand" in text
    assert text.count("from_json(") == 1
    assert "ReadSchema: struct<value:binary>" in text


def test_requests_for_one_range_share_its_markers(spark):
    at = lambda minute: datetime.datetime(2025, 3, 4, 6, minute, tzinfo=datetime.timezone.utc)
    requests = spark.createDataFrame([(i, at(15 + i), None) for i in range(4)], "request_id long, received_at timestamp, start string")
    stored = spark.createDataFrame(
        [(at(m), at(m + 5), s, 3, 50.0, "Heavy traffic") for m in (10, 12) for s in (7, 8)],
        "window_start timestamp, window_end timestamp, station_id int, vehicle_count long, avg_speed double, congestion_state string",
    )
    located = spark.createDataFrame([("7", 25.0, 60.0, 1.0)], "station_id string, longitude double, latitude double, altitude double")
    made = []

    def shown(rows, keep):
        made.append(rows.count())
        return snap.map_markers(rows, keep)

    markers = snap.serve_snapshot_requests(requests, stored, located, shown=shown)
    each = snap.map_markers(snap.serve_snapshot_requests(requests, stored, located))
    assert made == [4] and markers.columns == each.columns
    assert sorted(map(str, markers.collect())) == sorted(map(str, each.collect())) and markers.count() == 16
