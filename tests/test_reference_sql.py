"""Each query with reference SQL returns the same rows as DuckDB on that SQL."""

import pytest
from support import assert_same_rows, duck

from roadflow.plans import places, readings, stations, streams, windows


# These run the stream once for each minute of the topic.
REPLAYS = [
    (streams.congestion_windows_by_arrival, streams.CONGESTION_WINDOWS_BY_ARRIVAL_SQL),
    (streams.upsert_congestion_windows, streams.UPSERT_CONGESTION_WINDOWS_SQL),
    (streams.late_window_contributions, streams.LATE_WINDOW_CONTRIBUTIONS_SQL),
    (streams.watermark_progress, streams.WATERMARK_PROGRESS_SQL),
    (streams.repair_stored_windows, streams.REPAIR_STORED_WINDOWS_SQL),
    (streams.live_map_refresh, streams.LIVE_MAP_REFRESH_SQL),
]


@pytest.mark.parametrize("query,sql", REPLAYS, ids=[q.__name__ for q, _ in REPLAYS])
def test_replay_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck(small_dir), sql)
