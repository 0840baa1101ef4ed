"""The chain from landed documents to the map."""

import datetime
import json

import pytest
from roadflow.operators.readings import clean_readings, decode_reading_messages
from roadflow.operators.windows import congestion_windows
from roadflow.plans.feeds import FeedChain, congestion_map_from_feeds

UTC = datetime.timezone.utc
POLLS = "poll_id long, fetched_at timestamp, body string"
PAGES = "page_id long, fetch_id long, page_no int, fetched_at timestamp, body string"


def poll(poll_id, minute, speeds):
    """A made-up live-feed document: one speed for each station id."""
    at = f"2025-03-04T05:{minute:02}:00Z"
    sensor = lambda station, speed: {"id": 5122, "stationId": station, "name": "SPEED", "shortName": "km/h",
                                     "measuredTime": at, "unit": "km/h", "value": speed}
    stations = [{"id": s, "sensorValues": [sensor(s, v)]} for s, v in speeds.items()]
    return poll_id, datetime.datetime(2025, 3, 4, 5, minute, tzinfo=UTC), json.dumps({"dataUpdatedTime": at, "stations": stations})


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_a_second_run_handles_only_new_documents(spark, scratch, fmt):
    feature = {"type": "Feature", "id": 7, "geometry": {"type": "Point", "coordinates": [25.0, 60.0, 1.0]}}
    page = (1, 1, 1, datetime.datetime(2025, 3, 4, tzinfo=UTC), json.dumps({"type": "FeatureCollection", "features": [feature]}))
    land = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    chain = FeedChain(f"{scratch}/chain", fmt)

    def run():
        chain.run(spark, f"{scratch}/polls", f"{scratch}/pages")
        return {(r.window_start.minute, r.station_id): (r.vehicle_count, r.avg_speed, r.longitude, r.color) for r in chain.map(spark).collect()}, chain.map(spark).count()

    land([poll(1, 0, {7: 10.0, 8: 80.0}), poll(1, 0, {7: 10.0, 8: 80.0}), poll(2, 7, {7: 50.0})], POLLS, "polls")
    land([page], PAGES, "pages")
    first, rows = run()
    assert first[0, "7"] == (1, 10.0, 25.0, "red") and first[0, "8"] == (1, 80.0, None, "green")
    assert rows == len(first) == 10  # five windows of each station have ended by 05:06
    assert run() == (first, rows)
    land([poll(2, 7, {7: 50.0}), poll(3, 20, {7: 30.0})], POLLS, "polls")  # one repeats, one is new
    land([page], PAGES, "pages")
    later, rows = run()
    assert rows == len(later) == 15 and later[7, "7"] == (1, 50.0, 25.0, "green")
    assert {k: v for k, v in later.items() if k in first} == first
