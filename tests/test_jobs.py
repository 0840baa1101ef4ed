"""The command-line jobs, run end to end over a small data folder."""

import glob
import json
import os

from roadflow.plans import jobs


def test_ingested_topics_feed_the_other_jobs(spark, small_dir, scratch):
    out = scratch
    jobs.main(["ingest-polls", "--polls", f"{small_dir}/traffic_polls.parquet", "--topic", f"{out}/readings",
               "--rejects", f"{out}/poll_rejects"])
    jobs.main(["ingest-catalog", "--pages", f"{small_dir}/station_catalog.parquet", "--topic", f"{out}/stations_topic",
               "--rejects", f"{out}/catalog_rejects"])
    jobs.main(["congestion", "--topic", f"{out}/readings", "--table", f"{out}/windows", "--checkpoint", f"{out}/ck", "--once"])
    jobs.main(["windows-batch", "--topic", f"{out}/readings", "--table", f"{out}/all"])
    jobs.main(["report", "--name", "top_congested_stations", "--windows", f"{out}/all",
               "--station-topic", f"{out}/stations_topic", "--out", f"{out}/top"])
    finished = {tuple(r) for r in spark.read.parquet(f"{out}/windows").select("window_start", "station_id", "vehicle_count").collect()}
    every = {tuple(r) for r in spark.read.parquet(f"{out}/all").select("window_start", "station_id", "vehicle_count").collect()}
    assert finished and finished <= every
    assert spark.read.parquet(f"{out}/top").where("longitude is not null").count() > 0


def test_jobs_chain(spark, small_dir, scratch):
    out = scratch
    jobs.main(["ingest-polls", "--polls", f"{small_dir}/traffic_polls.parquet", "--topic", f"{out}/readings_topic",
               "--rejects", f"{out}/poll_rejects"])
    jobs.main(["ingest-catalog", "--pages", f"{small_dir}/station_catalog.parquet", "--topic", f"{out}/station_topic",
               "--rejects", f"{out}/catalog_rejects"])
    assert spark.read.parquet(f"{out}/readings_topic").count() > 0
    assert spark.read.parquet(f"{out}/station_topic").count() > 0

    jobs.main(["congestion", "--topic", f"{small_dir}/tms_readings.parquet", "--table", f"{out}/windows",
               "--checkpoint", f"{out}/ck_windows", "--starting-offsets", "earliest", "--once"])
    jobs.main(["stations", "--topic", f"{small_dir}/station_messages.parquet", "--table", f"{out}/stations",
               "--checkpoint", f"{out}/ck_stations", "--once"])
    windows = spark.read.parquet(f"{out}/windows")
    assert windows.count() > 0 and "window_date" in windows.columns

    jobs.main(["serve", "--requests", f"{small_dir}/snapshot_requests.parquet", "--windows", f"{out}/windows",
               "--stations", f"{out}/stations", "--out", f"{out}/export"])
    folders = glob.glob(f"{out}/export/request_id=*")
    assert folders
    line = open(glob.glob(f"{folders[0]}/part-*")[0]).readline()
    assert set(json.loads(line)) == {"window", "station_id", "vehicle_count", "avg_speed", "congestion_state",
                                     "longitude", "latitude", "altitude"}

    jobs.main(["live-map", "--windows", f"{out}/windows", "--stations", f"{out}/stations", "--out", f"{out}/live",
               "--every", "0", "--refreshes", "1"])
    assert len(os.listdir(f"{out}/live")) == 1

    jobs.main(["windows-batch", "--topic", f"{small_dir}/tms_readings.parquet", "--table", f"{out}/all_windows"])
    assert spark.read.parquet(f"{out}/all_windows").count() >= windows.count()

    jobs.main(["report", "--name", "station_congestion_summary", "--windows", f"{out}/all_windows",
               "--out", f"{out}/summary"])
    jobs.main(["report", "--name", "top_congested_stations", "--windows", f"{out}/all_windows",
               "--station-topic", f"{small_dir}/station_messages.parquet", "--out", f"{out}/top"])
    jobs.main(["report", "--name", "top_congested_stations", "--windows", f"{out}/all_windows", "--k", "3",
               "--station-topic", f"{small_dir}/station_messages.parquet", "--out", f"{out}/top3"])
    assert [r.rank for r in spark.read.parquet(f"{out}/top3").orderBy("rank").collect()] == [1, 2, 3]
    jobs.main(["report", "--name", "hourly_congestion_profile", "--windows", f"{out}/all_windows",
               "--zone", "UTC", "--out", f"{out}/hourly_utc"])
    hours = {r.hour for r in spark.read.parquet(f"{out}/hourly_utc").collect()}
    assert hours <= set(range(24)) and hours
    from roadflow.plans import reports

    assert sorted(map(tuple, spark.read.parquet(f"{out}/summary").collect())) == sorted(
        map(tuple, reports.station_congestion_summary(spark, small_dir).collect())
    )
    assert sorted(map(tuple, spark.read.parquet(f"{out}/top").collect()), key=str) == sorted(
        map(tuple, reports.top_congested_stations(spark, small_dir).collect()), key=str
    )
