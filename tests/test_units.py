"""Hand-written edge cases for roadflow's operators."""

import datetime
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from roadflow.functions.congestion import congestion_color, congestion_state, two_decimals
from roadflow.functions.messages import parse_payload
from roadflow.functions.times import parse_iso_instant, wall_clock_to_utc
from roadflow.operators import readings as rd
from roadflow.operators import snapshot as snap
from roadflow.operators import windows as win
from roadflow.plans import readings, reports

UTC = datetime.timezone.utc


def utc(*args):
    return datetime.datetime(*args, tzinfo=UTC)


def naive_utc(value):
    """Collected timestamps are naive local times of this process (UTC here)."""
    return value.replace(tzinfo=UTC) if value is not None and value.tzinfo is None else value


SPEEDS = [0.0, 5.0, 5.25, 15.0, 15.25, 35.0, 35.25, None]
COUNTS = [0, 20, 21, 50, 51, 100, 101]


def expected_label(s, c):
    if s is not None and s <= 5 and c > 100:
        return "Full stop"
    if (s is not None and 5 < s <= 15) or 50 < c <= 100:
        return "Heavy traffic"
    if (s is not None and 15 < s <= 35) or 20 < c <= 50:
        return "Slightly congested"
    return "Not congested"


def test_classifier_matrix(spark):
    rows = [(s, c) for s in SPEEDS for c in COUNTS]
    df = spark.createDataFrame(rows, "s double, c long")
    got = {(r.s, r.c): r.label for r in df.select("s", "c", congestion_state(F.col("s"), F.col("c")).alias("label")).collect()}
    for s, c in rows:
        assert got[(s, c)] == expected_label(s, c), (s, c)
    # The rule is not monotonic and stays so.
    assert got[(0.0, 0)] == "Not congested"
    assert got[(35.0, 101)] == "Slightly congested"
    assert got[(35.25, 101)] == "Not congested"
    assert len(set(got.values())) == 4


def test_colours_match_exactly(spark):
    df = spark.createDataFrame(
        [("Full stop",), ("Heavy traffic",), ("Slightly congested",), ("Not congested",), ("full stop",), (None,)],
        "s string",
    )
    assert [r.c for r in df.select(congestion_color(F.col("s")).alias("c")).collect()] == [
        "black", "red", "yellow", "green", "gray", "gray",
    ]


def test_two_decimals_round_half_up_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (60.125,), (7.0,), (99.994,)], "x double")
    assert [r.t for r in df.select(two_decimals(F.col("x")).alias("t")).collect()] == [
        "0.13", "1.00", "60.13", "7.00", "99.99",
    ]


EVENT_TIMES = [
    ("2025-03-04T07:10:00+02:00", utc(2025, 3, 4, 5, 10)),
    ("2025-03-04T05:10:00Z", utc(2025, 3, 4, 5, 10)),
    ("2025-03-04T05:10:00Z\n", utc(2025, 3, 4, 5, 10)),
    ("2025-02-30T05:10:00Z", None),
    ("2025-03-04T05:10:00", utc(2025, 3, 4, 5, 10)),
    ("  2025-03-04T05:10:00.250Z\t", utc(2025, 3, 4, 5, 10, 0, 250000)),
    ("2025-03-04T05:10:00-03:30", utc(2025, 3, 4, 8, 40)),
    ("n/a", None),
    ("04.03.2025 05:10", None),
    ("2025-03-04 05:10:00", None),
    ("2025-03-04T05:10", None),
    ("2025-13-04T05:10:00Z", None),
    ("", None),
    (None, None),
]


def test_event_time_parsing_is_strict(spark):
    df = spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "t string")
    got = [naive_utc(r.ts) for r in df.select(parse_iso_instant(F.col("t")).alias("ts")).collect()]
    assert got == [want for _, want in EVENT_TIMES]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-04T05:10:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = df.select(F.unix_seconds(parse_iso_instant(F.col("t"))).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == int(utc(2025, 3, 4, 5, 10).timestamp())


WALL_CLOCK = [
    ("2025-03-04T02:17", utc(2025, 3, 4, 0, 17)),
    ("2025-03-04T02:17:30", utc(2025, 3, 4, 0, 17, 30)),
    ("2025-03-30T03:30", utc(2025, 3, 30, 1, 30)),  # spring-forward gap
    ("2025-10-26T03:30", utc(2025, 10, 26, 0, 30)),  # repeated autumn hour: earlier instant
    ("2025-03-04T06:29+02:00", utc(2025, 3, 4, 4, 29)),
    ("2025-03-04T06:29Z", utc(2025, 3, 4, 6, 29)),
    (" 2025-03-04T06:29 ", utc(2025, 3, 4, 4, 29)),
    ("2025-13-01T10:00", None),
    ("04.03.2025 06:29", None),
    ("soon", None),
]


def test_wall_clock_times_in_helsinki(spark):
    df = spark.createDataFrame([(t,) for t, _ in WALL_CLOCK], "t string")
    got = [naive_utc(r.ts) for r in df.select(wall_clock_to_utc(F.col("t"), "Europe/Helsinki").alias("ts")).collect()]
    assert got == [want for _, want in WALL_CLOCK]


def test_snapshot_range_floors_to_five_minutes(spark):
    df = spark.createDataFrame(
        [(utc(2025, 3, 4, 5, 15),), (utc(2025, 3, 4, 5, 17),), (utc(2025, 3, 4, 5, 19, 59),)], "t timestamp"
    )
    lo, hi = snap.snapshot_range(F.col("t"))
    got = {(naive_utc(r.lo), naive_utc(r.hi)) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()}
    assert got == {(utc(2025, 3, 4, 5, 10), utc(2025, 3, 4, 5, 15))}


def _records(spark, payloads):
    # Made-up reading messages for the test.
    rows = [(b"7", p.encode("utf-8") if p is not None else b"", 0, i, utc(2025, 3, 4, 5, 0)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")


def test_decoding_made_up_payloads(spark):
    payloads = [
        '{"event_time": "2025-03-04T05:10:00Z", "station_id": 7, "entry_id": 5101, "station_id_sensor_value": 7, '
        '"sensor_name": "SPEED", "sensor_short_name": "v", "unit": "km/h", "value": 42.5}',
        '{"station_id": "7", "entry_id": 1.5, "station_id_sensor_value": 3000000000, "value": "12.5", "unit": "km/h"}',
        '{"value": NaN, "station_id": 7, "sensor_name": {"a": 1}}',
        '{"event_time": "2025-03-04T05:10:00Z", "station_id": 7, "entry_id": 51',
        "",
        "[1, 2]",
    ]
    rows = {r.offset: r for r in rd.decode_reading_messages(_records(spark, payloads)).collect()}
    assert (rows[0].station_id, rows[0].entry_id, rows[0].value, rows[0].unit) == (7, 5101, 42.5, "km/h")
    assert (rows[1].station_id, rows[1].entry_id, rows[1].station_id_sensor_value, rows[1].value) == (None, None, None, None)
    assert rows[1].unit == "km/h"
    assert math.isnan(rows[2].value) and rows[2].station_id == 7 and rows[2].sensor_name == '{"a":1}'
    for i in (3, 4, 5):
        assert all(rows[i][f] is None for f in ("event_time", "station_id", "entry_id", "unit", "value"))
    reasons = {r.offset: r.reason for r in rd.message_decode_failures(_records(spark, payloads)).collect()}
    assert reasons == {1: "wrong_type", 2: "missing_field", 3: "unparsable", 4: "unparsable", 5: "unparsable"}


def test_cleaning_rules_on_made_up_readings(spark):
    def payload(unit="km/h", value=50.0, sid=7, sensor_sid=7):
        return json.dumps({"event_time": "2025-03-04T05:10:00Z", "station_id": sid, "entry_id": 1,
                           "station_id_sensor_value": sensor_sid, "sensor_name": "S", "sensor_short_name": "s",
                           "unit": unit, "value": value})

    payloads = [
        payload(), payload(value=0.0), payload(value=149.75), payload(value=150.0), payload(value=-0.25),
        payload(value=None), payload(unit="KM/H"), payload(unit="km/h "), payload(unit=None),
        payload(sensor_sid=8), payload(sensor_sid=None), payload(sid=None, sensor_sid=None),
    ]
    kept = {r.offset for r in rd.clean_readings(rd.decode_reading_messages(_records(spark, payloads))).collect()}
    assert kept == {0, 1, 2}


def test_window_boundaries(spark):
    df = spark.createDataFrame(
        [(1, utc(2025, 3, 4, 5, 10)), (2, utc(2025, 3, 4, 5, 10, 59, 999999))], "offset int, ts timestamp"
    )
    got = {}
    for r in win.assign_windows(df).collect():
        got.setdefault(r.offset, []).append(naive_utc(r.window_start))
    expected = sorted(utc(2025, 3, 4, 5, m) for m in range(6, 11))
    assert sorted(got[1]) == expected and sorted(got[2]) == expected


def test_window_counts_sum_to_five_per_counted_reading(spark, mid_dir):
    clean = readings.clean(spark, mid_dir)
    counted = clean.where(F.col("ts").isNotNull() & F.col("entry_id").isNotNull()).count()
    total = win.congestion_windows(clean).agg(F.sum("vehicle_count")).first()[0]
    assert total == 5 * counted


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    clean = readings.clean(spark, small_dir)
    one = win.congestion_windows(clean.repartition(1)).collect()
    many = win.congestion_windows(clean.repartition(7, "offset")).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_encode_then_decode_is_identity(spark, mid_dir):
    decoded = readings.decoded(spark, mid_dir)
    encoded = rd.encode_reading_messages(decoded)
    again = rd.decode_reading_messages(
        encoded.select("partition", "offset", F.col("key").cast("binary").alias("key"),
                       F.col("value").cast("binary").alias("value"))
    )
    fields = ["event_time", "station_id", "entry_id", "station_id_sensor_value", "sensor_name", "sensor_short_name",
              "unit", "value"]
    left = decoded.select("partition", "offset", *fields)
    right = again.select("partition", "offset", *[F.col(f).alias(f"r_{f}") for f in fields])
    joined = left.join(right, ["partition", "offset"])
    assert joined.count() == decoded.count()
    same = F.lit(True)
    for f in fields:
        sent = F.when(~F.isnan(f), F.col(f)) if f == "value" else F.col(f)  # JSON writes NaN as text
        same = same & sent.eqNullSafe(F.col(f"r_{f}"))
    assert joined.where(~same).count() == 0
    keys = encoded.where(F.col("key").isNull()).count()
    assert keys == decoded.where(F.col("station_id").isNull()).count()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_percentiles_are_group_values_near_the_exact_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {(r.station_id, r.hour): r for r in reports.speed_percentiles_approx(spark, data_dir).collect()}
    clean = readings.clean(spark, data_dir).where(F.col("ts").isNotNull())
    groups = clean.groupBy("station_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    for g in groups.collect():
        values, n = g["values"], len(g["values"])
        r = approx[(g.station_id, g.hour)]
        assert r.readings == n
        for p, got in ((0.5, r.p50), (0.85, r.p85)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (g.station_id, g.hour, got)
            assert min(abs(rank - exact_rank) for rank in ranks) <= max(0.01 * n, 0.5) + 1e-9
        assert values[0] <= r.p50 <= r.p85 <= values[-1]


def test_active_stations_close_to_exact(spark, mid_dir):
    approx = {r.minute: r.stations for r in reports.active_stations_approx(spark, mid_dir).collect()}
    clean = readings.clean(spark, mid_dir).where(F.col("ts").isNotNull())
    exact = {
        r.minute: r.n
        for r in clean.groupBy(F.date_trunc("minute", "ts").alias("minute"))
        .agg(F.countDistinct("station_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.9 * len(errors)


def test_coerce_value_from_text(spark):
    df = spark.createDataFrame([("12.5",), ("abc",), (None,), (" 7 ",), ("NaN",)], "value string")
    got = [r.value for r in rd.coerce_value(df).collect()]
    assert got[:4] == [12.5, None, None, 7.0] and math.isnan(got[4])


def test_snapshot_of_an_empty_range_has_the_full_schema(spark, small_dir):
    from roadflow.plans import stations, windows as plan_windows
    from roadflow.schemas import SNAPSHOT_COLUMNS

    snapshot = snap.traffic_snapshot(
        plan_windows.windows(spark, small_dir), stations.station_table(spark, small_dir), utc(2030, 1, 1, 12, 0)
    )
    assert snapshot.count() == 0
    assert tuple(snapshot.columns) == SNAPSHOT_COLUMNS
    assert dict(snapshot.dtypes)["station_id"] == "string"


def test_date_pruning_keeps_windows_across_midnight(spark, mid_dir):
    from roadflow.plans import windows as plan_windows
    from roadflow.schemas import CONGESTION_COLUMNS

    lazy = plan_windows.windows(spark, mid_dir)
    stored = plan_windows.stored_windows(spark, mid_dir)
    for lo, hi in [
        (utc(2025, 3, 4, 0, 0, 30), utc(2025, 3, 4, 0, 2)),
        (utc(2025, 3, 3, 23, 58), utc(2025, 3, 4, 0, 3)),
        (utc(2025, 3, 4, 5, 10), utc(2025, 3, 4, 5, 15)),
    ]:
        want = sorted(map(tuple, snap.filter_window_overlap(lazy, lo, hi).select(*CONGESTION_COLUMNS).collect()))
        got = sorted(map(tuple, snap.filter_window_overlap(stored, lo, hi).select(*CONGESTION_COLUMNS).collect()))
        assert got == want
    crossing = snap.filter_window_overlap(stored, utc(2025, 3, 4, 0, 0, 30), utc(2025, 3, 4, 0, 2))
    assert {r.d for r in crossing.select(F.col("window_date").cast("string").alias("d")).distinct().collect()} >= {
        "2025-03-03"
    }


def test_payloads_are_parsed_strictly(spark):
    # Made-up payloads: what follows an object, and quoted special numbers.
    from roadflow.operators.readings import decode_reading_messages, message_decode_failures

    whole = '{"event_time":"t","station_id":1,"entry_id":2,"station_id_sensor_value":1,"sensor_name":"n","sensor_short_name":"s","unit":"}","value":%s}'
    cases = {
        0: (whole % "1.5", 1.5, None),
        1: (whole % "NaN", "nan", None),
        2: (whole % '"NaN"', None, "wrong_type"),
        3: (whole % '"-Infinity"', None, "wrong_type"),
        4: (whole % "1.5" + " junk", None, "unparsable"),
        5: (whole % "1.5" + whole % "2.5", None, "unparsable"),
        6: (whole % "1.5" + "]", None, "unparsable"),
        7: (whole % "1.5" + " \n", 1.5, None),
        8: ("", None, "unparsable"),
    }
    rows = [(0, i, None, bytearray(text.encode())) for i, (text, _, _) in cases.items()]
    records = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary")
    decoded = {r.offset: r for r in decode_reading_messages(records).collect()}
    reasons = {r.offset: r.reason for r in message_decode_failures(records).collect()}
    for i, (_, value, reason) in cases.items():
        assert str(decoded[i].value) == str(value) and reasons.get(i) == reason, i
        assert (decoded[i].station_id is None) == (reason == "unparsable")


def test_windows_of_any_length_are_found(spark):
    import datetime

    from roadflow.operators import snapshot as snap
    from roadflow.operators.windows import with_window_date

    at = datetime.datetime(2025, 3, 4, 0, 5, tzinfo=datetime.timezone.utc)
    start = F.timestamp_seconds(F.lit(int(at.timestamp()) - 7200) + F.col("id") * 30)
    windows = spark.range(300).select(start.alias("window_start"), (start + F.expr("INTERVAL 15 MINUTES")).alias("window_end"))
    windows = with_window_date(windows)
    shape = snap.window_shape(windows)
    assert shape == (900, 30)
    lo, hi = at - datetime.timedelta(minutes=5), at
    want = windows.where(snap.overlaps(F.lit(lo), F.lit(hi))).count()
    assert want == 41 == snap.filter_window_overlap(windows, lo, hi, shape).count()
    ranges = spark.createDataFrame([(1, lo, hi)], "request_id long, range_start timestamp, range_end timestamp")
    assert snap.select_windows_for_ranges(ranges, windows, shape=shape).count() == want
    requests = spark.createDataFrame([(1, at, None)], "request_id long, received_at timestamp, start string")
    windows = windows.withColumn("station_id", F.lit(7))
    counted = snap.count_matched_windows(requests, windows, shape=shape).first()
    assert (counted.windows, counted.stations, counted.empty) == (want, 1, False)
    assert snap.distinct_snapshot_stations(requests, windows, shape=shape).count() == 1


def test_only_one_whole_object_is_a_payload(spark):
    # made-up payloads: whole, with letters of several bytes, cut off, with text or an object after them
    texts = ['{"a": 1}', '{"a": "äö€"}', '{"a": "äö€"} ', '{"a": "}"}', '{"a": 1', "", '{"a": 1} x', '{"a": 1}{"a": 2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v and r.v.a for r in df.select(parse_payload(F.col("t"), "a STRING").alias("v")).collect()]
    assert got == ["1", "äö€", "äö€", "}", None, None, None, None]
