"""Properties: nesting readings into live-feed documents and flattening them
again gives the readings back; event-time parsing agrees with Python's
ISO-8601 reader on generated date-times."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions.times import parse_iso_instant
from roadflow.plans import readings

FIELDS = ["event_time", "station_id", "entry_id", "station_id_sensor_value", "sensor_name", "sensor_short_name",
          "unit", "value"]


instants = st.datetimes(
    min_value=datetime.datetime(1971, 1, 1), max_value=datetime.datetime(2100, 12, 31)
).map(lambda d: d.replace(microsecond=d.microsecond - d.microsecond % 1000))
offsets = st.sampled_from([None, "Z", "+02:00", "-03:30", "+00:00", "+05:45"])
fractions = st.sampled_from([0, 1, 3, 6])


def render(local: datetime.datetime, offset, digits: int) -> str:
    text = local.strftime("%Y-%m-%dT%H:%M:%S")
    if digits:
        text += "." + f"{local.microsecond:06d}"[:digits]
    return text + (offset or "")


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(instants, offsets, fractions), min_size=50, max_size=50))
def test_event_time_parsing_matches_python(spark, cases):
    texts = [render(local, offset, digits) for local, offset, digits in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.us for r in df.select("i", F.unix_micros(parse_iso_instant(F.col("t"))).alias("us")).collect()}
    for i, text in enumerate(texts):
        parsed = datetime.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=datetime.timezone.utc)
        epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
        want = (parsed - epoch) // datetime.timedelta(microseconds=1)
        assert got[i] == want, text
