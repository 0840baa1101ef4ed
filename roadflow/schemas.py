"""Declared schemas of the messages, tables and results roadflow works with."""

# The eight fields of one reading message, in the order the poller writes them.
READING_FIELDS = (
    "event_time",
    "station_id",
    "entry_id",
    "station_id_sensor_value",
    "sensor_name",
    "sensor_short_name",
    "unit",
    "value",
)

# Payload of a reading message.  Every field is nullable.
READING_PAYLOAD = (
    "event_time STRING, station_id INT, entry_id INT, station_id_sensor_value INT, "
    "sensor_name STRING, sensor_short_name STRING, unit STRING, value DOUBLE"
)

# Integer and floating fields of a reading payload (the ones a wrong JSON type can null).
READING_INT_FIELDS = ("station_id", "entry_id", "station_id_sensor_value")
READING_NUMBER_FIELDS = READING_INT_FIELDS + ("value",)

# Payload of a station message.  The id is text: the catalog publishes it as a number.
STATION_FIELDS = ("station_id", "longitude", "latitude", "altitude")
STATION_PAYLOAD = "station_id STRING, longitude DOUBLE, latitude DOUBLE, altitude DOUBLE"

# A landed topic record, the layout a Kafka source produces.
TOPIC_RECORD = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# One congestion window as stored.
CONGESTION_COLUMNS = (
    "window_start",
    "window_end",
    "station_id",
    "vehicle_count",
    "avg_speed",
    "congestion_state",
)

# A located congestion window (a snapshot row).
SNAPSHOT_COLUMNS = (
    "window_start",
    "window_end",
    "station_id",
    "vehicle_count",
    "avg_speed",
    "congestion_state",
    "longitude",
    "latitude",
    "altitude",
)

# A live-feed document as fetched.  Station elements stay VARIANT so that one
# malformed element (a scalar, a null, a station without sensors) is skipped on
# its own instead of nulling the whole typed array.
POLL_DOCUMENT = "dataUpdatedTime STRING, stations ARRAY<VARIANT>"

# A station-catalog page as fetched (a GeoJSON-like feature collection).
CATALOG_PAGE = "type STRING, dataUpdatedTime STRING, features ARRAY<VARIANT>"

# The stored congestion window table (partitioned by window_date, then by the micro-batch).
CONGESTION_TABLE = (
    "window_start TIMESTAMP, window_end TIMESTAMP, station_id INT, vehicle_count BIGINT, "
    "avg_speed DOUBLE, congestion_state STRING, window_date DATE, batch STRING"
)
