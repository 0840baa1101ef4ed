"""Landed input tables.

A data folder holds one Parquet table per input, named ``<table>.parquet``:

* ``tms_readings`` and ``station_messages`` - topic records as landed from the
  broker (``key``, ``value``, ``topic``, ``partition``, ``offset``,
  ``timestamp``, ``timestampType``);
* ``traffic_polls`` - raw live-feed documents (``poll_id``, ``fetched_at``, ``body``);
* ``station_catalog`` - raw catalog pages (``page_id``, ``fetch_id``, ``page_no``,
  ``fetched_at``, ``body``);
* ``snapshot_requests`` - logged map requests (``request_id``, ``received_at``, ``start``);
* ``station_sensors`` - register of sensors (``station_id``, ``sensor_id``, ``measure``,
  ``direction``, ``lane``);
* ``station_segments`` - length of each station's road segment (``station_id``, ``length_m``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "tms_readings"
STATION_MESSAGES = "station_messages"
TRAFFIC_POLLS = "traffic_polls"
STATION_CATALOG = "station_catalog"
SNAPSHOT_REQUESTS = "snapshot_requests"
STATION_SENSORS = "station_sensors"
STATION_SEGMENTS = "station_segments"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Landed tables that grow with the traffic and are processed record by record
# (poll documents are first deduplicated by id, a shuffle that spreads them
# anyway; the other tables grow only with the number of stations or requests).
LARGE_TABLES = (READINGS,)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table as a batch DataFrame; the large ones are spread
    over the cluster (see :func:`spread`)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if name in LARGE_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Give an under-partitioned input at least one partition per core.

    A large landed table is split by its files and row groups, and is left
    alone.  A table stored as a single row group would otherwise be decoded by
    one task, so it is dealt round-robin to ``defaultParallelism`` partitions
    first (a shuffle of raw records that only happens when it adds
    parallelism).
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if leaves_cores_idle(df) else df


def leaves_cores_idle(df: DataFrame) -> bool:
    """Whether a scan has fewer partitions than the cluster has cores."""
    try:
        return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan's own split.
        return False


def split_source_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for a streaming file source.

    A file source watches a folder.  A path naming one landed file is watched
    through its parent folder with a name filter.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(target) and files.getFileStatus(target).isFile():
        return target.getParent().toString(), target.getName()
    return path, None
