"""Stored tables that streams write, in any storage format.

Each micro-batch is stored under a name of its own (the column ``batch``), so one that is
retried replaces what it left, and no row is stored twice.  Any number of queries, or a new
checkpoint, can write to one table.  A keyed table is one whose readers keep the latest row of
each key (:func:`latest_rows`): merging the same rows again changes nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Formats stored as folders of files; others are reached through their own connector.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other query's batches have."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{int(batch_id)}"


@dataclass(frozen=True)
class StoredTable:
    """Where and in which format a table is stored.

    ``fmt`` is any format that Spark can read and write; ``options`` go to its reader and
    writer.  For a connector without files (a document store, for example) ``path`` may be
    empty; it appends, and needs a key of its own to tell a retried micro-batch.
    """

    path: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows stored so far."""
        reader = spark.read.schema(schema).format(self.fmt).options(**self.options)
        return reader.load(self.path) if self.path else reader.load()

    def write(self, rows: DataFrame, by=()) -> None:
        """Store rows that carry their ``batch``, replacing only the partitions (``by``, then
        ``batch``) that the rows belong to."""
        writer = rows.write.format(self.fmt).options(**self.options)
        if self.fmt not in FILE_FORMATS:
            writer = writer.mode("append")
            return writer.save(self.path) if self.path else writer.save()
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch").save(self.path)

    def write_batch(self, rows: DataFrame, batch: str, by=()) -> None:
        """Store one micro-batch: one file for each value of ``by``, or one in all."""
        rows = rows.repartition(*by) if by else rows.coalesce(1)
        self.write(rows.withColumn("batch", F.lit(batch)), by)

    def create(self, spark: SparkSession, schema: str, by=()) -> None:
        """Make an empty table readable; an existing one stays as it is."""
        if self.fmt in FILE_FORMATS:
            self.write(spark.createDataFrame([], schema), by)


def as_table(table: StoredTable | str) -> StoredTable:
    """A plain path is a Parquet table."""
    return StoredTable(table) if isinstance(table, str) else table


def latest_rows(rows: DataFrame, keys, order) -> DataFrame:
    """Per key, the row that comes last in ``order`` (column names)."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("row"))
    return latest.select(*keys, "row.*")
