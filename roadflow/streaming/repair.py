"""Repair of the stored window table: windows that lost late readings get their full values.

A stream drops a reading whose window it has finished already.  The repair recomputes such
windows from the whole topic and merges them into the stored table, rewriting only the dates
and micro-batches that hold a changed window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.sizing import broadcast_if_small
from roadflow.operators.windows import assign_windows, classify_windows, with_window_date
from roadflow.schemas import CONGESTION_TABLE
from roadflow.session import reliable_checkpoint
from roadflow.streaming.congestion import PARTITIONED_BY
from roadflow.streaming.tables import StoredTable, as_table

KEYS = ("window_date", "window_start", "station_id")
VALUES = ("vehicle_count", "avg_speed", "congestion_state")
# Windows that the stream never stored are added under this name.
REPAIR_BATCH = "repair"


def recompute_windows(clean: DataFrame, wanted: DataFrame) -> DataFrame:
    """The windows of ``wanted`` (window_start, station_id) over all clean readings; only
    readings in one of them are shuffled."""
    inside = assign_windows(clean).join(broadcast_if_small(wanted), ["window_start", "station_id"], "left_semi")
    stats = inside.groupBy("window_start", "window_end", "station_id").agg(
        F.count("entry_id").alias("vehicle_count"), F.avg("value").alias("avg_speed")
    )
    return classify_windows(stats)


def repair_window_table(spark: SparkSession, table: StoredTable | str, windows: DataFrame) -> DataFrame:
    """Merge recomputed ``windows`` into the stored table.

    Returns one row per given window: its key, the stored values before (``old_...``, null if
    it was missing) and its values now.  Values that agree (mean speeds within 1e-9) aren't
    written again, so a second repair with the same windows changes nothing.  The table must be
    in a file format.  The stream can go on meanwhile: it never writes to a finished micro-batch.
    """
    table = as_table(table)
    windows = reliable_checkpoint(with_window_date(windows))
    dates = [r[0] for r in windows.select("window_date").distinct().collect()]  # days of the history at most
    stored = table.read(spark, CONGESTION_TABLE).where(F.col("window_date").isin(dates))
    now = windows.select(*KEYS, F.col("window_end").alias("new_end"), *[F.col(c).alias(f"new_{c}") for c in VALUES])
    both = stored.join(now.withColumn("given", F.lit(True)), list(KEYS), "full_outer")
    same = F.abs(F.col("avg_speed") - F.col("new_avg_speed")) < 1e-9
    for c in ("vehicle_count", "congestion_state"):
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    changed = F.col("given").isNotNull() & ~F.coalesce(same, F.lit(False))
    # stored before the files that it reads are replaced
    both = reliable_checkpoint(both.withColumns({"changed": changed, "batch": F.coalesce("batch", F.lit(REPAIR_BATCH))}))

    parts = both.where("changed").select(*PARTITIONED_BY, "batch").distinct()
    if not parts.isEmpty():
        value = lambda c: F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
        rewritten = both.join(broadcast_if_small(parts), [*PARTITIONED_BY, "batch"], "left_semi").select(
            "window_start", F.coalesce("window_end", "new_end").alias("window_end"), "station_id", *map(value, VALUES), "window_date", "batch"
        )
        table.write(rewritten.repartition(*PARTITIONED_BY, "batch"), PARTITIONED_BY)
    return both.where("given").select(
        "window_start",
        F.coalesce("window_end", "new_end").alias("window_end"),
        "station_id",
        *[F.col(c).alias(f"old_{c}") for c in VALUES],
        *[F.col(f"new_{c}").alias(c) for c in VALUES],
    )
