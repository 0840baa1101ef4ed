"""Session settings and shared storage locations.

Jobs write stored tables, stream checkpoints and lineage cuts under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  On a local master
without that setting a private temporary folder is used, which is only
appropriate for tests and laptops.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings roadflow jobs rely on.  Event times are instants; the session zone only
# affects how they print, but UTC keeps text output stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings roadflow expects on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints, from the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a temporary folder is created and registered as the checkpoint folder.  On a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor or be visible to other machines.
    """
    conf_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_CONF, None
    )
    if conf_dir:
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by the cluster"
        )
    local_dir = tempfile.mkdtemp(prefix="roadflow-")
    spark.conf.set(CHECKPOINT_DIR_CONF, local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/roadflow/{name}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Materialise ``df`` once into the shared checkpoint folder and return a
    DataFrame that reads it back.

    Used where a plan needs the same intermediate result twice (for a scalar
    and for the rows): the result is computed once, survives the loss of an
    executor, cuts the lineage, and is not registered in the session cache,
    so later queries are not served from it.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return df.checkpoint(eager=True)
