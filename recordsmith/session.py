"""Session settings and the shared working folder used for tables, checkpoints and topics."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Runtime settings every job relies on.

    A key given twice in one JSON object keeps its last value, as a JSON reader in most languages
    does; without this setting Spark's VARIANT parser rejects the whole record.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), a fresh folder is made and set, so later
    calls in the same session share it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="recordsmith-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder unique to one run of one job, under the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
