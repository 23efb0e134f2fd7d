"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time, adaptive execution with
# skew splitting, and partition coalescing so small inputs do not pay for
# hundreds of empty shuffle tasks.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tarmac",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None, warehouse: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``driver_memory`` matters in local mode, where the tasks run inside the
    driver JVM; it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor can reach. Only when the setting is absent (a local session
    in tests) is a folder under the session's warehouse used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_tarmac_checkpoints")
        root = spark.sparkContext.getCheckpointDir()  # a folder of this session's own in there
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tarmac/{name}/{uuid.uuid4().hex}"
