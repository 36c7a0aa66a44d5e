"""Spark session helpers.

``tune`` sets the SQL options the jobs rely on; it only touches session-level SQL
settings, so it is safe on a shared cluster session. ``local_session`` builds a
small local session for tests and trial runs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Session options the plans expect. Joins on (doc_key, block_id) reuse a partitioning
# on doc_key instead of shuffling again when not every join key must be a cluster key.
JOB_SQL_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # frames that are written once get as many partitions as their rows need
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SQL_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names it; only when it is unset (local tests) a fresh temporary folder is
    taken and registered.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        spark.sparkContext.setCheckpointDir(conf_value)
        return spark.sparkContext.getCheckpointDir() or conf_value
    if spark.sparkContext.master.split("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="berkas-ckpt-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    It is cached for the duration of the write, so the plan runs once, not once for the
    count and again for the checkpoint files, and later plans know its true size.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "berkas",
                  checkpoint: str | None = None) -> SparkSession:
    """A local session for tests and trial runs; ``checkpoint`` names its checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    for key, value in JOB_SQL_OPTIONS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
