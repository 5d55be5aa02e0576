"""Session helpers: a tuned local session for tests and tools, and lineage roots."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Lookups are joined by broadcast only when Spark's own size estimate or
    # AQE's runtime statistics prove them below this bound.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(
    app_name: str = "chanlens",
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Jobs that cut lineage or keep streaming state write beneath this folder.
    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a folder inside the session's warehouse directory - the
    storage Spark itself uses for managed tables - is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_chanlens_state"
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, data_dir: str, *parameters) -> str:
    """Where a job keeps its outputs and state unless told otherwise.

    One folder per job, data folder (as written) and parameters, so a rerun finds it again.
    """
    key = "|".join(map(str, (data_dir.rstrip("/"), *parameters)))
    return f"{checkpoint_root(spark)}/chanlens/{job}-{hashlib.sha1(key.encode()).hexdigest()[:12]}"
