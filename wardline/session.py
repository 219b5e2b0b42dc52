"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split join partitions skewed by a hot visit or patient key, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Event tables compress to a few bytes per row, so even small files and shuffle blocks benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Omit the codegen stage id so identical plan fragments compile to the same class anywhere in a query.
    "spark.sql.codegen.useIdInClassName": "false",
    # Per-code sketches have a few thousand groups; the default of 128 would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state holds every measurement, so it must spill to disk and be checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Grouping or sorting events takes 10-30x their file or shuffle block size in memory, and most groups have only one or
# two rows. Use smaller partitions than Spark's 128 MB and 64 MB defaults, so larger tables scale out to more tasks.
EVENT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Parquet files can only be split at row group boundaries.
    "parquet.block.size": str(16 << 20),
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study compiles several hundred plan fragments, many of which are reused across folds and cohorts.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "wardline", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **settings}
    )
    if master:
        builder = builder.master(master)
    return apply_job_settings(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_config_defaults(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` and, in local mode, a shuffle partition count, without overriding existing values."""
    sc = spark.sparkContext
    local_settings = (
        {"spark.sql.shuffle.partitions": str(2 * sc.defaultParallelism)}
        if _is_local(spark)
        else {}
    )
    return _set_config_defaults(spark, JOB_SETTINGS | local_settings)


def apply_event_settings(spark: SparkSession) -> SparkSession:
    """Apply the job settings and ``EVENT_SETTINGS`` as defaults, to limit per-task memory when processing events."""
    return _set_config_defaults(apply_job_settings(spark), EVENT_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. On a cluster such a folder would exist on one
    machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="wardline-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
