"""Spark session configuration and shared storage helpers."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Minimum default shuffle partition count on a cluster, where some executors may not be up yet.
CLUSTER_PARTITIONS = 2000

REQUIRED_SETTINGS = {
    # Use UTC for day and month boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Optional defaults applied by `build_session`. Externally created sessions work without them.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark otherwise records only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Clean up a batch's intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression would slow query planning for every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch runs the same generated code, which must be recompiled if evicted from this cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each stream its own class loader, so streams could not share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "freshet",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured Spark session. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map=PREFERRED_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if spark.conf.get(PARTITIONS_SETTING, None) is None:
        cores = spark.sparkContext.defaultParallelism
        num_partitions = (
            cores if is_local_mode(spark) else max(4 * cores, CLUSTER_PARTITIONS)
        )
        spark.conf.set(PARTITIONS_SETTING, num_partitions)
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to an existing session."""
    _apply_settings(spark, REQUIRED_SETTINGS)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, original_settings)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return spark.sparkContext.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a unique folder or table name prefixed with `label`."""
    return f"{label}_{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage to avoid recomputation, even after executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
