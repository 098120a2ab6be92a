"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Lineage is only ever cut by writing to that folder, so a lost executor never takes a result with it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# An Arrow batch sent to Python occupies several off-heap buffers, which Spark can neither track nor spill.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "2m"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyband-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application for cleanup after it ends."""
    app_dir = f"tallyband-{spark.sparkContext.applicationId}"
    return f"{shared_folder(spark).rstrip('/')}/{app_dir}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics. Upstream
    shuffle files are cleaned up, so executor disks hold only one step of a job at a time. Rows are sent to Python in
    small Arrow batches.
    """
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, label)
    with preferring(spark, SHUFFLE_CLEANUP_SETTING, True), preferring(
        spark, ARROW_BATCH_SETTING, ARROW_BATCH_SIZE
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str | bool) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it explicitly."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for repeated reads within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
