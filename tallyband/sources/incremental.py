"""Incremental upserts into a summary table, with each batch applied exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, to_json, xxhash64

from tallyband.operators.sizing import estimate_tasks_for_rows
from tallyband.sources.folders import Folder, Ledger
from tallyband.sources.parquet import (
    Writer,
    partition_folder,
    replace_partitions,
    scan_parquet,
    write_partitioned,
)
from tallyband.workspace import checkpoint, preferring

DELIVERY = "delivery"
BUCKET, SLOT = "bucket", "slot"

# Default for small feeds. For large feeds, aim for about 1 GB per bucket within each partition.
BUCKETS = 2

# If output files would average fewer rows than this, the merge adds a second shuffle to rebalance by bucket.
MIN_FILE_ROWS = 20_000

# Tasks that copy totals sort them by output directory, and the decompressed data is over 10x this size.
COPY_BYTES_PER_TASK = "32m"


@dataclass(frozen=True)
class RunningTotals:
    """Aggregate state with one row per key, stored in a hidden directory of the table at ``path``.

    Each partition is split into ``buckets`` by a hash of ``bucket_by``. ``fold`` aggregates rows from multiple
    batches into one row per key. A batch reads and rewrites only the buckets it affects, so its cost does not
    depend on the number of earlier batches.

    Each bucket is double-buffered. A merge reads the active slot and writes the inactive one, which becomes active
    only when the batch is committed to the ledger, so an interrupted merge is safe to retry. Concurrent merges into
    the same table are not supported.
    """

    path: str
    partition_by: str
    bucket_by: str
    fold: Callable[[DataFrame], DataFrame]
    buckets: int = BUCKETS

    def merged(self, spark: SparkSession) -> Ledger:
        """Return the ledger of committed batches."""
        return Ledger(spark, f"{self.path}/_merged")

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column computed from the hash of ``bucket_by``."""
        return df.withColumn(
            BUCKET,
            pmod(xxhash64(col(self.bucket_by).cast("string")), lit(self.buckets)),
        )

    def add(
        self,
        subtotals: DataFrame,
        batch_id: int,
        publish: Callable[[DataFrame, DataFrame], None],
    ) -> bool:
        """Merge a batch and call ``publish`` with the affected buckets before and after the merge.

        Returns False if the batch was already committed.
        """
        spark = subtotals.sparkSession
        committed = self.merged(spark)
        state_dir = Folder(spark, f"{self.path}/_totals")
        if batch_id in committed:
            return False
        if state_dir.find("", "_buckets-*") not in ([], [f"_buckets-{self.buckets}"]):
            raise ValueError(f"{self.path} was not made with {self.buckets} buckets")
        state_dir.mark(f"_buckets-{self.buckets}")

        batch_df = checkpoint(subtotals)
        bucket_key = to_json(struct(self.partition_by, BUCKET))
        affected_df = self.bucketed(batch_df).select(
            bucket_key, col(self.partition_by).cast("string"), BUCKET
        )
        bucket_counts = (
            affected_df.toDF("place", "value", BUCKET)
            .groupBy("place", "value", BUCKET)
            .count()
            .collect()
        )
        folders = {
            key: f"{partition_folder(self.partition_by, value)}/{BUCKET}={bucket}"
            for key, value, bucket, _ in bucket_counts
        }
        if folders:
            versions = {
                folder: _current_version(state_dir, folder, committed)
                for folder in folders.values()
            }

            def read_state(version_offset: int) -> DataFrame:
                slots = [
                    f"{folder}/{SLOT}={(n + version_offset) % 2}"
                    for folder, n in versions.items()
                    if n + version_offset
                ]
                return (
                    scan_parquet(spark, state_dir.path, batch_df.schema, slots)
                    if slots
                    else batch_df.limit(0)
                )

            before_df = read_state(0)
            next_slot = (
                ~bucket_key.isin(
                    [key for key, folder in folders.items() if versions[folder] % 2]
                )
            ).cast("int")
            row_count = before_df.count() + sum(row["count"] for row in bucket_counts)
            combined_df, write = self._arranged(
                before_df.unionByName(batch_df), row_count, len(folders)
            )
            aggregated_df = self.bucketed(
                self.fold(combined_df).to(batch_df.schema.toNullable())
            )
            write(
                aggregated_df.withColumn(SLOT, next_slot),
                state_dir.path,
                self.partition_by,
                BUCKET,
                SLOT,
            )
            for folder, version in versions.items():
                state_dir.mark(
                    f"{folder}/{SLOT}={(version + 1) % 2}/_version_{version + 1}_{batch_id}"
                )
            publish(before_df, read_state(1))
        committed.record(batch_id)
        return True

    def _arranged(
        self, df: DataFrame, row_count: int, num_folders: int
    ) -> tuple[DataFrame, Writer]:
        """Return the aggregation input, repartitioned if large enough, and the writer to use for the result.

        Range partitioning on ``partition_by`` and ``bucket_by`` keeps each key in one task and limits each task to
        a few output directories, so a single shuffle serves both the aggregation and the write.
        """
        num_tasks = estimate_tasks_for_rows(df.sparkSession, row_count)
        if row_count < MIN_FILE_ROWS * (num_folders + num_tasks * self.buckets):
            return df, write_partitioned
        return (
            df.repartitionByRange(num_tasks, self.partition_by, self.bucket_by),
            replace_partitions,
        )


def _current_version(state_dir: Folder, bucket_path: str, committed: Ledger) -> int:
    """Return a bucket's version, which is the number of committed batches that have updated it."""
    markers = (
        marker.split("_")[-2:]
        for marker in state_dir.find(bucket_path, f"{SLOT}=*/_version_*")
    )
    return max(
        (int(version) for version, batch_id in markers if batch_id in committed),
        default=0,
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A plain partitioned Parquet table of running totals, optionally transformed by ``present``."""

    totals: RunningTotals
    schema: str
    present: Callable[[DataFrame], DataFrame] = lambda totals: totals

    @property
    def path(self) -> str:
        return self.totals.path

    def merged(self, spark: SparkSession) -> Ledger:
        """Return the ledger of committed batches."""
        return self.totals.merged(spark)

    def merge(self, subtotals: DataFrame, batch_id: int) -> bool:
        """Upsert a batch of subtotals. Return False if the batch was already committed."""

        def publish(_before_df: DataFrame, after_df: DataFrame) -> None:
            output_df = self.present(after_df)
            # Untransformed totals need no rebalance: their files are already split by partition and bucket.
            write = replace_partitions if output_df is after_df else write_partitioned
            with preferring(
                after_df.sparkSession,
                "spark.sql.files.maxPartitionBytes",
                COPY_BYTES_PER_TASK,
            ):
                write(
                    self.totals.bucketed(output_df),
                    self.path,
                    self.totals.partition_by,
                    BUCKET,
                )

        return self.totals.add(subtotals, batch_id, publish)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        return scan_parquet(spark, self.path, self.schema)
