"""Task count estimates for stages whose data expands after the shuffle, which adaptive execution cannot predict."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

SHARD_COLUMN = "_shard"

# Shards are hash-partitioned across tasks, so each task needs several for the load to balance.
SHARDS_PER_TASK = 4

# Divides the advisory partition size to allow for decompression and the fan-out to four category levels.
GROWTH_FACTOR = 8

# One aggregated row uses about as much memory as this many on-disk feed bytes do after expansion.
STORED_BYTES_PER_ROW = 12

# Minimum input size that justifies running a task on a separate core.
MIN_TASK_BYTES = 128 * 1024

# Upper bound on task estimates, unless spark.sql.shuffle.partitions is higher.
MAX_TASKS = 10_000


def estimate_tasks(*dfs: DataFrame) -> int:
    """Estimate a task count that bounds input per task, using the source file sizes of ``dfs``. No rows are read.

    Falls back to the session's shuffle partition count if the size is unknown.
    """
    spark = dfs[0].sparkSession
    plan_leaves = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    ]
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes()
        for leaves in plan_leaves
        for i in range(leaves.size())
    )
    conf = spark._jsparkSession.sessionState().conf()
    return (
        _estimate_tasks_for_bytes(spark, size_bytes)
        if size_bytes < conf.defaultSizeInBytes()
        else conf.numShufflePartitions()
    )


def estimate_tasks_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Estimate a task count that bounds rows per task. ``num_rows`` is the row count after any fan-out."""
    return _estimate_tasks_for_bytes(spark, num_rows * STORED_BYTES_PER_ROW)


def _estimate_tasks_for_bytes(spark: SparkSession, stored_bytes: float) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    tasks_by_size = (
        stored_bytes
        * GROWTH_FACTOR
        / spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    tasks_by_cores = min(
        spark.sparkContext.defaultParallelism, stored_bytes / MIN_TASK_BYTES
    )
    return min(
        math.ceil(max(tasks_by_size, tasks_by_cores, 2)),
        max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


@dataclass(frozen=True)
class Shards:
    """Sharding scheme that hashes ``keys`` into ``count`` shards per table partition, distributed across ``tasks``.

    Each task handles few table partitions and each table partition spans few tasks, so one repartition serves later
    aggregations, joins and writes. This requires the shard to be part of every grouping key and join key.
    """

    partition_by: str
    keys: Sequence[str]
    count: int
    tasks: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        num_rows: int,
        partition_by: str,
        num_partitions: int,
        keys: Sequence[str],
    ) -> "Shards":
        """Create a sharding scheme sized for ``num_rows`` rows across ``num_partitions`` table partitions."""
        num_tasks = estimate_tasks_for_rows(spark, num_rows)
        return cls(
            partition_by,
            keys,
            math.ceil(SHARDS_PER_TASK * num_tasks / max(num_partitions, 1)),
            num_tasks,
        )

    def column(self) -> Column:
        """Return the shard ID expression."""
        return pmod(xxhash64(*self.keys), lit(self.count)).alias(SHARD_COLUMN)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by table partition and shard. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.tasks, self.partition_by, self.column())
