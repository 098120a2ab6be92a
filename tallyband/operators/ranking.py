"""Previews, top-k per group and consecutive row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, spark_partition_id, when

from tallyband.workspace import checkpoint


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows. Without ``order_by``, the scan stops as soon as it has enough rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the group limit within each partition before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def number_in_order(
    df: DataFrame, order_by: str, condition: Column, index_col: str
) -> DataFrame:
    """Assign consecutive 0-based indices to rows matching ``condition``; other rows get null.

    Rows are range-partitioned and sorted by ``order_by``, which must be unique. Each partition is numbered
    independently, then offset by the number of matching rows in the preceding partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id())
    )
    counts = dict(partitioned_df.groupBy("_range").agg(count_if(condition)).collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=0,
        )
    )
    running_count = count_if(condition).over(
        Window.partitionBy("_range").orderBy(order_by)
    )
    global_index = get(lit(offsets), col("_range")) + running_count - 1
    return partitioned_df.withColumn(index_col, when(condition, global_index)).drop(
        "_range"
    )
