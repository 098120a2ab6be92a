"""Size-aware broadcast hints for lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# On-disk size. The table can be many times larger in memory and still fit comfortably on each executor.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if its estimated size is at most ``MAX_BROADCAST_BYTES``.

    Larger tables and tables of unknown size fall back to a shuffle join, where Spark splits skewed partitions.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(lookup_df) if size_bytes <= MAX_BROADCAST_BYTES else lookup_df
