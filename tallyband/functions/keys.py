"""Helper keys for grouping and joining."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

SORT_PREFIX_COLUMN = "_prefix"


def sort_prefix(*keys: str) -> Column:
    """Return a hash of ``keys`` to use as the leading sort key. Grouping and join results are unaffected.

    Spark sorts quickly only when the first eight bytes of the leading key distinguish rows, and mobile numbers share
    a common prefix. Sort-merge joins, windows and aggregations with string or set buffers all sort. In a join, the
    keys must have the same types on both sides.
    """
    return xxhash64(*keys).alias(SORT_PREFIX_COLUMN)


def bucket_by_row_position(num_buckets: Column | int) -> Column:
    """Bucket a file scan's rows by file name and row index. Deterministic, and spreads duplicates across buckets."""
    return pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_buckets)
    )
