"""Fixed-size sketches for distinct counts, heavy hitters and column profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Partial sketches are first merged into this many groups so that no single task has to read them all.
MERGE_GROUPS = 256

# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
COUNTERS_PER_HEAVY_VALUE = 16


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch. Supports any type and counts empty strings."""
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def merged_distinct_count(sketch_col: str) -> Column:
    """Aggregate HyperLogLog sketches into the approximate distinct count of their union."""
    return coalesce(hll_sketch_estimate(hll_union_agg(sketch_col)), lit(0))


def _merge_group() -> Column:
    """Derive the merge group from the partition ID, so it is stable across task retries."""
    return pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("_group")


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = 1000
) -> DataFrame:
    """Find values that make up at least ``1 / one_in`` of their column's non-null rows, in a single scan.

    Values below half that threshold are never reported, and the error in ``approx_rows`` is under half the threshold.
    """
    num_counters = COUNTERS_PER_HEAVY_VALUE * one_in
    unpivoted_df = df.unpivot(
        [],
        [col(name).cast("string").alias(name) for name in columns],
        "column_name",
        "key_value",
    )
    sketches_df = (
        unpivoted_df.filter(col("key_value").isNotNull())
        .groupBy("column_name", _merge_group())
        .agg(
            call_function(
                "approx_top_k_accumulate", col("key_value"), lit(num_counters)
            ).alias("sketch"),
            count("*").alias("filled"),
        )
        .groupBy("column_name")
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), lit(num_counters)
            ).alias("sketch"),
            F.sum("filled").alias("filled"),
        )
    )
    candidates = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        sketches_df.select("column_name", "filled", inline(candidates))
        .filter(col("count") >= col("filled") * 0.75 / one_in)
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: row and null counts, exact min and max as strings, approximate distinct count."""
    aliased_df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    row_count = coalesce(F.sum("rows"), lit(0))
    partial_aggs = [count("*").alias("rows")]
    profiles = []
    for alias, original_name in zip(aliased_df.columns, df.columns):
        partial_aggs += [
            count(alias).alias(f"{alias}_filled"),
            F.min(alias).alias(f"{alias}_min"),
            F.max(alias).alias(f"{alias}_max"),
            distinct_sketch(col(alias)).alias(f"{alias}_sketch"),
        ]
        profile = struct(
            lit(original_name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - coalesce(F.sum(f"{alias}_filled"), lit(0))).alias(
                "null_count"
            ),
            F.min(f"{alias}_min").cast("string").alias("min_value"),
            F.max(f"{alias}_max").cast("string").alias("max_value"),
            merged_distinct_count(f"{alias}_sketch").alias("approx_distinct"),
        )
        profiles.append(profile)
    merged_df = (
        aliased_df.groupBy(_merge_group())
        .agg(*partial_aggs)
        .agg(array(*profiles).alias("profiles"))
    )
    return merged_df.select(inline("profiles"))
