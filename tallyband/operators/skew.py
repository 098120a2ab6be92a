"""Salted aggregation that adds group totals to each row when skewed groups are too large for one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64


def salt_column(df: DataFrame, *columns: str) -> Column:
    """Return a salt: the hash of ``columns`` modulo the shuffle partition count, a group's maximum parallelism."""
    return pmod(
        xxhash64(*columns),
        lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggs: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add per-``key`` aggregates to each row, dropping rows with a null key.

    ``aggs`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its input expression. A window over
    ``key`` would send a hot key to one task. Instead, rows are salted on ``salt_by`` and pre-aggregated, the window
    runs over only the partial aggregates, and the result is joined back on key and salt.
    """
    salted_df = df.withColumn("_salt", salt_column(df, salt_by))
    subtotals_df = salted_df.groupBy(key, "_salt").agg(
        *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggs.items()]
    )
    window = Window.partitionBy(key)
    totals_df = subtotals_df.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df, [key, "_salt"]).drop("_salt")
