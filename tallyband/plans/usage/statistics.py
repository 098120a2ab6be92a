"""Distribution statistics for event volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tallyband.plans.usage.feeds import counted_events

# The relative rank error of an estimate is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Quantile sketches store doubles, so volumes above this value lose precision.
MAX_EXACT_DOUBLE_INT = 2**53


def approx_volume_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of event volume per app and time band using mergeable quantile sketches.

    An estimate that lost precision as a double is replaced by the smallest observed volume that rounds to it.
    """
    counted_df = counted_events(events)
    keys = ["application", "timeband"]
    volume = col("volume_byte")
    estimates = percentile_approx(
        volume.cast("double"), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    stats_df = counted_df.groupBy(struct(*keys).alias("group")).agg(
        count("*").alias("n"), estimates.alias("all")
    )
    # Filter on the stored columns so that predicate pushdown can skip nearly all of the feed.
    may_round = (col("dw_byte") >= MAX_EXACT_DOUBLE_INT // 2) | (
        col("ul_byte") >= MAX_EXACT_DOUBLE_INT // 2
    )
    large_df = counted_df.filter(may_round).groupBy(
        struct(*keys).alias("group"), volume.cast("double").alias("estimate")
    )
    exploded_df = stats_df.select(
        "group", "n", posexplode("all").alias("position", "estimate")
    )
    joined_df = exploded_df.join(
        large_df.agg(F.min(volume).alias("real")), ["group", "estimate"], "left"
    )
    value = coalesce("real", col("estimate").try_cast("bigint"))
    percentile_cols = [
        F.max(when(col("position") == position, value)).alias(f"p{pct}_byte")
        for position, pct in enumerate(percentiles)
    ]
    return joined_df.groupBy(*[f"group.{key}" for key in keys]).agg(
        F.max("n").alias("event_count"), *percentile_cols
    )
