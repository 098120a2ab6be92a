"""Usage features per mobile number or subscription.

All window functions run over data pre-aggregated by day, half hour or category, never over raw rows. Window partition
sizes are therefore bounded by the date range or category hierarchy, even when traffic is heavily skewed to one number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    countDistinct,
    count_if,
    floor,
    get,
    greatest,
    lag,
    lit,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    unix_date,
    when,
)

from tallyband.functions.dates import TIMEBANDS, from_epoch_seconds
from tallyband.functions.keys import SORT_PREFIX_COLUMN, sort_prefix
from tallyband.operators.columns import unpivot_levels
from tallyband.operators.filters import filter_present
from tallyband.operators.ranking import top_per_group
from tallyband.plans.usage.feeds import (
    DAILY_LEVELS,
    counted_events,
    counted_usage,
    dated_usage,
    filter_timestamped_events,
)


def subscriber_timeband_profile(events: DataFrame) -> DataFrame:
    """Return each mobile number's usage seconds per time band and its main band. Ties go to the earlier band."""
    band_columns = {band: f"{band.lower()}_sec" for band in TIMEBANDS}
    duration_aggs = [
        F.sum(when(col("timeband") == band, col("duration_sec")).otherwise(0)).alias(
            name
        )
        for band, name in band_columns.items()
    ]
    band_totals = (
        filter_present(counted_events(events), "mobile_no")
        .groupBy("mobile_no")
        .agg(*duration_aggs)
    )
    max_duration = greatest(*band_columns.values())
    return band_totals.withColumns(
        {
            "main_timeband": coalesce(
                *[
                    when(col(name) == max_duration, band)
                    for band, name in band_columns.items()
                ]
            ),
            "main_share": max_duration
            / sum(col(name).cast("double") for name in band_columns.values()),
        }
    )


def subscriber_top_categories(usage: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` categories by duration per subscription and level, with their share of total duration."""
    group_cols = ["subscription_identifier", "category_level"]
    duration = col("total_visit_duration")
    unpivoted = filter_present(
        unpivot_levels(counted_usage(usage), DAILY_LEVELS), *group_cols, "category_name"
    )
    category_totals = (
        unpivoted.groupBy(*group_cols, "category_name")
        .agg(F.sum("duration").alias("total_visit_duration"))
        .withColumn(
            "duration_share",
            duration / F.sum(duration).over(Window.partitionBy(group_cols)),
        )
    )
    ranked = top_per_group(
        category_totals,
        group_cols,
        [duration.desc(), asc("category_name")],
        top_n,
        "category_rank",
    )
    return ranked.select(
        *group_cols, "category_rank", "category_name", duration, "duration_share"
    )


def rolling_usage_features(usage: DataFrame) -> DataFrame:
    """Compute rolling features per subscription, level 1 category and active day.

    The features are trailing and prior 7-day volume, trailing 7-day active days, and days since the previous use.
    """
    daily_usage = (
        filter_present(dated_usage(usage), "subscription_identifier")
        .groupBy(
            "subscription_identifier",
            col("category_level_1").alias("category_name"),
            "usage_date",
        )
        .agg(F.sum("total_byte").alias("volume_byte"))
        .withColumn("_day", unix_date("usage_date"))
    )
    date_window = Window.partitionBy(
        "subscription_identifier", "category_name"
    ).orderBy("_day")
    week_window = date_window.rangeBetween(-6, 0)
    prior_week_window = date_window.rangeBetween(-13, -7)
    features = {
        "volume_7d": F.sum("volume_byte").over(week_window),
        "volume_prior_7d": coalesce(
            F.sum("volume_byte").over(prior_week_window), lit(0)
        ),
        "active_days_7d": count("*").over(week_window).cast("int"),
        "days_since_previous": col("_day") - lag("_day").over(date_window),
    }
    return daily_usage.withColumns(features).drop("_day")


def usage_spikes(
    usage: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 5,
    factor: int = 10,
) -> DataFrame:
    """Return the days on which a mobile number's volume exceeds ``factor`` times its rolling median.

    The median covers active days in the preceding ``lookback_days`` and requires at least ``min_history_days`` of them.
    """
    lookback_window = (
        Window.partitionBy("mobile_no")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_usage = (
        filter_present(dated_usage(usage), "mobile_no")
        .groupBy("mobile_no", "usage_date")
        .agg(F.sum("total_byte").alias("volume_byte"))
        .withColumn("_history", collect_list("volume_byte").over(lookback_window))
        .withColumns(
            {"_history": sort_array("_history"), "history_days": size("_history")}
        )
    )
    lower, upper = (
        get("_history", shiftright(col("history_days") - offset, 1))
        for offset in (1, 0)
    )
    # Use decimals to keep the comparison exact for volumes that exceed double precision.
    median = (lower.cast("decimal(20,0)") + upper) / 2
    spikes = daily_usage.filter(
        (col("history_days") >= min_history_days)
        & (col("volume_byte") > median * factor)
    )
    return spikes.withColumn("median_byte", median.cast("double")).drop("_history")


def usage_sessions(events: DataFrame, max_gap_sec: int = 1800) -> DataFrame:
    """Sessionize events per mobile number, splitting after more than ``max_gap_sec`` seconds with no event running.

    Events that start in the same time bucket are at most ``max_gap_sec`` apart, so they always share a session.
    Pre-aggregating by bucket spreads a hot key across many tasks and leaves only the buckets to be sorted.
    """
    time_buckets = (
        filter_timestamped_events(events)
        .withColumn("slot", floor(col("start_second") / (max_gap_sec + 1)))
        .groupBy(sort_prefix("mobile_no", "slot"), "mobile_no", "slot")
        .agg(
            F.min("start_second").alias("start"),
            F.max(col("start_second") + col("duration_sec")).alias("end"),
            count("*").alias("events"),
            F.sum("volume_byte").alias("volume"),
            collect_set("application").alias("apps"),
        )
        .withColumn(SORT_PREFIX_COLUMN, sort_prefix("mobile_no"))
    )
    bucket_window = Window.partitionBy(SORT_PREFIX_COLUMN, "mobile_no").orderBy("slot")
    gap_sec = col("start") - F.max("end").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first_in_bucket = coalesce("position", lit(0)) == 0
    return (
        time_buckets.withColumn("opens", gap_sec > max_gap_sec)
        .withColumn(
            "session",
            count_if("opens").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .select("*", posexplode_outer("apps").alias("position", "application"))
        .groupBy(SORT_PREFIX_COLUMN, "mobile_no", "session")
        .agg(
            from_epoch_seconds(F.min("start")).alias("session_start"),
            (F.max("end") - F.min("start")).alias("span_sec"),
            F.sum(when(is_first_in_bucket, col("events"))).alias("event_count"),
            countDistinct("application").alias("applications"),
            F.sum(when(is_first_in_bucket, col("volume"))).alias("volume_byte"),
        )
        .drop(SORT_PREFIX_COLUMN, "session")
    )
