"""Time-band job: aggregate usage by mobile number, app category and time band, and join it to the daily totals."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from tallyband.functions.dates import parse_day
from tallyband.functions.keys import SORT_PREFIX_COLUMN, sort_prefix
from tallyband.operators.columns import (
    cast_to_string,
    project_columns,
    require_columns,
    unpivot_levels,
)
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.sizing import SHARD_COLUMN, Shards, estimate_tasks
from tallyband.plans.usage.daily import SUBSCRIBER_CATEGORY
from tallyband.plans.usage.feeds import (
    BAND_MEASURES,
    DAY,
    LEVELS,
    MASTER_LEVELS,
    TOTALS,
    Days,
    validate_categories,
    filter_events_by_days,
    sum_totals,
)
from tallyband.sources.parquet import (
    overwrite_partitions,
    replace_partitions,
    scan_day_partition,
    scan_parquet,
)
from tallyband.workspace import preferring

BAND = ["mobile_no", DAY, "timeband"]
BAND_KEY = ["mobile_no", "category_level", "category_name", "timeband", DAY]
DAILY_TOTALS = {f"{total}_daily": total for total in TOTALS}

# Maximum number of distinct priorities to encode as integer ranks. Above this, they are compared as strings.
MAX_RANKED_PRIORITIES = 1000

# When enabled, Spark reshuffles both sides of a join even if they are already co-partitioned by shard.
CO_PARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def _prepare_category_master(categories: DataFrame) -> DataFrame:
    application = col("application_id").alias("application")
    return validate_categories(categories).select(
        application, *LEVELS, col("priority").cast("string")
    )


def join_categories(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join events to their app categories. Unknown apps are dropped; duplicate master rows duplicate events."""
    return events.join(
        broadcast_if_small(_prepare_category_master(categories)), "application"
    )


def pick_priority() -> Column:
    """Return an aggregate that picks a non-null priority per group, using the minimum to keep reruns deterministic."""
    return F.min("priority").alias("priority")


def sum_bands(subtotals: DataFrame, shards: Shards | None = None) -> DataFrame:
    """Aggregate the priority and five totals per band key, keeping a band's rows adjacent for better compression."""
    shard_cols = [shards.column()] if shards else []
    bands = subtotals.groupBy(sort_prefix(*BAND), *BAND_KEY, *shard_cols).agg(
        pick_priority(), *sum_totals(TOTALS)
    )
    return bands.select(
        "mobile_no",
        "category_level",
        "category_name",
        "priority",
        *TOTALS,
        "timeband",
        DAY,
    )


def sum_timeband_usage(
    events: DataFrame,
    categories: DataFrame,
    days: Days | None = None,
    shards: Shards | None = None,
) -> DataFrame:
    """Aggregate events by mobile number, category, time band and day, for ``days`` or all valid dates.

    Events are pre-aggregated by app, which reduces even a heavily skewed mobile number to one row per app and band.
    These narrow rows are repartitioned by band, so the 4x larger unpivoted data needs no shuffle. The partition count
    scales with the input size so that the unpivoted rows fit in memory. Priorities are encoded as integer ranks because
    ``min`` on strings forces a sort-based aggregation. If ``shards`` is given, the result is partitioned by those
    mobile number shards.
    """
    app_totals = (
        filter_events_by_days(events, days)
        .groupBy(*BAND, "application")
        .agg(*sum_totals(BAND_MEASURES))
    )
    master, priority = _prepare_category_master(categories), col("priority")
    priorities = sorted(
        name
        for (name,) in master.select(priority)
        .dropna()
        .distinct()
        .take(MAX_RANKED_PRIORITIES + 1)
    )
    if 0 < len(priorities) <= MAX_RANKED_PRIORITIES:
        master = master.withColumn(
            "priority", array_position(lit(priorities), priority).cast("int") - 1
        )
        priority = get(lit(priorities), priority)
    repartitioned_df = (
        shards.deal(app_totals)
        if shards
        else app_totals.repartition(estimate_tasks(events), *BAND)
    )
    categorized_df = repartitioned_df.join(broadcast_if_small(master), "application")
    return sum_bands(unpivot_levels(categorized_df, MASTER_LEVELS), shards).withColumn(
        "priority", priority
    )


def select_daily_totals(daily: DataFrame) -> DataFrame:
    """Select the daily table's keys, with the join keys cast to string, and its totals with a ``_daily`` suffix."""
    column_kinds = {
        **dict.fromkeys(SUBSCRIBER_CATEGORY, "key"),
        DAY: "day",
        **dict.fromkeys(TOTALS, "integer"),
    }
    validated_df = cast_to_string(
        require_columns(daily, "the daily category table", column_kinds),
        "mobile_no",
        "category_name",
        DAY,
    )
    return project_columns(
        validated_df,
        {**{key: key for key in (*SUBSCRIBER_CATEGORY, DAY)}, **DAILY_TOTALS},
    )


def join_daily_totals(
    bands: DataFrame,
    daily: DataFrame,
    match_level: bool = False,
    shards: Shards | None = None,
) -> DataFrame:
    """Inner join time bands to the daily totals on mobile number, category name and day.

    The published table omits the category level from the join key, so a name used at multiple levels matches multiple
    daily rows, as does a mobile number with multiple subscriptions. ``match_level`` adds the level to the join key.
    If ``shards`` is given, both sides are co-partitioned by those mobile number shards.
    """
    totals, join_keys = select_daily_totals(daily), ["mobile_no", "category_name", DAY]
    if match_level:
        join_keys.append("category_level")
    else:
        totals = totals.drop("category_level")
    # Both sides grow with the subscriber count, so never broadcast: use a sort-merge join and scale its partitions.
    prefix = sort_prefix(*join_keys)
    if shards:
        sides = [
            shards.deal(side).select("*", shards.column()) for side in (bands, totals)
        ]
        join_keys.append(SHARD_COLUMN)
    else:
        num_partitions = estimate_tasks(bands, totals)
        sides = [
            side.repartition(num_partitions, prefix, *join_keys)
            for side in (bands, totals)
        ]
    left, right = (side.select("*", prefix).hint("merge") for side in sides)
    leading_cols = [
        "subscription_identifier",
        "mobile_no",
        "category_level",
        "category_name",
        "priority",
    ]
    return left.join(right, [SORT_PREFIX_COLUMN, *join_keys]).select(
        *leading_cols, *TOTALS, *DAILY_TOTALS, "timeband", DAY
    )


def app_category_timeband(
    events: DataFrame,
    categories: DataFrame,
    daily: DataFrame,
    days: Days | None = None,
    match_level: bool = False,
    shards: Shards | None = None,
) -> DataFrame:
    """Build the time-band table for ``days`` or all valid dates."""
    return join_daily_totals(
        sum_timeband_usage(events, categories, days, shards), daily, match_level, shards
    )


def publish_timeband(
    events: DataFrame,
    categories: DataFrame,
    daily: DataFrame,
    days: Days,
    output_path: str,
    match_level: bool = False,
) -> DataFrame:
    """Overwrite only the time-band table's partitions for ``days``, and return the written partitions.

    The aggregation, join and write use the same shards, so only the per-app totals and the daily rows are shuffled.
    """
    dates = [parse_day(day) for day in days]
    totals = daily.filter(col(DAY).isin([date.isoformat() for date in dates]))
    estimated_rows = max(
        len(LEVELS) * filter_events_by_days(events, dates).count(), totals.count()
    )
    shards = Shards.sized(
        events.sparkSession, estimated_rows, DAY, len(dates), ["mobile_no"]
    )
    timeband_df = app_category_timeband(
        events, categories, totals, dates, match_level, shards
    )
    with preferring(events.sparkSession, CO_PARTITION_SETTING, False):
        return overwrite_partitions(
            timeband_df, output_path, DAY, dates, replace_partitions
        )


def run_timeband_job(
    spark: SparkSession,
    day: str | dt.date,
    events_path: str,
    categories_path: str,
    daily_path: str,
    output_path: str,
    match_level: bool = False,
) -> DataFrame:
    """Build one day of the time-band table from the events, the category master and the daily job's output."""
    daily = scan_day_partition(spark, daily_path, day, DAY)
    events = scan_parquet(spark, events_path)
    categories = scan_parquet(spark, categories_path)
    return publish_timeband(events, categories, daily, [day], output_path, match_level)


def timeband_share_of_day(
    events: DataFrame, categories: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute each time band's share of the daily total at the same category level.

    The two feeds are metered separately, so a share may exceed 1 and a day's shares may not sum to 1.
    """
    shares = {
        "visit_share": "total_visit_count",
        "duration_share": "total_visit_duration",
        "download_share": "total_download_byte",
    }
    return app_category_timeband(events, categories, daily, match_level=True).select(
        col(DAY).cast("date").alias("usage_date"),
        *SUBSCRIBER_CATEGORY,
        "timeband",
        *[
            (col(total) / col(f"{total}_daily")).alias(share)
            for share, total in shares.items()
        ],
    )
