"""The daily job: usage per subscriber, app category and day, at all four category levels."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyband.functions.dates import parse_day
from tallyband.operators.columns import set_null_column, unpivot_levels
from tallyband.operators.sizing import Shards, estimate_tasks
from tallyband.plans.usage.feeds import (
    DAILY_LEVELS,
    DAILY_MEASURES,
    DAY,
    TOTALS,
    Days,
    sum_totals,
    filter_usage_by_days,
)
from tallyband.sources.parquet import (
    MAX_FILES_PER_PARTITION,
    overwrite_partitions,
    scan_day_partition,
    write_capped,
)

SUBSCRIBER = ["mobile_no", "subscription_identifier"]
SUBSCRIBER_CATEGORY = [*SUBSCRIBER, "category_level", "category_name"]


def to_daily_layout(totals: DataFrame) -> DataFrame:
    """Project to the published schema. The daily feed has no ``priority``, but consumers expect the column."""
    return set_null_column(totals, "priority", "string").select(
        *SUBSCRIBER_CATEGORY, "priority", DAY, *TOTALS
    )


def sum_daily_usage(valid_usage: DataFrame, shards: Shards | None = None) -> DataFrame:
    """Aggregate valid daily feed rows at each of the four category levels. Null keys form their own groups.

    The feed is pre-aggregated by day, so each subscriber-day has few rows. Rows are repartitioned before the unpivot
    fans them out: by the given subscriber ``shards``, or into a partition count that scales with the input size.
    """
    repartitioned = (
        shards.deal(valid_usage)
        if shards
        else valid_usage.repartition(estimate_tasks(valid_usage), *SUBSCRIBER, DAY)
    )
    unpivoted = unpivot_levels(repartitioned, DAILY_LEVELS)
    shard_cols = [shards.column()] if shards else []
    return to_daily_layout(
        unpivoted.groupBy(*SUBSCRIBER_CATEGORY, DAY, *shard_cols).agg(
            *sum_totals(DAILY_MEASURES)
        )
    )


def app_category_daily(
    usage: DataFrame, days: Days | None = None, shards: Shards | None = None
) -> DataFrame:
    """Build the daily category table for the given days, or for every valid date in the feed."""
    return sum_daily_usage(filter_usage_by_days(usage, days), shards)


def publish_daily(
    usage: DataFrame,
    days: Days,
    output_path: str,
    max_files: int = MAX_FILES_PER_PARTITION,
) -> DataFrame:
    """Overwrite only the daily table's partitions for ``days``, and return those partitions as written."""
    dates = [parse_day(day) for day in days]
    estimated_rows = len(DAILY_LEVELS) * filter_usage_by_days(usage, dates).count()
    shards = Shards.sized(
        usage.sparkSession, estimated_rows, DAY, len(dates), SUBSCRIBER
    )
    write_fn = partial(write_capped, max_files=max_files, shards=shards)
    return overwrite_partitions(
        app_category_daily(usage, dates, shards), output_path, DAY, dates, write_fn
    )


def run_daily_job(
    spark: SparkSession,
    day: str | dt.date,
    input_path: str,
    output_path: str,
    max_files: int = MAX_FILES_PER_PARTITION,
) -> DataFrame:
    """Build one day of the daily category table from the daily feed."""
    return publish_daily(
        scan_day_partition(spark, input_path, day, "partition_date"),
        [day],
        output_path,
        max_files,
    )


def publish_affected_days(
    usage: DataFrame, new_rows: DataFrame, output_path: str
) -> list[dt.date]:
    """Rebuild from ``usage`` only the days that have a valid row in ``new_rows``, and return those days."""
    affected_days = sorted(
        parse_day(row[DAY])
        for row in filter_usage_by_days(new_rows).select(DAY).distinct().collect()
    )
    publish_daily(usage, affected_days, output_path)
    return affected_days
