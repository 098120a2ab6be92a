"""Streaming jobs that incrementally update the usage tables.

Rows are counted however late they arrive, so a watermark could never finalize a day. Totals are therefore stored in the
table rather than in streaming state, and each micro-batch reads only the buckets it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyband.plans.usage.daily import (
    SUBSCRIBER_CATEGORY,
    app_category_daily,
    to_daily_layout,
)
from tallyband.plans.usage.feeds import DAY, TOTALS, validate_categories, sum_totals
from tallyband.plans.usage.timeband import sum_bands, sum_timeband_usage
from tallyband.sources.incremental import BUCKETS, IncrementalTable, RunningTotals
from tallyband.streaming.arrivals import merge_into

_TOTALS_SCHEMA = ", ".join(f"{total} bigint" for total in TOTALS)
_CATEGORY_SCHEMA = "category_level string, category_name string, priority string"
DAILY_SCHEMA = f"mobile_no string, subscription_identifier string, {_CATEGORY_SCHEMA}, {DAY} string, {_TOTALS_SCHEMA}"
BANDS_SCHEMA = f"mobile_no string, {_CATEGORY_SCHEMA}, {_TOTALS_SCHEMA}, timeband string, {DAY} string"


def _sum_daily_subtotals(subtotals: DataFrame) -> DataFrame:
    return to_daily_layout(
        subtotals.groupBy(*SUBSCRIBER_CATEGORY, DAY).agg(*sum_totals(TOTALS))
    )


def daily_usage_table(path: str, buckets: int = BUCKETS) -> IncrementalTable:
    """Return the table of usage per subscriber, category and day, with the same layout as the daily job's table."""
    return IncrementalTable(
        RunningTotals(path, DAY, "mobile_no", _sum_daily_subtotals, buckets),
        DAILY_SCHEMA,
    )


def timeband_usage_table(path: str, buckets: int = BUCKETS) -> IncrementalTable:
    """Return the table of usage per mobile number, category, time band and day."""
    return IncrementalTable(
        RunningTotals(path, DAY, "mobile_no", sum_bands, buckets), BANDS_SCHEMA
    )


def start_daily_usage(
    usage: DataFrame,
    table_path: str,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> list[StreamingQuery]:
    """Incrementally update :func:`daily_usage_table` from the daily feed."""
    return [
        merge_into(
            usage, app_category_daily, daily_usage_table(table_path, buckets), interval
        )
    ]


def start_timeband_usage(
    events: DataFrame,
    categories: DataFrame,
    table_path: str,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> list[StreamingQuery]:
    """Incrementally update :func:`timeband_usage_table` from the events and a static category lookup table."""
    category_lookup_df = validate_categories(categories)
    table = timeband_usage_table(table_path, buckets)
    return [
        merge_into(
            events,
            lambda batch_df: sum_timeband_usage(batch_df, category_lookup_df),
            table,
            interval,
        )
    ]
