"""Schema validation and row filters for the two usage feeds and the category master.

A row is valid ("counted") only if all its measures are positive. Rows are not deduplicated.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyband.functions.dates import (
    compact_date,
    compact_timestamp,
    compact_to_iso_date,
    epoch_seconds,
    iso_date,
    parse_day,
    timeband,
)
from tallyband.operators.columns import (
    cast_to_string,
    require_columns,
    with_pushdown_barrier,
)
from tallyband.operators.filters import (
    filter_day_prefix,
    filter_positive,
    filter_present,
)

DAY = "event_partition_date"

LEVELS = ["level_1", "level_2", "level_3", "level_4"]
MASTER_LEVELS = {level: level for level in LEVELS}
DAILY_LEVELS = {level: f"category_{level}" for level in LEVELS}

EVENT_MEASURES = ["time_cnt", "duration_sec", "dw_byte", "ul_kbyte"]

# Maps each published total to its source columns: (daily feed, event feed).
TOTAL_SOURCES = {
    "total_visit_count": ("count_trans", "time_cnt"),
    "total_visit_duration": ("duration", "duration_sec"),
    "total_volume_byte": ("total_byte", "volume_byte"),
    "total_download_byte": ("download_byte", "dw_byte"),
    "total_upload_byte": ("upload_byte", "ul_byte"),
}
TOTALS = list(TOTAL_SOURCES)
DAILY_MEASURES = [daily_col for daily_col, _ in TOTAL_SOURCES.values()]
BAND_MEASURES = [event_col for _, event_col in TOTAL_SOURCES.values()]

Days = Sequence[str | dt.date]


def validate_usage(usage: DataFrame) -> DataFrame:
    """Validate the daily feed's required columns and cast ``mobile_no`` to string.

    The date column is not checked because it has several accepted names.
    """
    expected_types = {
        **dict.fromkeys(["mobile_no", "subscription_identifier"], "key"),
        **dict.fromkeys(DAILY_LEVELS.values(), "text"),
        **dict.fromkeys(DAILY_MEASURES, "integer"),
    }
    return cast_to_string(
        require_columns(usage, "app_usage_daily", expected_types), "mobile_no"
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Validate the event feed's required columns and cast ``msisdn`` to string."""
    expected_types = {
        "msisdn": "key",
        "starttime": "text",
        "ld_hour": "integer",
        "application": "key",
    }
    return cast_to_string(
        require_columns(
            events,
            "usage_events",
            expected_types | dict.fromkeys(EVENT_MEASURES, "integer"),
        ),
        "msisdn",
    )


def validate_categories(categories: DataFrame) -> DataFrame:
    """Validate the category master's required columns."""
    expected_types = {
        "application_id": "key",
        **dict.fromkeys(LEVELS, "text"),
        "priority": "key",
    }
    return require_columns(categories, "app_categories", expected_types)


def sum_totals(measures: Sequence[str]) -> list[Column]:
    """Build sum expressions for the five published totals from measure columns given in ``TOTALS`` order."""
    return [
        F.sum(measure).alias(total)
        for total, measure in zip(TOTALS, measures, strict=True)
    ]


def conform_date_column(usage: DataFrame) -> DataFrame:
    """Rename the daily feed's date column to its published name and cast it to string; use nulls if it is missing."""
    date_col = next(
        (col(name) for name in ("partition_date", DAY) if name in usage.columns),
        lit(None),
    )
    return usage.withColumn(DAY, date_col.cast("string")).drop("partition_date")


def counted_usage(usage: DataFrame) -> DataFrame:
    """Return daily feed rows whose measures are all positive, regardless of date."""
    return filter_positive(conform_date_column(validate_usage(usage)), DAILY_MEASURES)


def filter_usage_by_days(usage: DataFrame, days: Days | None = None) -> DataFrame:
    """Return valid usage rows for the given days, or for every valid date."""
    if days is None:
        return counted_usage(usage).filter(iso_date(col(DAY)).isNotNull())
    return counted_usage(usage).filter(
        col(DAY).isin([parse_day(day).isoformat() for day in days])
    )


def dated_usage(usage: DataFrame) -> DataFrame:
    """Return valid usage rows that have a parseable date, adding it as ``usage_date``."""
    return filter_usage_by_days(usage).withColumn(
        "usage_date", col(DAY).try_cast("date")
    )


def assign_timeband(events: DataFrame, hour_col: str = "ld_hour") -> DataFrame:
    """Add ``timeband`` based on the hour recorded by the network, which may differ from the start time."""
    return events.withColumn("timeband", timeband(col(hour_col)))


def rename_event_columns(events: DataFrame) -> DataFrame:
    """Rename columns to their published names. Uploads are not rescaled: the published totals sum the raw values."""
    return events.withColumnsRenamed({"msisdn": "mobile_no", "ul_kbyte": "ul_byte"})


def counted_events(events: DataFrame) -> DataFrame:
    """Return valid events regardless of start time, adding ``timeband`` and ``volume_byte``."""
    valid_events = rename_event_columns(
        filter_positive(validate_events(events), EVENT_MEASURES)
    )
    return assign_timeband(valid_events).withColumn(
        "volume_byte", col("dw_byte").cast("bigint") + col("ul_byte")
    )


def filter_events_by_days(events: DataFrame, days: Days | None = None) -> DataFrame:
    """Return valid events that start on the given days, or on any valid date, adding the date as an ISO string."""
    valid_events = counted_events(events)
    start_time = col("starttime")
    if days is None:
        valid_events = valid_events.filter(compact_date(start_time).isNotNull())
    else:
        valid_events = filter_day_prefix(valid_events, "starttime", *days)
    return valid_events.withColumn(DAY, compact_to_iso_date(start_time))


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return valid events with a mobile number and a parseable start time, added as ``start_second`` (Unix time)."""
    start_second = epoch_seconds(compact_timestamp(col("starttime")))
    return filter_present(
        with_pushdown_barrier(counted_events(events), "start_second", start_second),
        "mobile_no",
        "start_second",
    )
