"""Ingestion of raw usage feed deliveries into validated tables for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, when

from tallyband.functions.dates import compact_date
from tallyband.operators.columns import (
    SchemaError,
    require_columns,
    set_null_column,
    union_by_name,
    union_by_position,
)
from tallyband.operators.filters import all_positive
from tallyband.plans.usage.feeds import (
    DAILY_LEVELS,
    DAILY_MEASURES,
    DAY,
    EVENT_MEASURES,
    validate_usage,
    conform_date_column,
    filter_events_by_days,
)
from tallyband.sources.folders import Folder
from tallyband.sources.parquet import (
    partition_folder,
    overwrite_partitions,
    scan_parquet,
    write_partitioned,
)

LANDED_COLUMNS = [
    "mobile_no",
    "starttime",
    "application",
    "time_cnt",
    "duration_sec",
    "dw_byte",
    "ul_byte",
    "timeband",
]
DAILY_FEED_COLUMNS = [
    "mobile_no",
    "subscription_identifier",
    DAY,
    *DAILY_LEVELS.values(),
    *DAILY_MEASURES,
]


def event_rejection_reason() -> Column:
    """Return a raw event's rejection reason: ``bad_day`` (checked first), ``bad_measure``, or null if valid."""
    has_invalid_date = compact_date(col("starttime")).isNull()
    return when(has_invalid_date, "bad_day").when(
        ~all_positive(EVENT_MEASURES), "bad_measure"
    )


def land_usage_events(
    events: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid events by day, quarantine the rest unchanged with a ``reason``, and return the landed table.

    The quarantine is partitioned by load date, as its rows may have no valid event date. In both tables a run
    overwrites every partition that ``events`` has rows for, so pass the full raw feed, not just the latest delivery.
    """
    require_columns(events, "usage_events", {"loaded_at": "scalar"})
    valid_events = filter_events_by_days(events).select(*LANDED_COLUMNS, DAY)
    tagged_events = events.withColumns(
        {"reason": event_rejection_reason(), "loaded_on": col("loaded_at").cast("date")}
    )
    event_dates, load_dates = tagged_events.agg(
        collect_set(compact_date(col("starttime"))), collect_set("loaded_on")
    ).first()
    _overwrite_day_partitions(
        tagged_events.filter(col("reason").isNotNull()),
        quarantine_path,
        "loaded_on",
        [*load_dates, None],
    )
    _overwrite_day_partitions(valid_events, table_path, DAY, event_dates)
    return scan_parquet(events.sparkSession, table_path, valid_events.schema)


def _overwrite_day_partitions(
    df: DataFrame, path: str, partition_col: str, days: list
) -> None:
    """Write ``df`` and clear any existing partitions in ``days`` for which it has no rows."""
    table_dir = Folder(df.sparkSession, path)
    existing_days = [
        day for day in days if table_dir.exists(partition_folder(partition_col, day))
    ]
    overwrite_partitions(df, path, partition_col, existing_days, write_partitioned)


def union_deliveries(
    by_name: Sequence[DataFrame], by_position: Sequence[DataFrame] = ()
) -> DataFrame:
    """Union daily feed deliveries with differing schemas, preserving all rows and values.

    ``by_name`` deliveries are matched by column name; the date column may use either accepted name or be missing.
    ``by_position`` deliveries may use any column names but must follow the feed's standard column order.
    """
    for delivery in by_position:
        if len(delivery.columns) != len(DAILY_FEED_COLUMNS):
            raise SchemaError(
                f"a positional delivery must have these columns, in order: {DAILY_FEED_COLUMNS}"
            )
    conformed = [_conform_delivery(delivery) for delivery in by_name]
    if by_position:
        conformed.append(
            union_by_position(
                *[
                    _conform_delivery(delivery.toDF(*DAILY_FEED_COLUMNS))
                    for delivery in by_position
                ]
            )
        )
    return set_null_column(union_by_name(*conformed), "priority", "string")


def _conform_delivery(delivery: DataFrame) -> DataFrame:
    return conform_date_column(validate_usage(delivery)).select(DAILY_FEED_COLUMNS)


def feed_control_totals(usage: DataFrame) -> DataFrame:
    """Compute the row count, distinct row count and total bytes per ``partition_date``.

    These control totals must stay the same after any change of file layout.
    """
    row_counts = usage.groupBy(usage.columns).agg(count("*").alias("_copies"))
    return row_counts.groupBy("partition_date").agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum(col("total_byte") * col("_copies")).alias("total_byte"),
    )
