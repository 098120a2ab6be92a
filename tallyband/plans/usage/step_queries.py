"""Individual steps of the usage jobs on a data directory, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyband.functions import dates
from tallyband.operators import columns, filters
from tallyband.plans.usage import daily, feeds, timeband
from tallyband.plans.usage.queries import RUN_DAY
from tallyband.sources import parquet
from tallyband.sources.tables import FEED_SCHEMAS, load_table, load_tables, table_path
from tallyband.workspace import scratch_path


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events with their declared schema."""
    return parquet.scan_parquet(
        spark, table_path(data_dir, "usage_events"), FEED_SCHEMAS["usage_events"]
    )


def scan_day_partition(
    spark: SparkSession, data_dir: str, day: str = RUN_DAY
) -> DataFrame:
    """Read the daily feed rows that the daily job processes for ``day``."""
    return parquet.scan_day_partition(
        spark, table_path(data_dir, "app_usage_daily"), day, "partition_date"
    )


def filter_day_prefix(
    spark: SparkSession, data_dir: str, day: str = RUN_DAY
) -> DataFrame:
    """Return the events that the time-band job reads for ``day``."""
    return filters.filter_day_prefix(
        load_table(spark, data_dir, "usage_events"), "starttime", day
    )


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose measures are all positive."""
    return filters.filter_positive(
        load_table(spark, data_dir, "usage_events"), feeds.EVENT_MEASURES
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the event columns to match the published schema."""
    return feeds.rename_event_columns(load_table(spark, data_dir, "usage_events"))


def assign_timeband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a time band to each event."""
    return feeds.assign_timeband(load_table(spark, data_dir, "usage_events"))


def compact_to_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's start time and derived partition date, which may not be a valid date."""
    events = load_table(spark, data_dir, "usage_events")
    return events.select(
        "starttime", dates.compact_to_iso_date(col("starttime")).alias(feeds.DAY)
    )


def conform_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the daily feed's date column to the published schema."""
    return feeds.conform_date_column(load_table(spark, data_dir, "app_usage_daily"))


def set_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed with an all-null ``priority`` column, as in the published table."""
    return columns.set_null_column(
        load_table(spark, data_dir, "app_usage_daily"), "priority", "string"
    )


def unpivot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each daily feed row into one row per category level."""
    return columns.unpivot_levels(
        load_table(spark, data_dir, "app_usage_daily"), feeds.DAILY_LEVELS
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily and event feeds, tagging each row with its source ``feed``."""
    events, usage = load_tables(spark, data_dir, "usage_events", "app_usage_daily")
    return columns.union_by_name(
        usage.select(lit("daily").alias("feed"), "mobile_no", "duration", "loaded_at"),
        events.selectExpr(
            "msisdn AS mobile_no",
            "duration_sec AS duration",
            "loaded_at",
            "'events' AS feed",
        ),
    )


def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to every category master row for its app."""
    return timeband.join_categories(
        *load_tables(spark, data_dir, "usage_events", "app_categories")
    )


def pick_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum priority of the apps used, per mobile number and top-level category."""
    return (
        join_categories(spark, data_dir)
        .groupBy("msisdn", "level_1")
        .agg(timeband.pick_priority())
    )


def sum_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily category table for all valid dates."""
    return daily.app_category_daily(load_table(spark, data_dir, "app_usage_daily"))


def sum_timeband_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by time band for all valid dates, before the join to the daily totals."""
    return timeband.sum_timeband_usage(
        *load_tables(spark, data_dir, "usage_events", "app_categories")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily totals, aliased to their column names in the time-band table."""
    return timeband.select_daily_totals(sum_daily_usage(spark, data_dir))


def join_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-band table for all valid dates."""
    return timeband.join_daily_totals(
        sum_timeband_usage(spark, data_dir), sum_daily_usage(spark, data_dir)
    )


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered daily feed to a table partitioned by day, and read it back."""
    filtered_df = feeds.filter_usage_by_days(
        load_table(spark, data_dir, "app_usage_daily")
    )
    path = scratch_path(spark, "counted")
    parquet.write_partitioned(filtered_df, path, feeds.DAY)
    return parquet.scan_parquet(spark, path, filtered_df.schema)


def write_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily category table for all valid dates with a cap on files per partition, and read it back."""
    daily_df = sum_daily_usage(spark, data_dir)
    path = scratch_path(spark, "daily")
    parquet.write_capped(daily_df, path, feeds.DAY)
    return parquet.scan_parquet(spark, path, daily_df.schema)
