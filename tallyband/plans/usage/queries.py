"""Entry points for the usage jobs and audits on a data directory. Output tables go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyband.operators import sketches
from tallyband.operators.filters import split_by_arrival
from tallyband.operators.ranking import preview
from tallyband.plans.usage import audits, daily, landing, merges, statistics, timeband
from tallyband.plans.usage.backfill import Backfill
from tallyband.plans.usage.feeds import DAY
from tallyband.sources.parquet import scan_parquet
from tallyband.sources.tables import load_table, load_tables, table_path
from tallyband.workspace import scratch_path

RUN_DAY = "2025-10-01"

# Cutoff times used to split the feeds into batches for the incremental jobs.
LATE_ROWS_FROM = "2025-10-10"
MONTHLY_DELIVERY_CUTS = ("2025-09-25", "2025-10-05")
RECENT_EDITS_FROM = "2025-06-01"


def app_category_daily(
    spark: SparkSession, data_dir: str, day: str = RUN_DAY
) -> DataFrame:
    """Run the daily job for one day and return the written partition."""
    return daily.run_daily_job(
        spark,
        day,
        table_path(data_dir, "app_usage_daily"),
        scratch_path(spark, "daily"),
    )


def app_category_timeband(
    spark: SparkSession, data_dir: str, day: str = RUN_DAY
) -> DataFrame:
    """Run the daily job and then the time-band job for one day, and return the written time-band partition."""
    daily_path = scratch_path(spark, "daily")
    daily.run_daily_job(spark, day, table_path(data_dir, "app_usage_daily"), daily_path)
    input_paths = (
        table_path(data_dir, "usage_events"),
        table_path(data_dir, "app_categories"),
        daily_path,
    )
    return timeband.run_timeband_job(
        spark, day, *input_paths, scratch_path(spark, "timeband")
    )


def usage_backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily and time-band tables, stopping after one step and resuming, and return the backfill report."""
    inputs = load_tables(
        spark, data_dir, "app_usage_daily", "usage_events", "app_categories"
    )
    backfill = Backfill(*inputs, scratch_path(spark, "backfill"))
    backfill.run(max_steps=1)
    backfill.run()
    return backfill.report()


def rerun_late_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table, reprocess the days with late-arriving rows, and flag those days as ``rewritten``."""
    usage = load_table(spark, data_dir, "app_usage_daily")
    path = scratch_path(spark, "daily")
    on_time_df, late_df = split_by_arrival(usage, [LATE_ROWS_FROM])
    daily.publish_affected_days(on_time_df, on_time_df, path)
    rebuilt_days = daily.publish_affected_days(usage, late_df, path)
    daily_df = scan_parquet(spark, path, daily.app_category_daily(usage).schema)
    return daily_df.withColumn(
        "rewritten", col(DAY).isin([day.isoformat() for day in rebuilt_days])
    )


def land_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid events to a landing table partitioned by day, and return that table."""
    output_dir = scratch_path(spark, "landing")
    events = load_table(spark, data_dir, "usage_events")
    return landing.land_usage_events(
        events, f"{output_dir}/events", f"{output_dir}/quarantine"
    )


def app_category_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily feed into the monthly table one batch at a time, and return that table."""
    usage = load_table(spark, data_dir, "app_usage_daily")
    path = scratch_path(spark, "monthly")
    for batch_id, batch_df in enumerate(
        split_by_arrival(usage, MONTHLY_DELIVERY_CUTS), start=1
    ):
        merges.merge_monthly_usage(batch_df, batch_id, path)
    return merges.monthly_usage_table(path).read(spark)


def category_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the older and then the recent edits into the category master, and return each app's current row."""
    edits = load_table(spark, data_dir, "app_categories")
    output_dir = scratch_path(spark, "master")
    is_recent = coalesce(col("updated_at") >= RECENT_EDITS_FROM, lit(False))
    for batch_id, in_batch in enumerate([~is_recent, is_recent], start=1):
        merges.merge_category_edits(
            edits.filter(in_batch),
            batch_id,
            f"{output_dir}/apps",
            f"{output_dir}/quarantine",
        )
    return merges.category_master_table(f"{output_dir}/apps").read(spark)


def timeband_share_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each time band's share of the daily total at the same category level, for all days."""
    events, categories, usage = load_tables(
        spark, data_dir, "usage_events", "app_categories", "app_usage_daily"
    )
    return timeband.timeband_share_of_day(
        events, categories, daily.app_category_daily(usage)
    )


def usage_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all events by day and by the stage at which the time-band job drops them."""
    return audits.usage_drop_audit(
        *load_tables(
            spark, data_dir, "usage_events", "app_categories", "app_usage_daily"
        )
    )


def unknown_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return apps that have traffic but are missing from the category master."""
    return audits.unknown_applications(
        *load_tables(spark, data_dir, "usage_events", "app_categories")
    )


def ambiguous_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category names that appear at multiple levels or under multiple parents."""
    return audits.ambiguous_category_names(
        load_table(spark, data_dir, "app_usage_daily")
    )


def timeband_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event feed with the daily feed by mobile number and day."""
    return audits.timeband_daily_reconciliation(
        *load_tables(spark, data_dir, "usage_events", "app_usage_daily")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary raw events."""
    return preview(load_table(spark, data_dir, "usage_events"))


def profile_usage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, min, max and approximate distinct count of each network-supplied column."""
    return sketches.profile_columns(
        load_table(spark, data_dir, "usage_events").drop("loaded_at")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobile numbers and apps that account for at least 0.1% of all events."""
    return sketches.heavy_hitters(
        load_table(spark, data_dir, "usage_events"), ["msisdn", "application"]
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of event volume per app and time band."""
    return statistics.approx_volume_quantiles(
        load_table(spark, data_dir, "usage_events")
    )
