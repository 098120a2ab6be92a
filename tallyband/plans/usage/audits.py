"""Data quality audits for the usage jobs: dropped events, ambiguous categories and feed reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    countDistinct,
    greatest,
    lit,
    posexplode,
    when,
)

from tallyband.functions.dates import compact_date
from tallyband.functions.keys import SORT_PREFIX_COLUMN, sort_prefix
from tallyband.operators.columns import project_columns, unpivot_levels
from tallyband.operators.filters import all_of, all_positive, filter_present
from tallyband.operators.joins import broadcast_if_small
from tallyband.plans.usage.feeds import (
    DAILY_LEVELS,
    DAY,
    EVENT_MEASURES,
    MASTER_LEVELS,
    validate_categories,
    validate_events,
    counted_events,
    counted_usage,
    dated_usage,
    filter_events_by_days,
    filter_usage_by_days,
)

# Measures that both feeds report in the same unit, listed in matching order. This excludes uploads.
EVENT_SUMS = {
    "event_visits": "time_cnt",
    "event_duration": "duration_sec",
    "event_download": "dw_byte",
}
DAILY_SUMS = {
    "daily_visits": "count_trans",
    "daily_duration": "duration",
    "daily_download": "download_byte",
}


def _collect_category_names(
    df: DataFrame, levels: dict[str, str], keys: list[str], output_col: str
) -> DataFrame:
    """Collect the distinct category names per key across all levels.

    Each set is bounded by the size of the category tree, regardless of the key's row count.
    """
    return (
        unpivot_levels(df, levels)
        .groupBy(keys)
        .agg(collect_set("category_name").alias(output_col))
    )


def usage_drop_audit(
    events: DataFrame, categories: DataFrame, usage: DataFrame
) -> DataFrame:
    """Count every event once, under the first stage at which the time-band job drops it, or as ``used``."""
    event_totals = (
        validate_events(events)
        .groupBy(
            compact_date(col("starttime")).alias("event_date"),
            col("msisdn").alias("mobile_no"),
            "application",
            all_positive(EVENT_MEASURES).alias("measured"),
        )
        .agg(
            count("*").alias("events"),
            F.sum(greatest("dw_byte", lit(0))).alias("download"),
        )
    )
    master = validate_categories(categories).withColumnRenamed(
        "application_id", "application"
    )
    join_keys = [SORT_PREFIX_COLUMN, "mobile_no", "event_date"]
    prefix = sort_prefix("mobile_no", "event_date")
    daily_usage = (
        dated_usage(usage)
        .withColumnRenamed("usage_date", "event_date")
        .select("*", prefix)
    )
    app_categories = _collect_category_names(
        master, MASTER_LEVELS, ["application"], "app_names"
    )
    daily_categories = _collect_category_names(
        daily_usage, DAILY_LEVELS, join_keys, "daily_names"
    )
    outcome = (
        when(col("event_date").isNull(), "bad_day")
        .when(~col("measured"), "bad_measure")
        .when(col("app_names").isNull(), "unknown_app")
        .when(arrays_overlap("app_names", "daily_names"), "used")
        .otherwise("no_daily_row")
    )
    return (
        event_totals.select("*", prefix)
        .join(daily_categories.hint("merge"), join_keys, "left")
        .join(broadcast_if_small(app_categories), "application", "left")
        .groupBy("event_date", outcome.alias("outcome"))
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("download").alias("download_byte"),
        )
    )


def unknown_applications(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Summarize traffic for apps missing from the category master, including events with a null app."""
    known_apps = validate_categories(categories).select(
        col("application_id").alias("application")
    )
    return (
        counted_events(events)
        .join(broadcast_if_small(known_apps), "application", "left_anti")
        .groupBy("application")
        .agg(
            count("*").alias("event_count"),
            countDistinct("mobile_no").alias("numbers"),
            F.sum("volume_byte").alias("volume_byte"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def ambiguous_category_names(usage: DataFrame) -> DataFrame:
    """Find names that occur at multiple positions in the category tree and so fan out or merge report rows.

    A position (``place``) is the name's ancestor path. The feed is first aggregated to its distinct category paths.
    """
    level_cols = list(DAILY_LEVELS.values())
    paths = (
        counted_usage(usage)
        .groupBy(level_cols)
        .agg(count("*").alias("rows"), F.sum("total_byte").alias("volume"))
    )
    exploded = (
        paths.select("*", posexplode(array(level_cols)).alias("depth", "category_name"))
        .filter(col("category_name").isNotNull())
        .withColumn("place", F.slice(array(level_cols), 1, col("depth")))
    )
    is_first_occurrence = (
        array_position(array(level_cols), col("category_name")) == col("depth") + 1
    )
    report = exploded.groupBy("category_name").agg(
        countDistinct("place").alias("places"),
        bit_count(bit_or(call_function("shiftleft", lit(1), col("depth")))).alias(
            "levels"
        ),
        F.sum(when(is_first_occurrence, col("rows"))).alias("usage_rows"),
        F.sum(when(is_first_occurrence, col("volume"))).alias("volume_byte"),
    )
    return report.filter(col("places") > 1)


def timeband_daily_reconciliation(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Reconcile both feeds' totals per mobile number and day, with a ``status`` showing whether they match."""
    keys = {"mobile_no": "mobile_no", DAY: DAY}
    measure_cols = [*EVENT_SUMS, *DAILY_SUMS]
    event_rows = project_columns(filter_events_by_days(events), keys | EVENT_SUMS)
    daily_rows = project_columns(filter_usage_by_days(usage), keys | DAILY_SUMS)
    status = (
        when(col("daily_visits").isNull(), "events_only")
        .when(col("event_visits").isNull(), "daily_only")
        .when(
            all_of(
                col(event_col) == col(daily_col)
                for event_col, daily_col in zip(EVENT_SUMS, DAILY_SUMS)
            ),
            "equal",
        )
        .otherwise("different")
    )
    return (
        filter_present(
            event_rows.unionByName(daily_rows, allowMissingColumns=True), "mobile_no"
        )
        .groupBy("mobile_no", DAY)
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
        .select(
            "mobile_no",
            col(DAY).cast("date").alias("usage_date"),
            *measure_cols,
            status.alias("status")
        )
    )
