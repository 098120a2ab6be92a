"""Incremental tables maintained by merging deliveries: monthly usage and the category master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    dayofmonth,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyband.functions.dates import year_month
from tallyband.operators.columns import require_columns, unpivot_levels
from tallyband.plans.usage.feeds import (
    DAILY_LEVELS,
    DAILY_MEASURES,
    DAY,
    LEVELS,
    TOTALS,
    validate_categories,
    dated_usage,
    sum_totals,
)
from tallyband.sources.incremental import (
    BUCKETS,
    DELIVERY,
    IncrementalTable,
    RunningTotals,
)
from tallyband.sources.parquet import replace_partitions

MONTHLY_KEY = [
    "usage_month",
    "subscription_identifier",
    "category_level",
    "category_name",
]
MONTHLY_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in MONTHLY_KEY),
        *(f"{total} bigint" for total in TOTALS),
        "active_days int",
    ]
)

MASTER_SCHEMA = (
    "application_id bigint, application_name string, level_1 string, level_2 string, level_3 string, "
    "level_4 string, priority string, updated_at timestamp_ntz"
)
# Each app keeps the edit that sorts highest by these columns, with nulls lowest. All non-key columns are included,
# so the result is deterministic.
EDIT_PRECEDENCE = ["updated_at", *LEVELS, "priority", "application_name"]
MASTER_SHARDS = 8


def _sum_monthly_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(MONTHLY_KEY).agg(
        *sum_totals(TOTALS), bit_or("day_bits").alias("day_bits")
    )


def _count_active_days(totals: DataFrame) -> DataFrame:
    return totals.withColumn("active_days", bit_count("day_bits")).drop("day_bits")


def monthly_usage_table(path: str, buckets: int = BUCKETS) -> IncrementalTable:
    """Return the incremental table of usage per month, subscription and category, partitioned by month."""
    totals = RunningTotals(
        path, "usage_month", "subscription_identifier", _sum_monthly_totals, buckets
    )
    return IncrementalTable(totals, MONTHLY_SCHEMA, _count_active_days)


def merge_monthly_usage(
    usage: DataFrame, delivery_id: int, table_path: str, buckets: int = BUCKETS
) -> bool:
    """Merge one delivery of the daily feed into the monthly table. Return False if it was already merged.

    Active days are stored as a bitmask with one bit per day of the month, so a day split across deliveries is
    counted once.
    """
    day_bit = call_function("shiftleft", lit(1), dayofmonth("usage_date") - 1)
    daily_usage = dated_usage(usage).withColumns(
        {"usage_month": year_month(col(DAY)), "day_bit": day_bit}
    )
    unpivoted = unpivot_levels(daily_usage, DAILY_LEVELS)
    subtotals = unpivoted.groupBy(MONTHLY_KEY).agg(
        *sum_totals(DAILY_MEASURES), bit_or("day_bit").alias("day_bits")
    )
    return monthly_usage_table(table_path, buckets).merge(subtotals, delivery_id)


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    latest_edits = edits.groupBy("shard", "application_id").agg(
        F.max(struct(EDIT_PRECEDENCE)).alias("edit")
    )
    return latest_edits.select("shard", "application_id", "edit.*")


def category_master_table(path: str) -> IncrementalTable:
    """Return the table of each app's latest record, sharded by id so that a small batch rewrites only part of it."""
    return IncrementalTable(
        RunningTotals(path, "shard", "application_id", _get_latest_edits, buckets=1),
        MASTER_SCHEMA,
    )


def merge_category_edits(
    edits: DataFrame, delivery_id: int, table_path: str, quarantine_path: str
) -> bool:
    """Upsert one batch of edits into the category master, quarantining rows with a null ``application_id``.

    Return False if the batch was already merged.
    """
    require_columns(
        validate_categories(edits),
        "app_categories",
        {"application_name": "text", "updated_at": "scalar"},
    )
    table = category_master_table(table_path)
    has_id = col("application_id").isNotNull()
    if delivery_id in table.merged(edits.sparkSession):
        return False
    replace_partitions(
        edits.filter(~has_id).withColumn(DELIVERY, lit(delivery_id)),
        quarantine_path,
        DELIVERY,
    )
    sharded = edits.filter(has_id).withColumn(
        "shard", pmod(xxhash64("application_id"), lit(MASTER_SHARDS))
    )
    return table.merge(_get_latest_edits(sharded), delivery_id)
