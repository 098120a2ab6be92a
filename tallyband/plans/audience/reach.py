"""Category reach (distinct mobile numbers), cohort retention and audience overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    countDistinct,
    date_add,
    datediff,
    explode,
    grouping_id,
    lit,
)

from tallyband.functions.dates import week_start
from tallyband.operators.columns import unpivot_levels
from tallyband.operators.filters import filter_present
from tallyband.operators.overlap import co_occurrence, item_sets
from tallyband.operators.sketches import distinct_sketch, merged_distinct_count
from tallyband.plans.usage.feeds import (
    DAILY_LEVELS,
    DAILY_MEASURES,
    LEVELS,
    TOTALS,
    counted_usage,
    dated_usage,
    sum_totals,
)
from tallyband.sources.parquet import scan_parquet, write_partitioned
from tallyband.workspace import materialize


def category_hierarchy_rollup(usage: DataFrame) -> DataFrame:
    """Roll up daily totals and exact reach over the category hierarchy. ``tree_depth`` 0 is the daily grand total."""
    renamed_usage = dated_usage(usage).withColumnsRenamed(
        {column: level for level, column in DAILY_LEVELS.items()}
    )
    grouping_sets = [
        ["usage_date", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)
    ]
    return (
        renamed_usage.groupingSets(grouping_sets, "usage_date", *LEVELS)
        .agg(
            (len(LEVELS) - bit_count(grouping_id())).alias("tree_depth"),
            *sum_totals(DAILY_MEASURES),
            countDistinct("mobile_no").alias("numbers"),
        )
        .select("usage_date", "tree_depth", *LEVELS, *TOTALS, "numbers")
    )


def approx_category_reach(usage: DataFrame) -> DataFrame:
    """Estimate the distinct count of mobile numbers per day and category at all four levels.

    Each row is added only to the sketch for its full category path. Sketches are then merged by level and category.
    """
    path_sketches = (
        dated_usage(usage)
        .groupBy("usage_date", *DAILY_LEVELS.values())
        .agg(
            count("*").alias("usage_rows"),
            distinct_sketch(col("mobile_no")).alias("sketch"),
        )
    )
    return (
        unpivot_levels(path_sketches, DAILY_LEVELS)
        .groupBy("usage_date", "category_level", "category_name")
        .agg(
            F.sum("usage_rows").alias("usage_rows"),
            merged_distinct_count("sketch").alias("approx_numbers"),
        )
    )


def store_audience_sketches(
    usage: DataFrame, path: str, level: str = "level_2"
) -> DataFrame:
    """Write a sketch of distinct mobile numbers per category and day, and return all sketches stored at ``path``.

    Date partitions are overwritten, so ``usage`` must contain all rows for each date it covers.
    """
    sketches = (
        filter_present(dated_usage(usage), "mobile_no")
        .groupBy(col(DAILY_LEVELS[level]).alias("category_name"), "usage_date")
        .agg(distinct_sketch(col("mobile_no")).alias("sketch"))
    )
    write_partitioned(sketches, path, "usage_date")
    return scan_parquet(usage.sparkSession, path, sketches.schema)


def rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Merge daily sketches to estimate category reach over the ``window_days`` ending on each stored date."""
    exploded = sketches.withColumn("age", explode(lit(list(range(window_days)))))
    return (
        exploded.groupBy(
            "category_name", date_add("usage_date", "age").alias("usage_date")
        )
        .agg(
            count("*").cast("int").alias("days_covered"),
            merged_distinct_count("sketch").alias(f"approx_numbers_{window_days}d"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def category_weekly_retention(usage: DataFrame) -> DataFrame:
    """Compute weekly retention per level 1 category, grouping subscriptions into cohorts by week of first use."""
    active_weeks = (
        filter_present(
            dated_usage(usage), "subscription_identifier", "category_level_1"
        )
        .select(
            col("category_level_1").alias("category_name"),
            "subscription_identifier",
            week_start(col("usage_date")).alias("week"),
        )
        .distinct()
    )
    first_week = F.min("week").over(
        Window.partitionBy("category_name", "subscription_identifier")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in the first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active").over(
        Window.partitionBy("category_name", "cohort_week")
    )
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("category_name", "cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def category_affinity(usage: DataFrame, level: str = "level_3") -> DataFrame:
    """Compute the shared mobile number count, Jaccard index and lift for each pair of overlapping categories."""
    category_col = DAILY_LEVELS[level]
    valid_usage = filter_present(counted_usage(usage), "mobile_no", category_col)
    pair_counts = materialize(
        co_occurrence(item_sets(valid_usage, "mobile_no", category_col)), "affinity"
    )
    total_audience = (
        pair_counts.filter(col("item_a").isNull()).select("owners").scalar()
    )
    audience_sizes = pair_counts.filter(col("item_a") == col("item_b"))
    overlap = col("owners")
    size_a = col("size_a")
    size_b = col("size_b")
    return (
        pair_counts.filter(col("item_a") < col("item_b"))
        .join(audience_sizes.select("item_a", overlap.alias("size_a")), "item_a")
        .join(audience_sizes.select("item_b", overlap.alias("size_b")), "item_b")
        .select(
            col("item_a").alias("category_a"),
            col("item_b").alias("category_b"),
            overlap.alias("shared_numbers"),
            (overlap / (size_a + size_b - overlap)).alias("jaccard"),
            (
                overlap.cast("double")
                * total_audience
                / (size_a.cast("double") * size_b)
            ).alias("lift"),
        )
    )
