"""Subscription history and identity resolution for mobile numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
)

from tallyband.operators.components import connected_components
from tallyband.operators.ranking import top_per_group
from tallyband.operators.skew import with_group_totals
from tallyband.plans.usage.feeds import dated_usage
from tallyband.workspace import materialize

SUBSCRIPTION_COLUMN = "subscription_identifier"


def _filter_identified(usage_df: DataFrame) -> DataFrame:
    return usage_df.filter((col("mobile_no") != "") & (col(SUBSCRIPTION_COLUMN) != ""))


def subscription_history(usage_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each mobile number's subscription, using the one with the most bytes each day.

    ``valid_to`` is exclusive and null for the current period. Days without usage do not end a period.
    """
    daily_volumes = _filter_identified(dated_usage(usage_df)).groupBy(
        "mobile_no", "usage_date", SUBSCRIPTION_COLUMN
    )
    daily_volumes = daily_volumes.agg(F.sum("total_byte").alias("volume"))
    top_subscriptions_df = top_per_group(
        daily_volumes,
        ["mobile_no", "usage_date"],
        [desc("volume"), asc(SUBSCRIPTION_COLUMN)],
        1,
        "place",
    )
    date_window = Window.partitionBy("mobile_no").orderBy("usage_date")
    periods_df = (
        top_subscriptions_df.withColumn(
            "changed",
            col(SUBSCRIPTION_COLUMN) != lag(SUBSCRIPTION_COLUMN).over(date_window),
        )
        .withColumn("period", count_if("changed").over(date_window))
        .groupBy("mobile_no", SUBSCRIPTION_COLUMN, "period")
        .agg(
            F.min("usage_date").alias("valid_from"),
            count("*").cast("int").alias("active_days"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("mobile_no").orderBy("valid_from")
    )
    return periods_df.select(
        "mobile_no",
        SUBSCRIPTION_COLUMN,
        "valid_from",
        valid_to.alias("valid_to"),
        "active_days",
    )


def subscriber_identity_groups(usage_df: DataFrame) -> DataFrame:
    """Group mobile numbers transitively linked by shared subscriptions, using the minimum number as ``group_id``.

    Each subscription is represented by its minimum mobile number (``anchor``), so the graph contains only numbers.
    Most subscriptions have one number and add no edge, so connected components runs on a small subset of the numbers.
    """
    links_df = (
        _filter_identified(usage_df).select("mobile_no", SUBSCRIPTION_COLUMN).distinct()
    )
    anchored_df = with_group_totals(
        links_df,
        SUBSCRIPTION_COLUMN,
        "mobile_no",
        {"anchor": (F.min, col("mobile_no"))},
    )
    edges_df = materialize(anchored_df.select("mobile_no", "anchor"), "links")
    components_df = connected_components(
        edges_df, "mobile_no", "anchor"
    ).withColumnRenamed("node", "mobile_no")
    members_df = (
        edges_df.groupBy("mobile_no")
        .agg(count_if(col("mobile_no") == col("anchor")).alias("anchored"))
        .join(components_df, "mobile_no", "left")
        .select(
            "mobile_no", coalesce("root", "mobile_no").alias("group_id"), "anchored"
        )
    )
    size_aggs = {"numbers": (F.sum, lit(1)), "subscriptions": (F.sum, col("anchored"))}
    return with_group_totals(members_df, "group_id", "mobile_no", size_aggs).select(
        "mobile_no", "group_id", *size_aggs
    )
