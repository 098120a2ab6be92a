"""Management reports on product-matched net sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    unix_date,
    when,
)

from tallyband.functions.dates import year_month
from tallyband.functions.money import cast_to_total_type, net_amount, zero_if_null
from tallyband.operators.filters import filter_present
from tallyband.operators.ranking import top_per_group
from tallyband.plans.sales.feeds import (
    LOCATION_DAY,
    PRODUCT_KEY,
    parse_promotions,
    parse_sales,
)
from tallyband.plans.sales.net_sales import (
    join_product_totals,
    compute_product_totals,
    sum_by_location_day,
    sum_by_product,
)
from tallyband.sources.literal import create_literal_df

# Indexed by the grouping id of a cube over location and month.
GRAINS = ["location_month", "location", "month", "total"]


def daily_net_sales(detail: DataFrame, promotion: DataFrame) -> DataFrame:
    """Compute net sales per location and day, excluding null keys."""
    return filter_present(
        sum_by_location_day(compute_product_totals(detail, promotion)), *LOCATION_DAY
    )


def net_sales_rollup(daily_sales: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_net_sales` by location and month, with subtotals for each and a grand total."""
    # A cube over empty input returns no rows. An all-null row forces a grand total without affecting the aggregates.
    null_row = create_literal_df(
        daily_sales.sparkSession,
        [[None] * len(daily_sales.columns)],
        daily_sales.schema.toDDL(),
    )
    return (
        daily_sales.union(null_row)
        .withColumn("sales_month", year_month(col("sales_date")))
        .cube("location_id", "sales_month")
        .agg(
            get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
            count("sales_date").alias("location_days"),
            F.sum("net_sales_amount").alias("net_sales_amount"),
        )
        .filter((col("location_days") > 0) | (col("grain") == "total"))
        .select(
            "grain", "location_id", "sales_month", "location_days", "net_sales_amount"
        )
    )


def net_sales_trend(daily_sales: DataFrame) -> DataFrame:
    """Add month-to-date, trailing 7-day and week-over-week metrics to :func:`daily_net_sales`.

    The windows use calendar-day ranges, so days without sales do not widen them. Assumes at most one row per
    location and day.
    """
    net = col("net_sales_amount")
    day_number = unix_date("sales_date")
    location_window = Window.partitionBy("location_id").orderBy(day_number)
    month_window = Window.partitionBy(
        "location_id", year_month(col("sales_date"))
    ).orderBy(day_number)
    with_weekly_metrics = daily_sales.withColumns(
        {
            "trailing_7d": F.sum(net).over(location_window.rangeBetween(-6, 0)),
            "change_on_week": cast_to_total_type(
                net - F.max(net).over(location_window.rangeBetween(-7, -7))
            ),
        }
    )
    return with_weekly_metrics.select(
        *daily_sales.columns,
        F.sum(net).over(month_window).alias("month_to_date"),
        "trailing_7d",
        "change_on_week",
    )


def top_products_by_location(
    detail: DataFrame, promotion: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by net sales per location and month, breaking ties by ascending product code."""
    monthly_sales = (
        filter_present(compute_product_totals(detail, promotion), *PRODUCT_KEY)
        .groupBy(
            "location_id",
            year_month(col("sales_date")).alias("sales_month"),
            "product_code",
        )
        .agg(
            net_amount(F.sum("total_amount"), F.sum("discount_amount")).alias(
                "net_sales_amount"
            )
        )
    )
    group_cols = ["location_id", "sales_month"]
    order_by = [desc("net_sales_amount"), asc("product_code")]
    ranked = top_per_group(
        filter_present(monthly_sales, "net_sales_amount"),
        group_cols,
        order_by,
        top_n,
        "product_rank",
    )
    return ranked.select(
        *group_cols, "product_rank", "product_code", "net_sales_amount"
    )


def promotion_effect(detail: DataFrame, promotion: DataFrame) -> DataFrame:
    """Compare each product's sales on location-days with and without a discount.

    ``net_lift`` is net sales per promoted day divided by gross sales per non-promoted day. A value above 1 means
    the extra sales outweighed the discount.
    """
    daily_product_totals = join_product_totals(
        sum_by_product(parse_sales(detail, PRODUCT_KEY).dropna(), "total_amount"),
        sum_by_product(parse_promotions(promotion, PRODUCT_KEY), "discount_amount"),
    )
    is_promoted = zero_if_null(col("discount_amount")) > 0
    measures = {
        "promoted_gross": when(is_promoted, col("total_amount")),
        "plain_gross": when(~is_promoted, col("total_amount")),
        "discount_amount": when(is_promoted, col("discount_amount")),
    }
    product_totals = daily_product_totals.groupBy("product_code").agg(
        count_if(is_promoted).alias("promoted_days"),
        count_if(~is_promoted).alias("plain_days"),
        *[
            cast_to_total_type(zero_if_null(F.sum(expr))).alias(name)
            for name, expr in measures.items()
        ],
    )
    avg_promoted_net = (col("promoted_gross") - col("discount_amount")).cast(
        "double"
    ) / col("promoted_days")
    avg_baseline_gross = col("plain_gross").cast("double") / col("plain_days")
    is_comparable = (col("promoted_days") > 0) & (col("plain_gross") > 0)
    return product_totals.withColumn(
        "net_lift", when(is_comparable, avg_promoted_net / avg_baseline_gross)
    )
