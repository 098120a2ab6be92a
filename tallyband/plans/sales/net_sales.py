"""Line-matched and product-matched net sales.

The line-matched figure joins a discount to the receipt line it references. The product-matched figure joins on
location, day and product only. They include different promotions, so neither is a roll-up of
the other; ``audits.net_sales_reconciliation`` explains the difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallyband.functions.money import cast_to_total_type, net_amount, zero_if_null
from tallyband.operators.filters import all_present
from tallyband.plans.sales.feeds import (
    LINE_KEY,
    LOCATION_DAY,
    PRODUCT_KEY,
    select_product_amounts,
    union_feeds,
    sum_feeds,
)


def filter_keys_with_sales(totals_df: DataFrame, keys: list[str]) -> DataFrame:
    """Apply left join semantics to the feed totals: keep keys with a sale, and clear promotions where any key is null."""
    has_key = all_present(keys)
    return totals_df.filter(col("sale_rows") > 0).withColumns(
        {
            "promotion_rows": when(has_key, col("promotion_rows")).otherwise(0),
            "discount_amount": when(has_key, col("discount_amount")),
        }
    )


def join_line_promotions(detail_df: DataFrame, promotion_df: DataFrame) -> DataFrame:
    """Left-join promotions to sales by receipt line, returning one row per line with each side's row count and sum.

    The counts represent the ``sale_rows`` x ``promotion_rows`` fan-out of a row-level join without materializing it.
    """
    return filter_keys_with_sales(
        sum_feeds(union_feeds(detail_df, promotion_df, LINE_KEY), LINE_KEY), LINE_KEY
    )


def sum_net_sales(lines_df: DataFrame, collapse_promotions: bool = False) -> DataFrame:
    """Aggregate the output of :func:`join_line_promotions` to gross, discount and net per location, day and product.

    By default the totals include join fan-out: a sale counts once per promotion on its line, and a promotion once
    per sale. With ``collapse_promotions`` each sale and each matched promotion counts exactly once.
    """
    gross = col("total_amount")
    discount = col("discount_amount")
    if not collapse_promotions:
        gross = gross * greatest("promotion_rows", lit(1))
        discount = discount * col("sale_rows")
    return lines_df.groupBy(PRODUCT_KEY).agg(
        cast_to_total_type(F.sum(gross)).alias("total_amount"),
        cast_to_total_type(zero_if_null(F.sum(discount))).alias("discount_amount"),
        net_amount(F.sum(gross), F.sum(discount)).alias("net_sales_amount"),
    )


def net_sales_by_product(
    detail_df: DataFrame, promotion_df: DataFrame, collapse_promotions: bool = False
) -> DataFrame:
    """Compute line-matched gross, discount and net sales per location, day and product."""
    return sum_net_sales(
        join_line_promotions(detail_df, promotion_df), collapse_promotions
    )


def sum_by_product(df: DataFrame, amount_col: str) -> DataFrame:
    """Sum a parsed feed's ``amount_col`` per location, day and product."""
    return df.groupBy(PRODUCT_KEY).agg(F.sum(amount_col).alias(amount_col))


def join_product_totals(sales_df: DataFrame, discounts_df: DataFrame) -> DataFrame:
    """Left-join two results of :func:`sum_by_product`. Both are unique on the join key and already partitioned by it."""
    return sales_df.join(discounts_df, PRODUCT_KEY, "left")


def compute_product_totals(detail_df: DataFrame, promotion_df: DataFrame) -> DataFrame:
    """Compute product-matched sales and discounts per location, day and sold product."""
    return join_product_totals(
        sum_by_product(
            select_product_amounts(detail_df, "sales_detail"), "total_amount"
        ),
        sum_by_product(
            select_product_amounts(promotion_df, "sales_promotion"), "discount_amount"
        ),
    )


def sum_by_location_day(product_totals_df: DataFrame) -> DataFrame:
    """Aggregate product totals to net sales per location and day; null where no sale has a parseable amount."""
    net = net_amount(F.sum("total_amount"), F.sum("discount_amount"))
    return product_totals_df.groupBy(LOCATION_DAY).agg(net.alias("net_sales_amount"))


def net_sales_by_location_day(
    detail_df: DataFrame, promotion_df: DataFrame
) -> DataFrame:
    """Return the product-matched net sales report, sorted by location and day with nulls first."""
    return sum_by_location_day(compute_product_totals(detail_df, promotion_df)).orderBy(
        LOCATION_DAY
    )
