"""Data quality checks on the retail feeds: net sales reconciliation, unmatched promotions and missing receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyband.functions.money import cast_to_total_type, zero_if_null
from tallyband.operators.filters import all_present, filter_present
from tallyband.operators.sequences import find_missing_ranges
from tallyband.plans.sales.feeds import (
    LINE_KEY,
    LOCATION_DAY,
    PRODUCT_KEY,
    RECEIPT_KEY,
    union_feeds,
    sum_feeds,
    parse_sales,
)


def _sum_if(condition: Column, value: Column) -> Column:
    return zero_if_null(F.sum(when(condition, value)))


def net_sales_reconciliation(
    detail_df: DataFrame, promotion_df: DataFrame
) -> DataFrame:
    """Reconcile product-matched to line-matched net sales with three adjustments per location and day.

    The line-matched figure duplicates sales that match several promotions, duplicates discounts that match several
    sales, and misses discounts whose product was sold but not on the referenced receipt.
    """
    lines_df = sum_feeds(
        filter_present(union_feeds(detail_df, promotion_df, LINE_KEY), *LOCATION_DAY),
        LINE_KEY,
    )
    sale_count = col("sale_rows")
    promotion_count = col("promotion_rows")
    gross = col("total_amount")
    discount = col("discount_amount")
    is_matched = all_present(LINE_KEY) & (sale_count > 0) & (promotion_count > 0)
    products_df = lines_df.groupBy(PRODUCT_KEY).agg(
        F.sum(sale_count).alias("sale_rows"),
        F.sum(gross).alias("total_amount"),
        F.sum(discount).alias("discount_amount"),
        _sum_if(is_matched, gross * (promotion_count - 1)).alias("repeated_sales"),
        _sum_if(is_matched, discount * (sale_count - 1)).alias("repeated_discounts"),
        _sum_if(~is_matched, discount).alias("unpaired_discounts"),
    )
    is_sold = col("product_code").isNotNull() & (sale_count > 0)
    daily_df = products_df.groupBy(LOCATION_DAY).agg(
        cast_to_total_type(
            zero_if_null(F.sum(gross)) - _sum_if(is_sold, discount)
        ).alias("product_net"),
        cast_to_total_type(F.sum("repeated_sales")).alias("repeated_sales"),
        cast_to_total_type(F.sum("repeated_discounts")).alias("repeated_discounts"),
        cast_to_total_type(_sum_if(is_sold, col("unpaired_discounts"))).alias(
            "missed_discounts"
        ),
        F.sum(sale_count).alias("sale_rows"),
    )
    line_net = (
        col("product_net")
        + col("repeated_sales")
        - col("repeated_discounts")
        + col("missed_discounts")
    )
    return (
        daily_df.filter(sale_count > 0)
        .drop("sale_rows")
        .withColumn("line_net", cast_to_total_type(line_net))
    )


def _sum_promotions(promotion_totals: Column) -> Column:
    """Return an aggregate expression that sums a struct's ``promotion_rows`` and ``discount_amount`` fields."""
    return struct(
        F.sum(promotion_totals["promotion_rows"]).alias("promotion_rows"),
        cast_to_total_type(F.sum(promotion_totals["discount_amount"])).alias(
            "discount_amount"
        ),
    )


def _roll_up_promotions(
    totals_df: DataFrame, keys: list[str], reason: str, prior_reasons: list[str]
) -> DataFrame:
    """Roll up to ``keys``, assigning ``reason`` to unclassified (``open``) promotions only if the group has a sale."""
    has_sale = F.sum("sale_rows") > 0
    unclassified = _sum_promotions(col("open"))
    return totals_df.groupBy(keys).agg(
        F.sum("sale_rows").alias("sale_rows"),
        *[_sum_promotions(col(name)).alias(name) for name in prior_reasons],
        when(has_sale, unclassified).alias(reason),
        when(~has_sale, unclassified).alias("open"),
    )


def unmatched_promotions(detail_df: DataFrame, promotion_df: DataFrame) -> DataFrame:
    """Aggregate the promotions that match no receipt line by location, day and reason.

    The reason is found by rolling up from line to receipt to day until the group contains a sale. This takes three
    aggregations over progressively fewer rows and avoids a join that a high-volume location could skew.
    """
    promotion_totals = struct("promotion_rows", "discount_amount")
    has_key = all_present(LINE_KEY)
    lines_df = sum_feeds(
        union_feeds(detail_df, promotion_df, LINE_KEY), LINE_KEY
    ).withColumns(
        {
            "bad_key": when(~has_key, promotion_totals),
            "open": when(has_key & (col("sale_rows") == 0), promotion_totals),
        }
    )
    receipts_df = _roll_up_promotions(
        lines_df, RECEIPT_KEY, "product_not_on_receipt", ["bad_key"]
    )
    daily_df = _roll_up_promotions(
        receipts_df, LOCATION_DAY, "no_receipt", ["bad_key", "product_not_on_receipt"]
    )
    reason_cols = [
        "bad_key",
        "product_not_on_receipt",
        "no_receipt",
        col("open").alias("no_sales_that_day"),
    ]
    return (
        daily_df.unpivot(LOCATION_DAY, reason_cols, "reason", "promotions")
        .select(*LOCATION_DAY, "reason", "promotions.*")
        .filter(col("promotion_rows") > 0)
        .withColumn(
            "discount_amount", cast_to_total_type(zero_if_null(col("discount_amount")))
        )
    )


def receipt_number_gaps(detail_df: DataFrame) -> DataFrame:
    """Find the ranges of receipt numbers missing between each location's first and last receipt of the day."""
    receipts_df = filter_present(
        parse_sales(detail_df, RECEIPT_KEY), *LOCATION_DAY
    ).filter(col("running_no") > 0)
    gaps_df = find_missing_ranges(receipts_df, LOCATION_DAY, "running_no")
    return gaps_df.withColumn("missing_receipts", col("gap_to") - col("gap_from") + 1)
