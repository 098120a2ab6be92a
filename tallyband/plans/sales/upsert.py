"""An incremental table of product-matched net sales that handles late-arriving sales and promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyband.functions.money import cast_to_total_type, net_amount, zero_if_null
from tallyband.operators.filters import all_present
from tallyband.plans.sales.feeds import PRODUCT_KEY, union_feeds
from tallyband.sources.incremental import (
    BUCKETS,
    DELIVERY,
    IncrementalTable,
    RunningTotals,
)
from tallyband.sources.parquet import replace_partitions

PRODUCT_SALES_SCHEMA = (
    "location_id bigint, sales_date date, product_code string, total_amount decimal(38,2), "
    "discount_amount decimal(38,2), net_sales_amount decimal(38,2), last_delivery int"
)


def _sum_products(rows: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("sale_rows", "total_amount", "discount_amount")
    ]
    return rows.groupBy(PRODUCT_KEY).agg(
        *sum_exprs, F.max("last_delivery").alias("last_delivery")
    )


def _compute_product_net_sales(totals: DataFrame) -> DataFrame:
    """Compute net sales for keys with at least one sale.

    A promotion that arrives before its sale stays in the running totals and is published once the sale arrives.
    """
    gross = col("total_amount")
    discount = col("discount_amount")
    return totals.filter(col("sale_rows") > 0).select(
        *PRODUCT_KEY,
        cast_to_total_type(gross).alias("total_amount"),
        cast_to_total_type(zero_if_null(discount)).alias("discount_amount"),
        net_amount(gross, discount).alias("net_sales_amount"),
        "last_delivery",
    )


def product_sales_table(path: str, buckets: int = BUCKETS) -> IncrementalTable:
    """Return the incremental table of net sales per location, day and product, partitioned by day."""
    totals = RunningTotals(path, "sales_date", "location_id", _sum_products, buckets)
    return IncrementalTable(totals, PRODUCT_SALES_SCHEMA, _compute_product_net_sales)


def merge_sales(
    detail: DataFrame,
    promotion: DataFrame,
    delivery_id: int,
    table_path: str,
    quarantine_path: str,
    buckets: int = BUCKETS,
) -> bool:
    """Merge one delivery of both feeds, quarantining rows with a null key unchanged.

    Return False if the delivery was already merged.
    """
    table = product_sales_table(table_path, buckets)
    has_key = all_present(PRODUCT_KEY)
    valid_rows = union_feeds(detail, promotion, PRODUCT_KEY).filter(has_key)
    subtotals = _sum_products(
        valid_rows.withColumn("last_delivery", lit(delivery_id).cast("int"))
    )
    if delivery_id in table.merged(detail.sparkSession):
        return False
    sales = detail.withColumn("feed", lit("sales_detail"))
    promotions = promotion.withColumn("feed", lit("sales_promotion"))
    rejected_rows = sales.unionByName(promotions, allowMissingColumns=True).filter(
        ~has_key
    )
    replace_partitions(
        rejected_rows.withColumn(DELIVERY, lit(delivery_id)), quarantine_path, DELIVERY
    )
    return table.merge(subtotals, delivery_id)
