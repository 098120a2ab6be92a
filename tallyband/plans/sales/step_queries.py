"""Individual steps of the net sales reports, run on a data directory to trace a published figure to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyband.functions import money, parsing
from tallyband.operators import columns, filters
from tallyband.plans.sales import feeds, net_sales
from tallyband.plans.sales.queries import load_feeds
from tallyband.sources.tables import load_table


def try_bigint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed receipt number of each sale."""
    detail = load_table(spark, data_dir, "sales_detail")
    return detail.select(
        "running_no", parsing.try_bigint(col("running_no")).alias("receipt")
    )


def try_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount of each sale."""
    detail = load_table(spark, data_dir, "sales_detail")
    return detail.select(
        "total_amount", parsing.try_money(col("total_amount")).alias("amount")
    )


def filter_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions whose receipt number casts to bigint; only these can match a receipt line."""
    return filters.filter_castable(
        load_table(spark, data_dir, "sales_promotion"), "running_no", "bigint"
    )


def union_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw feeds, with each row's source in ``feed`` and its value in ``amount``."""
    feed_dfs = [
        load_table(spark, data_dir, feed).select(lit(feed), *feeds.LINE_KEY, amount_col)
        for feed, amount_col in feeds.AMOUNT_COLUMNS.items()
    ]
    return columns.union_by_position(*feed_dfs).toDF("feed", *feeds.LINE_KEY, "amount")


def join_line_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold receipt line with the count and sum of its sales and of its promotions."""
    return net_sales.join_line_promotions(*load_feeds(spark, data_dir))


def sum_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the joined receipt lines per location, day and product."""
    return net_sales.sum_net_sales(join_line_promotions(spark, data_dir))


def sum_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross sales per location, day and product."""
    sales = feeds.parse_sales(
        load_table(spark, data_dir, "sales_detail"), feeds.PRODUCT_KEY
    )
    return net_sales.sum_by_product(sales, "total_amount")


def join_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gross sales to discounts per location, day and product."""
    return net_sales.compute_product_totals(*load_feeds(spark, data_dir))


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product-matched net sales per location, day and product."""
    net = money.net_amount(col("total_amount"), col("discount_amount"))
    return join_product_totals(spark, data_dir).withColumn("net_sales_amount", net)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location report's product rows in report order: by location, day and product, nulls first."""
    return net_amount(spark, data_dir).orderBy(feeds.PRODUCT_KEY)
