"""Entry points that run the retail reports on a data directory's tables. Output goes to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.operators.filters import split_by_arrival
from tallyband.plans.sales import (
    audits,
    baskets,
    feeds,
    forecast,
    net_sales,
    reports,
    upsert,
)
from tallyband.sources import views
from tallyband.sources.tables import load_table, load_tables
from tallyband.workspace import scratch_path

# Arrival time boundaries that split the feeds into batches for the incremental job.
DELIVERY_CUTS = ("2025-09-15", "2025-10-01")
FORECAST_CUTOFF = "2025-10-05"

FEEDS_BY_DAY = """
WITH sold AS (
    SELECT sales_date, count(*) AS detail_rows, count(DISTINCT location_id) AS locations
    FROM Detail GROUP BY sales_date
), granted AS (
    SELECT sales_date, count(*) AS promotion_rows FROM Promotion GROUP BY sales_date
)
SELECT sales_date, detail_rows, locations, coalesce(promotion_rows, 0) AS promotion_rows
FROM sold LEFT JOIN granted USING (sales_date)
"""


def load_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the sales detail and promotion feeds."""
    return load_tables(spark, data_dir, "sales_detail", "sales_promotion")


def net_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-matched net sales per location, day and product, counting every sale-promotion pair."""
    return net_sales.net_sales_by_product(*load_feeds(spark, data_dir))


def net_sales_without_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-matched net sales per location, day and product, counting each sale and matched promotion once."""
    return net_sales.net_sales_by_product(
        *load_feeds(spark, data_dir), collapse_promotions=True
    )


def net_sales_by_location_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted report of product-matched net sales per location and day."""
    return net_sales.net_sales_by_location_day(*load_feeds(spark, data_dir))


def net_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line-matched and product-matched net sales per location and day."""
    return audits.net_sales_reconciliation(*load_feeds(spark, data_dir))


def unmatched_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the promotions that match no receipt line, by reason."""
    return audits.unmatched_promotions(*load_feeds(spark, data_dir))


def receipt_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing receipt numbers."""
    return audits.receipt_number_gaps(load_table(spark, data_dir, "sales_detail"))


def validate_sales_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' valid rows as typed tables and return the quarantined rows."""
    return feeds.validate_sales_feeds(
        *load_feeds(spark, data_dir), scratch_path(spark, "validated-sales")
    )


def net_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both feeds into the product sales table one batch at a time, and return the table."""
    output_dir = scratch_path(spark, "product-sales")
    batches = zip(
        *[
            split_by_arrival(feed_df, DELIVERY_CUTS)
            for feed_df in load_feeds(spark, data_dir)
        ]
    )
    for batch_id, (detail_df, promotion_df) in enumerate(batches, start=1):
        upsert.merge_sales(
            detail_df,
            promotion_df,
            batch_id,
            f"{output_dir}/products",
            f"{output_dir}/quarantine",
        )
    return upsert.product_sales_table(f"{output_dir}/products").read(spark)


def net_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net sales by location and month, with subtotals and a grand total."""
    return reports.net_sales_rollup(
        reports.daily_net_sales(*load_feeds(spark, data_dir))
    )


def net_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily net sales with month-to-date, trailing 7-day and week-over-week metrics."""
    return reports.net_sales_trend(
        reports.daily_net_sales(*load_feeds(spark, data_dir))
    )


def top_products_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net sales for each location and month."""
    return reports.top_products_by_location(*load_feeds(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales on location-days with and without a promotion."""
    return reports.promotion_effect(*load_feeds(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of products that are frequently bought together."""
    return baskets.frequent_product_sets(load_table(spark, data_dir, "sales_detail"))


def forecast_net_sales(
    spark: SparkSession, data_dir: str, cutoff: str = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each location's net sales for the week after ``cutoff``, and log the forecast and baseline errors."""
    return forecast.run_forecast_job(
        *load_feeds(spark, data_dir), cutoff, scratch_path(spark, "forecast")
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = FEEDS_BY_DAY
) -> DataFrame:
    """Run SQL over the feeds as the ``Detail`` and ``Promotion`` views; by default, compare their daily row counts."""
    detail_df, promotion_df = load_feeds(spark, data_dir)
    return views.sql_over_views(
        spark, statement, Detail=detail_df, Promotion=promotion_df
    )
