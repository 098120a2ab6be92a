"""Queries over the ``bills`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.plans.counter import slips
from tallyband.sources.tables import load_table


def line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the weighed goods on each slip."""
    return slips.price_weighed_goods(load_table(spark, data_dir, "bills"))


def bill_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meal bill's total, including discount, VAT and service charge."""
    return slips.price_meals(load_table(spark, data_dir, "bills"))


def change_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change due on each cash payment."""
    return slips.settle_payments(load_table(spark, data_dir, "bills"))
