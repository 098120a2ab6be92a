"""Deduplicate and price point-of-sale slips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyband.functions import money


def _deduplicate_slips(bills: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``bill_id`` and ``columns``.

    Redelivered slips are exact duplicates, so only the required columns are compared and shuffled.
    """
    return bills.select("bill_id", *columns).distinct()


def price_weighed_goods(bills: DataFrame) -> DataFrame:
    """Compute the ``total_cost`` of the goods on each slip."""
    cost = money.line_cost(col("quantity"), col("unit_cost"))
    return _deduplicate_slips(bills, "quantity", "unit_cost").withColumn(
        "total_cost", cost
    )


def price_meals(
    bills: DataFrame,
    vat_rate: float = money.VAT_RATE,
    service_rate: float = money.SERVICE_RATE,
) -> DataFrame:
    """Compute each meal's discounted price, VAT, service charge and ``total_to_pay``."""
    pricing_args = (col("price"), col("discount_pct"), vat_rate, service_rate)
    bill_columns = {
        **money.compute_bill_components(*pricing_args),
        "total_to_pay": money.bill_total(*pricing_args),
    }
    return (
        _deduplicate_slips(bills, "price", "discount_pct")
        .withColumns(bill_columns)
        .select("bill_id", *bill_columns)
    )


def settle_payments(bills: DataFrame) -> DataFrame:
    """Compute the ``change_due`` on each cash payment."""
    change = money.change_due(col("amount_due"), col("amount_paid"))
    return _deduplicate_slips(bills, "amount_due", "amount_paid").withColumn(
        "change_due", change
    )
