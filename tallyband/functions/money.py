"""Pricing rules for receipts and counter slips."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_multiply, try_subtract, when

TOTAL_TYPE = "decimal(38,2)"

# Meal charges, each as a fraction of the discounted price.
VAT_RATE = 0.07
SERVICE_RATE = 0.10


def cast_to_total_type(amount: Column) -> Column:
    """Cast an amount to the decimal type that all reports use for monetary totals."""
    return amount.cast(TOTAL_TYPE)


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def net_amount(gross: Column, discount: Column) -> Column:
    """Return gross minus discount. A null discount is treated as 0; a null gross yields null."""
    return cast_to_total_type(gross - zero_if_null(discount))


def line_cost(quantity: Column, unit_cost: Column) -> Column:
    """Return quantity times unit cost if both are positive, otherwise 0. Returns null on overflow."""
    return when(
        (quantity > 0) & (unit_cost > 0), try_multiply(quantity, unit_cost)
    ).otherwise(0)


def compute_bill_components(
    price: Column,
    discount_pct: Column,
    vat: float = VAT_RATE,
    service: float = SERVICE_RATE,
) -> dict[str, Column]:
    """Compute the three components of a meal bill. Both charges apply to the discounted price, without compounding."""
    discounted = price * (1 - discount_pct / 100)
    return {
        "discounted_price": discounted,
        "vat": discounted * vat,
        "service_charge": discounted * service,
    }


def bill_total(
    price: Column,
    discount_pct: Column,
    vat: float = VAT_RATE,
    service: float = SERVICE_RATE,
) -> Column:
    """Return the sum of :func:`compute_bill_components` at full precision."""
    first, *rest = compute_bill_components(price, discount_pct, vat, service).values()
    return sum(rest, first)


def change_due(amount_due: Column, amount_paid: Column) -> Column:
    """Return the change owed, or null on exact payment, underpayment or overflow."""
    return when(amount_paid > amount_due, try_subtract(amount_paid, amount_due))
