"""DuckDB SQL equivalents of the counter queries."""

LINE_COST = """
SELECT DISTINCT bill_id, quantity, unit_cost,
    CASE WHEN quantity > 0 AND unit_cost > 0 THEN TRY_CAST(quantity::HUGEINT * unit_cost AS BIGINT)
         ELSE 0 END AS total_cost
FROM bills
"""

BILL_TOTAL = """
WITH meals AS (SELECT DISTINCT bill_id, price * (1 - discount_pct / 100) AS discounted_price FROM bills)
SELECT bill_id, discounted_price, discounted_price * 0.07 AS vat, discounted_price * 0.10 AS service_charge,
    discounted_price + vat + service_charge AS total_to_pay
FROM meals
"""

CHANGE_DUE = """
SELECT DISTINCT bill_id, amount_due, amount_paid,
    CASE WHEN amount_paid > amount_due THEN TRY_CAST(amount_paid::HUGEINT - amount_due AS BIGINT) END AS change_due
FROM bills
"""
