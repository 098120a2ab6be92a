"""DuckDB reference SQL for the retail queries that have exact, deterministic results. Not optimized for scale."""

# Validate with a regex first, because DuckDB's casts also accept '7.0', '0x10' and '1_000'.
_RECEIPT_NO_EXPR = r"CASE WHEN regexp_full_match(running_no, '\s*[+-]?\d+\s*') THEN TRY_CAST(running_no AS BIGINT) END"


def _try_money_sql(column: str) -> str:
    number_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match({column}, '{number_pattern}') THEN TRY_CAST({column} AS DECIMAL(18, 2)) END"


_DAY_KEY = "location_id, sales_date"
_PRODUCT_KEY = f"{_DAY_KEY}, product_code"
_LINE_KEY = f"{_DAY_KEY}, running_no, product_code"
_NET_SALES_EXPR = "sum(gross) - coalesce(sum(discount), 0) AS net_sales_amount"
_AMOUNT_EXPRS = f"sum(gross) AS total_amount, coalesce(sum(discount), 0) AS discount_amount, {_NET_SALES_EXPR}"

# Shared CTEs: the typed feeds, the union of all sales and product-matched discounts, and net sales per location and day.
SALES_CTES = f"""
WITH sales AS (
    SELECT {_PRODUCT_KEY}, {_RECEIPT_NO_EXPR} AS running_no, {_try_money_sql("total_amount")} AS gross, loaded_at FROM sales_detail
), promotions AS (
    SELECT {_PRODUCT_KEY}, {_RECEIPT_NO_EXPR} AS running_no, {_try_money_sql("discount_amount")} AS discount, loaded_at FROM sales_promotion
), journal AS (
    FROM sales UNION ALL BY NAME FROM promotions SEMI JOIN sales USING ({_PRODUCT_KEY})
), nets AS (
    SELECT {_DAY_KEY}, {_NET_SALES_EXPR} FROM journal GROUP BY ALL
), known_nets AS (
    FROM nets WHERE location_id IS NOT NULL AND sales_date IS NOT NULL
), keyed_journal AS (
    FROM journal WHERE location_id IS NOT NULL AND sales_date IS NOT NULL AND product_code IS NOT NULL
)
"""

NET_SALES_BY_PRODUCT = f"""{SALES_CTES}
SELECT {_PRODUCT_KEY}, {_AMOUNT_EXPRS} FROM sales LEFT JOIN promotions USING ({_LINE_KEY}) GROUP BY ALL
"""

NET_SALES_WITHOUT_DOUBLE_COUNT = f"""{SALES_CTES}
SELECT {_PRODUCT_KEY}, {_AMOUNT_EXPRS}
FROM (FROM sales UNION ALL BY NAME FROM promotions SEMI JOIN sales USING ({_LINE_KEY})) GROUP BY ALL
"""

NET_SALES_BY_LOCATION_DAY = SALES_CTES + "SELECT * FROM nets ORDER BY ALL NULLS FIRST"

NET_SALES_RECONCILIATION = f"""{SALES_CTES}, views AS (
    SELECT {_DAY_KEY}, gross AS paired_gross, discount AS paired_discount FROM sales LEFT JOIN promotions USING ({_LINE_KEY})
    UNION ALL BY NAME SELECT {_DAY_KEY}, discount AS line_discount FROM promotions SEMI JOIN sales USING ({_LINE_KEY})
    UNION ALL BY NAME SELECT {_DAY_KEY}, gross, discount FROM journal
), sums AS (
    SELECT {_DAY_KEY}, ifnull(sum(COLUMNS('gross|discount')), 0) FROM views GROUP BY ALL
)
SELECT {_DAY_KEY}, gross - discount AS product_net, paired_gross - gross AS repeated_sales,
    paired_discount - line_discount AS repeated_discounts, discount - line_discount AS missed_discounts,
    paired_gross - paired_discount AS line_net
FROM sums SEMI JOIN sales USING ({_DAY_KEY})
"""

UNMATCHED_PROMOTIONS = f"""{SALES_CTES}
SELECT {_DAY_KEY},
    CASE WHEN location_id IS NULL OR sales_date IS NULL OR running_no IS NULL OR product_code IS NULL THEN 'bad_key'
        WHEN has_day IS NULL THEN 'no_sales_that_day' WHEN has_receipt IS NULL THEN 'no_receipt'
        ELSE 'product_not_on_receipt' END AS reason,
    count(*) AS promotion_rows, coalesce(sum(discount), 0) AS discount_amount
FROM (FROM promotions ANTI JOIN sales USING ({_LINE_KEY}))
LEFT JOIN (SELECT DISTINCT {_DAY_KEY}, true AS has_day FROM sales) USING ({_DAY_KEY})
LEFT JOIN (SELECT DISTINCT {_DAY_KEY}, running_no, true AS has_receipt FROM sales) USING ({_DAY_KEY}, running_no)
GROUP BY ALL
"""

RECEIPT_NUMBER_GAPS = f"""{SALES_CTES}
SELECT {_DAY_KEY}, running_no + 1 AS gap_from, next_no - 1 AS gap_to, next_no - running_no - 1 AS missing_receipts
FROM (
    SELECT *, lead(running_no) OVER (PARTITION BY {_DAY_KEY} ORDER BY running_no) AS next_no
    FROM sales WHERE location_id IS NOT NULL AND sales_date IS NOT NULL AND running_no > 0
) WHERE next_no - running_no > 1
"""


def _quarantine_sql(feed: str, amount_col: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, {_LINE_KEY}, {amount_col} AS raw_amount, concat_ws(',',
        if(location_id IS NULL, 'location', NULL), if(sales_date IS NULL, 'date', NULL),
        if({_RECEIPT_NO_EXPR} IS NULL, 'running_no', NULL), if(coalesce(product_code, '') = '', 'product', NULL),
        if({_try_money_sql(amount_col)} IS NULL, 'amount', NULL)) AS faults
    FROM {feed} WHERE faults <> ''
    """


VALIDATE_SALES_FEEDS = f"{_quarantine_sql('sales_detail', 'total_amount')} UNION ALL {_quarantine_sql('sales_promotion', 'discount_amount')}"

NET_SALES_UPSERT = f"""{SALES_CTES}
SELECT {_PRODUCT_KEY}, {_AMOUNT_EXPRS},
    max(CASE WHEN loaded_at < '2025-09-15' THEN 1 WHEN loaded_at < '2025-10-01' THEN 2 ELSE 3 END) AS last_delivery
FROM keyed_journal GROUP BY ALL
"""

NET_SALES_ROLLUP = f"""{SALES_CTES}
SELECT CASE WHEN location_id IS NULL THEN if(sales_month IS NULL, 'total', 'month')
        ELSE if(sales_month IS NULL, 'location', 'location_month') END AS grain,
    location_id, sales_month, count(*) AS location_days, sum(net_sales_amount) AS net_sales_amount
FROM (SELECT *, strftime(sales_date, '%Y-%m') AS sales_month FROM known_nets) GROUP BY CUBE (location_id, sales_month)
"""

NET_SALES_TREND = f"""{SALES_CTES}, pairs AS (
    SELECT today.*, earlier.net_sales_amount AS net, today.sales_date - earlier.sales_date AS age
    FROM known_nets today JOIN known_nets earlier USING (location_id) WHERE age >= 0
)
SELECT {_DAY_KEY}, net_sales_amount, sum(net) FILTER (age < day(sales_date)) AS month_to_date,
    sum(net) FILTER (age < 7) AS trailing_7d, sum(net_sales_amount - net) FILTER (age = 7) AS change_on_week
FROM pairs GROUP BY ALL
"""

TOP_PRODUCTS_BY_LOCATION = f"""{SALES_CTES}
SELECT location_id, sales_month, (row_number() OVER (
        PARTITION BY location_id, sales_month ORDER BY net_sales_amount DESC, product_code))::INTEGER AS product_rank,
    product_code, net_sales_amount
FROM (
    SELECT location_id, strftime(sales_date, '%Y-%m') AS sales_month, product_code, {_NET_SALES_EXPR}
    FROM keyed_journal GROUP BY ALL
)
WHERE net_sales_amount IS NOT NULL QUALIFY product_rank <= 10
"""

PROMOTION_EFFECT = f"""{SALES_CTES}, selling_days AS (
    SELECT {_PRODUCT_KEY}, sum(gross) AS sold, coalesce(sum(discount), 0) AS granted
    FROM keyed_journal GROUP BY ALL HAVING sold IS NOT NULL
), products AS (
    SELECT product_code, count(*) FILTER (granted > 0) AS promoted_days, count(*) FILTER (granted <= 0) AS plain_days,
        sum(if(granted > 0, sold, 0)) AS promoted_gross, sum(if(granted > 0, 0, sold)) AS plain_gross,
        sum(greatest(granted, 0)) AS discount_amount
    FROM selling_days GROUP BY ALL
)
SELECT *, CASE WHEN promoted_days > 0 AND plain_gross > 0
    THEN ((promoted_gross - discount_amount)::DOUBLE / promoted_days) / (plain_gross::DOUBLE / plain_days)
    END AS net_lift
FROM products
"""

SQL_OVER_VIEWS = """
SELECT sales_date, count(*) AS detail_rows, count(DISTINCT location_id) AS locations,
    (SELECT count(*) FROM sales_promotion WHERE sales_promotion.sales_date = sales_detail.sales_date) AS promotion_rows
FROM sales_detail GROUP BY sales_date
"""

TRY_BIGINT = f"SELECT running_no, {_RECEIPT_NO_EXPR} AS receipt FROM sales_detail"
TRY_MONEY = (
    f"SELECT total_amount, {_try_money_sql('total_amount')} AS amount FROM sales_detail"
)
FILTER_CASTABLE = f"SELECT * FROM sales_promotion WHERE {_RECEIPT_NO_EXPR} IS NOT NULL"

UNION_BY_POSITION = f"""
SELECT 'sales_detail' AS feed, {_LINE_KEY}, total_amount AS amount FROM sales_detail
UNION ALL SELECT 'sales_promotion', {_LINE_KEY}, discount_amount FROM sales_promotion
"""

JOIN_LINE_PROMOTIONS = f"""{SALES_CTES}
SELECT * REPLACE (coalesce(promotion_rows, 0) AS promotion_rows)
FROM (SELECT {_LINE_KEY}, count(*) AS sale_rows, sum(gross) AS total_amount FROM sales GROUP BY ALL)
LEFT JOIN (SELECT {_LINE_KEY}, count(*) AS promotion_rows, sum(discount) AS discount_amount FROM promotions GROUP BY ALL)
USING ({_LINE_KEY})
"""

SUM_NET_SALES = NET_SALES_BY_PRODUCT
SUM_BY_PRODUCT = f"{SALES_CTES} SELECT {_PRODUCT_KEY}, sum(gross) AS total_amount FROM sales GROUP BY ALL"

NET_AMOUNT = f"""{SALES_CTES}
SELECT {_PRODUCT_KEY}, sum(gross) AS total_amount, sum(discount) AS discount_amount, {_NET_SALES_EXPR} FROM journal GROUP BY ALL
"""

JOIN_PRODUCT_TOTALS = f"SELECT * EXCLUDE net_sales_amount FROM ({NET_AMOUNT})"
SORT_REPORT = NET_AMOUNT + "ORDER BY ALL NULLS FIRST"
