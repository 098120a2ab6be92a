"""Keys, parsing and validation for the sales detail and promotion feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when
from pyspark.sql.types import NumericType

from tallyband.functions.parsing import try_bigint, try_money
from tallyband.operators.columns import require_columns, union_by_name
from tallyband.sources.outcomes import REASON, write_by_row_status

LOCATION_DAY = ["location_id", "sales_date"]
PRODUCT_KEY = [*LOCATION_DAY, "product_code"]
RECEIPT_KEY = [*LOCATION_DAY, "running_no"]
LINE_KEY = [*RECEIPT_KEY, "product_code"]

AMOUNT_COLUMNS = {"sales_detail": "total_amount", "sales_promotion": "discount_amount"}
KEY_KINDS = {
    "location_id": "key",
    "sales_date": "scalar",
    "running_no": "key",
    "product_code": "key",
}


def _parse_feed(
    df: DataFrame, feed: str, keys: list[str], extra_cols: tuple[str, ...]
) -> DataFrame:
    amount_col = AMOUNT_COLUMNS[feed]
    require_columns(
        df, feed, {**{key: KEY_KINDS[key] for key in keys}, amount_col: "amount"}
    )
    parsed_keys = [
        try_bigint(col(key)).alias(key) if key == "running_no" else key for key in keys
    ]
    return df.select(
        *parsed_keys, try_money(col(amount_col)).alias(amount_col), *extra_cols
    )


def parse_sales(detail_df: DataFrame, keys: list[str], *extra_cols: str) -> DataFrame:
    """Select ``keys`` and ``total_amount`` from the receipt lines, parsing the receipt number and amount."""
    return _parse_feed(detail_df, "sales_detail", keys, extra_cols)


def parse_promotions(
    promotion_df: DataFrame, keys: list[str], *extra_cols: str
) -> DataFrame:
    """Select ``keys`` and ``discount_amount`` from the promotions, parsing the receipt number and amount."""
    return _parse_feed(promotion_df, "sales_promotion", keys, extra_cols)


def select_product_amounts(df: DataFrame, feed: str) -> DataFrame:
    """Select a feed's product key and amount. Strings are parsed to two decimal places; numeric types keep up to 18."""
    parsed_df = _parse_feed(df, feed, PRODUCT_KEY, ())
    amount_col = AMOUNT_COLUMNS[feed]
    if isinstance(df.schema[amount_col].dataType, NumericType):
        return df.select(
            *PRODUCT_KEY, col(amount_col).try_cast("decimal(34,18)").alias(amount_col)
        )
    return parsed_df


def union_feeds(
    detail_df: DataFrame, promotion_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Union the parsed feeds, with ``sale_rows`` and ``promotion_rows`` as 0/1 flags for each row's source."""
    one, zero = lit(1), lit(0)
    sales_df = parse_sales(detail_df, keys).withColumns(
        {"sale_rows": one, "promotion_rows": zero}
    )
    discounts_df = parse_promotions(promotion_df, keys).withColumns(
        {"sale_rows": zero, "promotion_rows": one}
    )
    return sales_df.unionByName(discounts_df, allowMissingColumns=True)


def sum_feeds(stacked: DataFrame, keys: list[str]) -> DataFrame:
    """Sum each feed's row count and amount per key, like a full outer join of their totals but in a single shuffle."""
    measures = ("sale_rows", "total_amount", "promotion_rows", "discount_amount")
    return stacked.groupBy(keys).agg(*[F.sum(name).alias(name) for name in measures])


def with_validation_errors(df: DataFrame, feed: str) -> DataFrame:
    """Add a ``faults`` column with the comma-separated names of each row's failed checks, empty for valid rows."""
    amount_col = AMOUNT_COLUMNS[feed]
    require_columns(df, feed, {**KEY_KINDS, amount_col: "amount"})
    required_fields = {
        "location": col("location_id"),
        "date": col("sales_date"),
        "running_no": try_bigint(col("running_no")),
        "product": nullif(col("product_code").cast("string"), lit("")),
        "amount": try_money(col(amount_col)),
    }
    errors = [when(value.isNull(), name) for name, value in required_fields.items()]
    return df.withColumn("faults", concat_ws(",", *errors))


def validate_sales_feeds(
    detail_df: DataFrame, promotion_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write one table per feed with parsed valid rows and raw quarantined rows, and return the quarantined rows."""
    validated_feeds = {
        feed: with_validation_errors(df, feed)
        for feed, df in zip(AMOUNT_COLUMNS, (detail_df, promotion_df))
    }
    quarantine_dfs = []
    for feed, df in validated_feeds.items():
        amount_col = AMOUNT_COLUMNS[feed]
        extra_cols = [
            name for name in df.columns if name not in (*LINE_KEY, amount_col, "faults")
        ]
        raw_record = struct(
            *LINE_KEY, col(amount_col).cast("string").alias("raw_amount"), "faults"
        )
        parsed_df = _parse_feed(
            df.withColumn(REASON, when(col("faults") != "", raw_record)),
            feed,
            LINE_KEY,
            (*extra_cols, REASON),
        )
        _, quarantine_df = write_by_row_status(parsed_df, f"{output_dir}/{feed}")
        quarantine_dfs.append(
            quarantine_df.select(lit(feed).alias("feed"), f"{REASON}.*")
        )
    return union_by_name(*quarantine_dfs)
