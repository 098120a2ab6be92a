"""Market basket analysis: find products bought together as candidates for bundle promotions."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, size, sort_array

from tallyband.functions.keys import sort_prefix
from tallyband.operators.filters import filter_present
from tallyband.plans.sales.feeds import LINE_KEY, RECEIPT_KEY, parse_sales
from tallyband.sources.literal import create_literal_df
from tallyband.workspace import materialize

PRODUCT_SETS_SCHEMA = (
    "products array<string>, set_size int, receipts bigint, support double"
)


def frequent_product_sets(
    detail_df: DataFrame, min_support: float = 0.002, min_receipts: int = 5
) -> DataFrame:
    """Return the frequent itemsets of two or more products.

    An itemset must appear on at least a ``min_support`` fraction of all receipts and on at least ``min_receipts``.
    Baskets are deduplicated, so their size is bounded by the catalogue regardless of how many lines a receipt has.
    """
    lines_df = filter_present(parse_sales(detail_df, LINE_KEY), *LINE_KEY)
    by_receipt = lines_df.groupBy(sort_prefix(*RECEIPT_KEY), *RECEIPT_KEY)
    baskets_df = materialize(
        by_receipt.agg(collect_set("product_code").alias("items")).select("items"),
        "baskets",
    )
    is_multi_item = size("items") > 1
    receipt_count, multi_item_count = baskets_df.agg(
        count("*"), count_if(is_multi_item)
    ).first()
    min_count = max(
        math.ceil(Fraction(str(min_support)) * receipt_count), min_receipts, 1
    )
    if multi_item_count < min_count:
        return create_literal_df(detail_df.sparkSession, [], PRODUCT_SETS_SCHEMA)
    # FPGrowth converts minSupport back to a count; subtract 0.5 so floating-point error cannot shift the threshold.
    model = FPGrowth(
        itemsCol="items", minSupport=(min_count - 0.5) / multi_item_count
    ).fit(baskets_df.filter(is_multi_item))
    return model.freqItemsets.filter(is_multi_item).select(
        sort_array("items").alias("products"),
        size("items").alias("set_size"),
        col("freq").alias("receipts"),
        (col("freq") / receipt_count).alias("support"),
    )
