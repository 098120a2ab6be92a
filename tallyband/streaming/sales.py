"""Streaming jobs over receipt lines and promotions, either of which may arrive first."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallyband.functions.dates import to_utc_timestamp
from tallyband.functions.keys import bucket_by_row_position
from tallyband.operators.filters import all_of, all_present, filter_present
from tallyband.plans.sales.feeds import (
    AMOUNT_COLUMNS,
    LINE_KEY,
    PRODUCT_KEY,
    union_feeds,
    sum_feeds,
    parse_promotions,
    parse_sales,
)
from tallyband.plans.sales.net_sales import filter_keys_with_sales, sum_by_location_day
from tallyband.sources.folders import Folder
from tallyband.sources.incremental import BUCKETS, IncrementalTable, RunningTotals
from tallyband.sources.literal import create_literal_df
from tallyband.sources.parquet import scan_parquet
from tallyband.streaming.arrivals import (
    WATERMARK_MARGIN,
    append_with_side_table,
    merge_into,
)

MATCH_HOURS = 48
# Spark adds intervals to timestamps in the session time zone, where a DST transition can shift the result by this much.
CLOCK_CHANGE_HOURS = 2
SALT_BUCKETS = 4
END_OF_FEEDS = dt.datetime(9999, 12, 1)

NET_SALES_SCHEMA = "location_id bigint, sales_date date, net_sales_amount decimal(38,2)"
MATCHES_SCHEMA = (
    "location_id bigint, sales_date date, running_no bigint, product_code string, "
    "total_amount decimal(18,2), discount_amount decimal(18,2), matched boolean"
)


def net_sales_table(path: str, buckets: int = BUCKETS) -> IncrementalTable:
    """Return the table of product-matched net sales per location and day, partitioned by day."""
    totals = RunningTotals(
        path, "sales_date", "location_id", partial(sum_feeds, keys=PRODUCT_KEY), buckets
    )
    return IncrementalTable(
        totals,
        NET_SALES_SCHEMA,
        lambda df: sum_by_location_day(filter_keys_with_sales(df, PRODUCT_KEY)),
    )


def start_net_sales(
    detail: DataFrame,
    promotion: DataFrame,
    table_path: str,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> list[StreamingQuery]:
    """Incrementally update :func:`net_sales_table`.

    There is no lateness limit, and an early promotion is retained until its sale arrives.
    """
    table = net_sales_table(table_path, buckets)
    return [
        merge_into(
            union_feeds(detail, promotion, PRODUCT_KEY),
            table.totals.fold,
            table,
            interval,
        )
    ]


def _with_arrival_watermark(df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Watermark on arrival time. Signal rows from :func:`advance_match_watermark` advance it and are then dropped."""
    combined_df = df.unionByName(signals_df, allowMissingColumns=True)
    timestamped_df = combined_df.withColumn(
        "arrived", to_utc_timestamp(col("loaded_at"))
    ).drop("loaded_at")
    # The filter must reference the watermark column, or Spark would push it down below the watermark.
    is_data_row = col("location_id").isNotNull() | col("arrived").isNull()
    return timestamped_df.withWatermark(
        "arrived", f"{WATERMARK_MARGIN} seconds"
    ).filter(is_data_row)


def start_promotion_matches(
    detail: DataFrame,
    promotion: DataFrame,
    table_path: str,
    side_path: str,
    interval: str | None = None,
    hours: int = MATCH_HOURS,
    salts: int = SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Append each sale joined to every promotion for its receipt line that arrives within ``hours`` before or after it.

    A sale is written as unmatched once both feeds have advanced past its window, or immediately if its join key
    contains a null. Each feed must arrive in ``loaded_at`` order; out-of-order rows go to the side table. Each line's
    sales are salted across ``salts`` buckets, and its promotions are replicated to all of them. ``salts`` must not
    change for an existing table.
    """
    control_dir = Folder(detail.sparkSession, f"{table_path}/_control")
    control_dir.mark("signals/_open")
    signals_df = detail.sparkSession.readStream.schema(
        "loaded_at timestamp_ntz"
    ).parquet(f"{control_dir.path}/signals")
    lines_df = parse_sales(
        detail.withColumn("salt", bucket_by_row_position(salts)),
        LINE_KEY,
        "loaded_at",
        "salt",
    )
    valid_sales_df = filter_present(lines_df, *LINE_KEY)
    valid_promotions_df = filter_present(
        parse_promotions(promotion, LINE_KEY, "loaded_at"), *LINE_KEY
    )
    salted_promotions_df = valid_promotions_df.withColumn(
        "salt", explode(lit(list(range(salts))).cast("array<bigint>"))
    )
    sales_df = _with_arrival_watermark(valid_sales_df, signals_df).alias("sale")
    promotions_df = _with_arrival_watermark(salted_promotions_df, signals_df).alias(
        "promotion"
    )
    sale_arrival = col("sale.arrived")
    promotion_arrival = col("promotion.arrived")
    # Join keys are never null here, but plain equality makes Spark infer a not-null filter that drops signals too early.
    keys_match = all_of(
        col(f"sale.{key}").eqNullSafe(col(f"promotion.{key}"))
        for key in (*LINE_KEY, "salt")
    )
    within_window = (
        F.abs(unix_micros(promotion_arrival) - unix_micros(sale_arrival))
        <= hours * 3600 * 10**6
    )
    # Spark can only evict join state when the time range condition has this form.
    retention = expr(f"INTERVAL {hours + CLOCK_CHANGE_HOURS} HOURS")
    joined_df = sales_df.join(
        promotions_df,
        keys_match
        & promotion_arrival.between(sale_arrival - retention, sale_arrival + retention)
        & within_window,
        "left",
    )
    matches_df = joined_df.select(
        *[f"sale.{key}" for key in LINE_KEY],
        "total_amount",
        "discount_amount",
        promotion_arrival.isNotNull().alias("matched"),
    )
    null_key_sales_df = lines_df.filter(~all_present(LINE_KEY)).select(
        *LINE_KEY, "total_amount", lit(None), lit(False)
    )
    feed_dfs = [
        df.withColumn("feed", lit(feed))
        for feed, df in zip(
            AMOUNT_COLUMNS, (valid_sales_df.drop("salt"), valid_promotions_df)
        )
    ]
    input_df = feed_dfs[0].unionByName(feed_dfs[1], allowMissingColumns=True)
    input_df = input_df.withColumns(
        {"time": to_utc_timestamp(col("loaded_at")), "reason": lit(None).cast("string")}
    )
    return [
        append_with_side_table(
            matches_df.union(null_key_sales_df),
            input_df,
            table_path,
            side_path,
            interval,
        )
    ]


def advance_match_watermark(
    spark: SparkSession, table_path: str, until: dt.datetime = END_OF_FEEDS
) -> None:
    """Signal to the promotion matching job that both feeds are complete up to ``until`` or, by default, have ended.

    Its next micro-batch then finalizes the pending sales. The feeds' input directories are not modified.
    """
    create_literal_df(spark, [(until,)], "loaded_at timestamp_ntz").write.parquet(
        f"{table_path}/_control/signals", "append"
    )


def read_promotion_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_promotion_matches`."""
    return scan_parquet(spark, table_path, MATCHES_SCHEMA)
