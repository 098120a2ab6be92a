"""Tests for net sales against a hand-computed example, and for the retail jobs that have no reference SQL."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallyband.operators.columns import SchemaError
from tallyband.plans.sales import (
    baskets,
    feeds,
    forecast,
    net_sales,
    queries,
    step_queries,
    upsert,
)
from tallyband.plans.sales.duckdb_sql import NET_SALES_BY_LOCATION_DAY, SALES_CTES
from tallyband.sources.literal import create_literal_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import NOON, list_parquet_files_by_partition, feed

DAY = (1, NOON.date())


def lines(spark, name: str, *rows: tuple):
    return feed(
        spark,
        name,
        *[
            dict(zip(["running_no", "product_code", feeds.AMOUNT_COLUMNS[name]], row))
            for row in rows
        ],
    )


@pytest.fixture
def example(spark):
    sales = [
        ("001", "A", "100.00"),
        ("2", "A", "50.00"),
        ("x", "B", "30.00"),
        ("3", "C", "bad"),
        ("4", "D", "20.00"),
    ]
    discounts = [
        ("1", "A", "10.00"),
        ("1", "A", "5.00"),
        ("x", "B", "3.00"),
        ("3", "C", "2.00"),
        ("9", "Z", "7.00"),
    ]
    return lines(spark, "sales_detail", *sales), lines(
        spark, "sales_promotion", *discounts
    )


@pytest.mark.parametrize(
    "collapse, first_product",
    [(False, ("A", 250, 15, 235)), (True, ("A", 150, 15, 135))],
)
def test_line_matched_net_sales(example, collapse, first_product):
    products = [first_product, ("B", 30, 0, 30), ("C", None, 2, None), ("D", 20, 0, 20)]
    assert_same_rows(
        net_sales.net_sales_by_product(*example, collapse),
        [(*DAY, *product) for product in products],
    )


def test_product_matched_net_sales_do_not_require_receipt_number(example):
    assert_same_rows(
        net_sales.net_sales_by_location_day(*[df.drop("running_no") for df in example]),
        [(*DAY, 180)],
    )


def test_jobs_handle_amounts_with_extreme_exponents(spark, out):
    amounts = ["1e-999999999", "1e-15000000", "0e99", "1e999999999"]
    feed_dfs = [
        lines(spark, name, *[("1", amount, amount) for amount in amounts])
        for name in feeds.AMOUNT_COLUMNS
    ]
    net_sales_df = net_sales.net_sales_by_product(*feed_dfs).select(
        "product_code", "net_sales_amount"
    )
    assert_same_rows(net_sales_df, zip(amounts, [0, 0, 0, None]))
    assert_same_rows(net_sales.net_sales_by_location_day(*feed_dfs), [(*DAY, 0)])
    assert_same_rows(
        feeds.validate_sales_feeds(*feed_dfs, out).select("raw_amount"),
        [("1e999999999",)] * 2,
    )


def test_location_report_rounds_numeric_amounts_after_aggregation(spark):
    detail_df = feed(spark, "sales_detail", *[{}] * 5).withColumn(
        "total_amount", lit(0.004)
    )
    report_df = net_sales.net_sales_by_location_day(
        detail_df, feed(spark, "sales_promotion")
    )
    assert_same_rows(report_df, [(*DAY, Decimal("0.02"))])


def test_missing_column_raises_schema_error(example):
    detail_df, promotion_df = example
    with pytest.raises(
        SchemaError, match="sales_promotion: discount_amount is missing"
    ):
        net_sales.net_sales_by_product(detail_df, promotion_df.drop("discount_amount"))


def test_skewed_join_key_is_aggregated_without_row_explosion(spark):
    copies = explode(sequence(lit(1), lit(100_000)))
    skewed_dfs = [
        feed(spark, name, {}).withColumn("copy", copies)
        for name in feeds.AMOUNT_COLUMNS
    ]
    assert_same_rows(
        net_sales.net_sales_by_product(*skewed_dfs),
        [(*DAY, "A", 10**11, 10**10, 9 * 10**10)],
    )


@pytest.mark.parametrize(
    "query", [queries.net_sales_by_location_day, step_queries.sort_report]
)
def test_reports_are_sorted_with_nulls_first(spark, awkward_dir, query):
    keys = [
        (row.location_id or 0, row.sales_date or dt.date.min)
        for row in query(spark, awkward_dir).collect()
    ]
    assert keys == sorted(keys)


def test_validation_accepts_or_quarantines_each_row_once(spark, out, example):
    for _ in range(2):
        quarantine_df = feeds.validate_sales_feeds(*example, out)
    expected_faults = [
        ("sales_detail", "running_no"),
        ("sales_detail", "amount"),
        ("sales_promotion", "running_no"),
    ]
    assert_same_rows(quarantine_df.select("feed", "faults"), expected_faults)
    valid_rows = [
        (*DAY, 1, "A", 100, NOON),
        (*DAY, 2, "A", 50, NOON),
        (*DAY, 4, "D", 20, NOON),
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/sales_detail/row_status=accepted").drop(
            "set_aside_for"
        ),
        valid_rows,
    )
    assert spark.read.parquet(f"{out}/sales_promotion/row_status=accepted").count() == 4


def test_upsert_applies_promotion_to_late_arriving_sale(spark, out):
    other_day = dt.date(2025, 9, 1)
    paths = (f"{out}/products", f"{out}/bad")
    table = upsert.product_sales_table(paths[0])
    sales_df = feed(
        spark, "sales_detail", {"sales_date": other_day}, {"product_code": None}
    )
    first_batch = sales_df, feed(spark, "sales_promotion", {})
    upsert.merge_sales(*first_batch, 1, *paths)
    assert_same_rows(table.read(spark), [(1, other_day, "A", 10, 0, 10, 1)])
    files_before = list_parquet_files_by_partition(table.path)[str(other_day)]
    second_batch = feed(spark, "sales_detail", {}), feed(
        spark, "sales_promotion", {"location_id": None}
    )
    assert [upsert.merge_sales(*second_batch, 2, *paths) for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(
        table.read(spark), [(1, other_day, "A", 10, 0, 10, 1), (*DAY, "A", 10, 1, 9, 2)]
    )
    assert list_parquet_files_by_partition(table.path)[str(other_day)] == files_before
    assert_same_rows(
        spark.read.parquet(paths[1]).select("feed", "delivery"),
        [("sales_detail", 1), ("sales_promotion", 2)],
    )


def test_frequent_itemsets_match_brute_force_counts(spark, data_dir):
    statement = f"""{SALES_CTES} SELECT list(DISTINCT product_code) FROM sales
        WHERE COLUMNS(* EXCLUDE gross) IS NOT NULL GROUP BY location_id, sales_date, running_no"""
    receipts = [
        sorted(products)
        for (products,) in collect_sorted_rows(run_sql(statement, data_dir))
    ]
    itemset_counts = Counter(
        s
        for products in receipts
        for size in range(2, len(products) + 1)
        for s in combinations(products, size)
    )
    expected = [
        (list(s), len(s), n, n / len(receipts))
        for s, n in itemset_counts.items()
        if n >= 5 and n * 500 >= len(receipts)
    ]
    assert expected
    assert_same_rows(queries.frequent_product_sets(spark, data_dir), expected)


def test_min_support_is_inclusive_and_counts_single_product_receipts(spark):
    detail_df = lines(
        spark,
        "sales_detail",
        *[(str(n), "A") for n in range(100)],
        *[(str(n), "B") for n in range(7)],
    )
    assert_same_rows(
        baskets.frequent_product_sets(detail_df, min_support=0.07),
        [(["A", "B"], 2, 7, 0.07)],
    )
    assert_same_rows(baskets.frequent_product_sets(detail_df, min_support=0.071), [])


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    rows = collect_sorted_rows(run_sql(NET_SALES_BY_LOCATION_DAY, medium_dir))
    actuals = {
        (location, date): float(net)
        for location, date, net in rows
        if None not in (location, date, net)
    }
    history = {
        key: net
        for key, net in actuals.items()
        if str(key[1]) <= queries.FORECAST_CUTOFF
    }
    errors = []
    for location, date, amount, _ in collect_sorted_rows(
        queries.forecast_net_sales(spark, medium_dir)
    ):
        if (location, date) in actuals:
            location_mean = mean(
                net
                for (location_id, _), net in history.items()
                if location_id == location
            )
            baseline = history.get(
                (location, date - dt.timedelta(days=7)), location_mean
            )
            errors.append(
                [
                    abs(prediction - actuals[location, date])
                    for prediction in (amount, baseline)
                ]
            )
    forecast_mae, baseline_mae = map(mean, zip(*errors))
    assert len(errors) > 40 and forecast_mae <= 0.95 * baseline_mae


def test_forecast_ignores_future_data_and_handles_outliers_and_sparse_history(spark):
    def day(offset: int) -> dt.date:
        return NOON.date() + dt.timedelta(days=offset)

    history = [(1, day(-n), 10**15 if n == 3 else 100) for n in range(56)]
    history += [(2, day(-90), 0), (3, day(0), -5), (4, day(0), None)]
    schema = "location_id bigint, sales_date date, net_sales_amount decimal(38,2)"
    history_only_df, with_future_df = (
        forecast.forecast_net_sales(
            create_literal_df(spark, rows, schema), day(0)
        ).drop("actual_amount")
        for rows in (history, [*history, (1, day(1), 9999), (5, day(1), 1)])
    )
    assert_same_rows(with_future_df, history_only_df)
    predictions = {
        (location, date): amount
        for location, date, amount in collect_sorted_rows(history_only_df)
    }
    assert set(predictions) == {
        (location, day(n)) for location in (1, 2, 3) for n in range(1, 8)
    }
    assert all(map(math.isfinite, predictions.values())) and all(
        90 < predictions[1, day(n)] < 140 for n in range(1, 8)
    )
