"""Test report queries on small datasets against manually calculated results."""

import datetime as dt

import pytest
from tallyband.plans.catalog import QUERIES
from tallyband.sources.literal import create_literal_df
from tests.comparing import assert_same_rows
from tests.rows import NOON, feed, after_noon, save

TODAY = NOON.date()
PEOPLE_SCHEMA = (
    "person_id long, mobile_no string, sex string, age long, height long, weight long"
)


def day(offset: int) -> dt.date:
    return TODAY + dt.timedelta(days=offset)


@pytest.fixture
def given(spark, out):
    """Return a helper that writes an input table. Unspecified feed columns use their default values."""

    def write_table(table: str, columns: str, *rows: tuple) -> None:
        if "," in columns:
            save(create_literal_df(spark, rows, columns), f"{out}/{table}.parquet")
        else:
            overrides = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            save(feed(spark, table, *overrides), f"{out}/{table}.parquet")

    return write_table


@pytest.fixture
def expect(spark, out):
    return lambda query, *rows: assert_same_rows(QUERIES[query](spark, out), rows)


def test_timeband_share_of_day(given, expect):
    given(
        "usage_events", "ld_hour time_cnt dw_byte", (11, 1, 6), (12, 3, 1), (12, 0, 9)
    )
    given("app_categories", "level_2 level_3", ("Social", None))
    given("app_usage_daily", "count_trans duration download_byte", (3, 1, 2), (1, 1, 2))
    key = (TODAY, "m1", "s1", "level_1", "Social")
    expect(
        "timeband_share_of_day",
        (*key, "Morning", 0.25, 0.5, 1.5),
        (*key, "Afternoon", 0.75, 0.5, 0.25),
    )


def test_unknown_applications(given, expect):
    events = [
        (1, "a", 1, NOON),
        (7, "a", 5, after_noon(days=1)),
        (7, "a", 1, NOON),
        (7, None, 1, NOON),
        (None, "b", 1, NOON),
    ]
    given(
        "usage_events",
        "application msisdn dw_byte loaded_at",
        *events,
        (8, "a", 0, NOON),
    )
    given("app_categories", "application_id", (1,), (None,))
    expect("unknown_applications", (7, 3, 1, 10, NOON), (None, 1, 1, 2, NOON))


def test_ambiguous_category_names(given, expect):
    rows = [
        ("A", "A", "x", 10),
        (None, "B", "x", 3),
        (None, "B", "y", 5),
        ("C", "b", "z", 7),
    ]
    given(
        "app_usage_daily",
        "category_level_1 category_level_2 category_level_3 total_byte",
        *rows,
    )
    expect("ambiguous_category_names", ("A", 2, 2, 1, 10), ("x", 2, 1, 2, 13))


def test_timeband_daily_reconciliation(given, expect):
    given(
        "usage_events",
        "msisdn ul_kbyte",
        ("same", 99),
        ("other", 1),
        ("other", 1),
        ("events", 1),
        (None, 1),
    )
    given("app_usage_daily", "mobile_no", ("same",), ("other",), ("daily",))
    expect(
        "timeband_daily_reconciliation",
        ("same", TODAY, 1, 1, 1, 1, 1, 1, "equal"),
        ("other", TODAY, 2, 2, 2, 1, 1, 1, "different"),
        ("events", TODAY, 1, 1, 1, None, None, None, "events_only"),
        ("daily", TODAY, None, None, None, 1, 1, 1, "daily_only"),
    )


def test_filter_segment_excludes_height_bounds_and_includes_weight_bounds(
    given, expect
):
    included = [(24, None, None), (25, 151, 40), (None, 169, 50)]
    excluded = [
        (25, 150, 45),
        (25, 170, 45),
        (25, 160, 39),
        (25, 160, 51),
        (None, 160, None),
    ]
    people = [
        (person_id, "m", "female", *attributes)
        for person_id, attributes in enumerate(included + excluded)
    ]
    given(
        "people",
        PEOPLE_SCHEMA,
        *people,
        (20, "m", "Female", 20, 160, 45),
        (21, "m", "male", 20, 160, 45),
    )
    expect("filter_segment", *people[: len(included)])


def test_segment_category_usage(given, expect):
    people = [
        (1, "a", "female", 20, 0, 0),
        (2, "a", "female", 21, 0, 0),
        (3, "a", "male", 20, 0, 0),
    ]
    given("people", PEOPLE_SCHEMA, *people, (4, None, "female", 20, 0, 0))
    usage_rows = [("a", "X", 3), ("a", None, 1), ("b", "X", 2), (None, "X", 2)]
    given("app_usage_daily", "mobile_no category_level_1 duration", *usage_rows)
    expect(
        "segment_category_usage",
        (True, "X", 1, 3, 1, 0.75),
        (True, None, 1, 1, 1, 0.25),
        (False, "X", 1, 4, 2, 1.0),
    )


def test_subscriber_timeband_profile(given, expect):
    events = [
        ("a", 18, 4),
        ("a", 17, 4),
        ("a", 5, 1),
        ("a", None, 1),
        ("b", 24, 3),
        ("b", 6, 1),
    ]
    given("usage_events", "msisdn ld_hour duration_sec", *events)
    expect(
        "subscriber_timeband_profile",
        ("a", 0, 4, 4, 2, "Afternoon", 0.4),
        ("b", 1, 0, 0, 3, "Night", 0.75),
    )


def test_subscriber_top_categories(given, expect):
    usage_rows = [
        (name, None, None, seconds)
        for name, seconds in [("a", 2), ("Z", 2), ("b", 2), ("c", 4), (None, 90)]
    ]
    given(
        "app_usage_daily",
        "category_level_1 category_level_2 category_level_3 duration",
        *usage_rows,
    )
    top_categories = [(1, "c", 4, 0.4), (2, "Z", 2, 0.2), (3, "a", 2, 0.2)]
    expect(
        "subscriber_top_categories",
        *[("s1", "level_1", *row) for row in top_categories],
    )


def test_rolling_usage_features(given, expect):
    volumes = {0: 1, 6: 10, 7: 100, 14: 1000, 40: 5}
    given(
        "app_usage_daily",
        "partition_date total_byte",
        *[(str(day(n)), volume) for n, volume in volumes.items()],
    )
    features = [
        (0, 1, 1, 0, 1, None),
        (6, 10, 11, 0, 2, 6),
        (7, 100, 110, 1, 2, 1),
        (14, 1000, 1000, 110, 1, 7),
    ]
    features.append((40, 5, 5, 0, 1, 26))
    expect(
        "rolling_usage_features",
        *[("s1", "Social", day(n), *values) for n, *values in features],
    )


def test_usage_spikes_require_five_days_of_history_and_volume_above_10x_median(
    given, expect
):
    history = [(0, 1), (1, 2), (2, 3), (3, 4), (4, 90), (5, 30)]
    rows = [(msisdn, n, volume) for msisdn in "abc" for n, volume in history] + [
        ("a", 14, 36),
        ("b", 14, 35),
        ("c", 15, 41),
    ]
    given(
        "app_usage_daily",
        "mobile_no partition_date total_byte",
        *[(m, str(day(n)), volume) for m, n, volume in rows],
    )
    expect("usage_spikes", ("a", day(14), 36, 6, 3.5), ("c", day(15), 41, 5, 4.0))


def test_usage_sessions_split_only_when_gap_exceeds_1800_seconds(given, expect):
    events = [(0, 100, 1), (10, 5, 2), (1900, 10, None), (3711, 7, 1), (3711, 1, 1)]
    rows = [
        (f"{after_noon(seconds=start):%Y%m%d%H%M%S}", seconds, app)
        for start, seconds, app in events
    ]
    given("usage_events", "starttime duration_sec application", *rows)
    expect(
        "usage_sessions",
        ("m1", NOON, 1910, 3, 2, 6),
        ("m1", after_noon(seconds=3711), 7, 2, 1, 4),
    )


def test_category_hierarchy_rollup(given, expect):
    given(
        "app_usage_daily",
        "mobile_no category_level_2",
        ("a", "Chat"),
        ("a", None),
        ("b", None),
    )
    nodes = [(0, None, None, None, 3, 2), (1, "Social", None, None, 3, 2)]
    nodes += [(2, "Social", "Chat", None, 1, 1), (2, "Social", None, None, 2, 2)]
    nodes += [
        (depth, "Social", name, "Chat", n, n)
        for depth in (3, 4)
        for name, n in (("Chat", 1), (None, 2))
    ]
    expect(
        "category_hierarchy_rollup",
        *[
            (TODAY, *node, None, *[n_rows] * 5, n_msisdns)
            for *node, n_rows, n_msisdns in nodes
        ],
    )


def test_retention_weeks_start_on_monday(given, expect):
    usage_rows = [
        ("a", "2025-10-05"),
        ("a", "2025-10-06"),
        ("b", "2025-09-29"),
        ("b", "2025-10-13"),
        ("c", "2025-10-12"),
    ]
    given("app_usage_daily", "subscription_identifier partition_date", *usage_rows)
    cohorts = [
        (day(-2), 0, 2, 2, 1.0),
        (day(-2), 1, 1, 2, 0.5),
        (day(-2), 2, 1, 2, 0.5),
        (day(5), 0, 1, 1, 1.0),
    ]
    expect("category_weekly_retention", *[("Social", *row) for row in cohorts])


def test_subscription_history(given, expect):
    usage_rows = [
        (0, "a", 1),
        (3, "a", 2),
        (3, "b", 2),
        (4, "a", 3),
        (4, "b", 2),
        (4, "b", 2),
        (5, "", 9),
        (9, "a", 1),
    ]
    rows = [
        (str(day(n)), subscription_id, volume)
        for n, subscription_id, volume in usage_rows
    ]
    given("app_usage_daily", "partition_date subscription_identifier total_byte", *rows)
    periods = [
        ("a", day(0), day(4), 2),
        ("b", day(4), day(9), 1),
        ("a", day(9), None, 1),
    ]
    expect("subscription_history", *[("m1", *period) for period in periods])


def test_volume_quantiles_return_observed_values_beyond_double_precision(given, expect):
    given("usage_events", "dw_byte", (1,), (2**53,), (2**60,))
    expect(
        "approx_volume_quantiles", (1, "Afternoon", 3, 2**53 + 1, 2**60 + 1, 2**60 + 1)
    )


def test_net_sales_reconciliation(given, expect):
    given(
        "sales_detail", "running_no total_amount", ("01", "10"), ("1", "20"), ("x", "5")
    )
    promotions = [
        ("1", "A", "1"),
        ("1", "A", "2"),
        ("1", "A", "bad"),
        ("2", "A", "4"),
        ("1", "B", "8"),
    ]
    given("sales_promotion", "running_no product_code discount_amount", *promotions)
    expect("net_sales_reconciliation", (1, TODAY, 28, 60, 3, 4, 89))


def test_unmatched_promotions(given, expect):
    given("sales_detail", "running_no total_amount", ("001", "bad"))
    promotions = [
        (1, "1", "A", "1"),
        (1, "1.0", "A", "2"),
        (2, "1", "A", "bad"),
        (1, "2", "A", "4"),
        *[(1, "1", "a", "8")] * 2,
    ]
    given(
        "sales_promotion",
        "location_id running_no product_code discount_amount",
        *promotions,
    )
    expect(
        "unmatched_promotions",
        (1, TODAY, "bad_key", 1, 2),
        (2, TODAY, "no_sales_that_day", 1, 0),
        (1, TODAY, "no_receipt", 1, 4),
        (1, TODAY, "product_not_on_receipt", 2, 16),
    )


def test_net_sales_rollup_and_trend(given, expect):
    sales = [
        (1, day(-1), "100"),
        (1, day(0), "11"),
        (1, day(6), "5"),
        (2, day(0), "bad"),
        (None, day(0), "7"),
    ]
    given("sales_detail", "location_id sales_date total_amount", *sales)
    given("sales_promotion", "product_code", ("A",), ("B",))
    expect(
        "net_sales_rollup",
        *[
            ("location_month", *row)
            for row in [
                (1, "2025-09", 1, 100),
                (1, "2025-10", 2, 15),
                (2, "2025-10", 1, None),
            ]
        ],
        *[("location", 1, None, 3, 115), ("location", 2, None, 1, None)],
        *[
            ("month", None, "2025-09", 1, 100),
            ("month", None, "2025-10", 3, 15),
            ("total", None, None, 4, 115),
        ],
    )
    expect(
        "net_sales_trend",
        (1, day(-1), 100, 100, 100, None),
        (1, day(0), 10, 10, 110, None),
        (1, day(6), 5, 15, 15, -95),
        (2, day(0), None, None, None, None),
    )


def test_top_products_by_location(given, expect):
    given(
        "sales_detail",
        "product_code total_amount",
        *[(code, "10") for code in "ABCDEFGHIJ"],
        ("a", "11"),
        ("b", "bad"),
    )
    given("sales_promotion", "product_code sales_date", ("A", TODAY), ("B", day(1)))
    ranked = [("a", 11), *[(code, 10) for code in "BCDEFGHIJ"]]
    expect(
        "top_products_by_location",
        *[(1, "2025-10", rank, *row) for rank, row in enumerate(ranked, start=1)],
    )


def test_promotion_effect(given, expect):
    sales = [
        ("A", 1, "32"),
        ("A", 2, "8"),
        ("A", 3, "12"),
        ("A", 4, "bad"),
        ("B", 1, "5"),
    ]
    given("sales_detail", "product_code location_id total_amount", *sales)
    given(
        "sales_promotion",
        "location_id discount_amount",
        (1, "2"),
        (2, "3"),
        (2, "-3"),
        (4, "9"),
    )
    expect("promotion_effect", ("A", 1, 2, 32, 20, 2, 3.0), ("B", 0, 1, 0, 5, 0, None))


def test_best_epoch_picks_earliest_on_tie_and_ignores_nan_and_null(given, expect):
    nan = float("nan")
    epochs = [
        (1, 3, 0.8),
        (1, 2, 0.8),
        (1, 1, nan),
        (1, 2, 0.1),
        (2, 1, 0.0),
        (2, 2, nan),
        (2, 3, None),
    ]
    given("training_history", "run_id long, epoch int, val_acc double", *epochs)
    expect("best_epoch", (1, 2, 0.8))
