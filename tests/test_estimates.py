"""Test that approximate queries match exact results within their stated error bounds."""

import math

from tallyband.plans.audience import queries as audience
from tallyband.plans.usage import queries as usage
from tallyband.plans.usage.duckdb_sql import USAGE_CTES
from tests.comparing import collect_sorted_rows, run_sql


def assert_last_column_is_close(estimated, exact) -> None:
    actual, expected = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(result)}
        for result in (estimated, exact)
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(0.05 * count, 2)
        for key, count in expected.items()
    )


def test_category_reach(spark, data_dir):
    exact_sql = f"""{USAGE_CTES} SELECT usage_date, category_level, category_name, count(*), count(DISTINCT mobile_no)
        FROM usage_levels WHERE usage_date IS NOT NULL GROUP BY ALL"""
    assert_last_column_is_close(
        audience.approx_category_reach(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_rolling_reach(spark, data_dir):
    exact_sql = f"""{USAGE_CTES}, uses AS (
            SELECT category_level_2 AS category, usage_date, mobile_no FROM dated_usage WHERE mobile_no IS NOT NULL)
        SELECT today.category, today.usage_date, count(DISTINCT uses.usage_date), count(DISTINCT mobile_no)
        FROM (SELECT DISTINCT category, usage_date FROM uses) today JOIN uses
            ON today.category IS NOT DISTINCT FROM uses.category AND today.usage_date - uses.usage_date BETWEEN 0 AND 6
        GROUP BY ALL"""
    assert_last_column_is_close(
        audience.approx_rolling_reach(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_column_profile(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{column}', count(*), count(*) - count({column}), min({column})::TEXT, max({column})::TEXT,
            count(DISTINCT {column}) FROM usage_events"""
        for column in "msisdn starttime ld_hour application time_cnt duration_sec dw_byte ul_kbyte".split()
    )
    assert_last_column_is_close(
        usage.profile_usage_columns(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_heavy_hitters(spark, data_dir):
    actual = collect_sorted_rows(usage.approx_heavy_hitters(spark, data_dir))
    for column in ("msisdn", "application"):
        counts_sql = f"SELECT {column}::TEXT, count(*) FROM usage_events WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(collect_sorted_rows(run_sql(counts_sql, data_dir)))
        tolerance, estimates = sum(exact_counts.values()) / 2000, {
            value: count for name, value, count in actual if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 2 * tolerance
        } <= estimates.keys()
        assert all(
            exact_counts[value] >= tolerance
            and abs(count - exact_counts[value]) <= tolerance
            for value, count in estimates.items()
        )


def test_volume_quantiles(spark, data_dir):
    volumes_sql = f"""{USAGE_CTES} SELECT application, timeband, list(volume ORDER BY volume)
        FROM counted_events GROUP BY ALL"""
    volumes = {
        (app, band): values
        for app, band, values in collect_sorted_rows(run_sql(volumes_sql, data_dir))
    }
    actual = collect_sorted_rows(usage.approx_volume_quantiles(spark, data_dir))
    counts = {(app, band): count for app, band, count, *_ in actual}
    assert counts == {group: len(values) for group, values in volumes.items()}
    for app, band, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in volumes[app, band][min_rank - 1 : max_rank]


def test_preview_returns_subset_of_source_rows(spark, awkward_dir):
    preview = collect_sorted_rows(usage.preview_rows(spark, awkward_dir))
    assert len(preview) == 5 and set(preview) <= set(
        collect_sorted_rows(run_sql("FROM usage_events", awkward_dir))
    )
