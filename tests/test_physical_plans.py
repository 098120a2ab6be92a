"""Physical plan tests for predicate pushdown, pruning, shuffles, join strategies and Python UDF usage."""

import re

import pytest
from pyspark.sql import DataFrame

from tallyband.operators import joins
from tallyband.plans.catalog import QUERIES
from tallyband.plans.usage.daily import app_category_daily
from tallyband.sources.parquet import scan_day_partition
from tallyband.sources.tables import load_table

# (maximum shuffles, expected table scans) for each of the main relational queries.
PLAN_BUDGETS = {
    "sum_daily_usage": (1, 1),
    "sum_timeband_usage": (2, 2),
    "join_daily_totals": (5, 3),
    "usage_drop_audit": (5, 3),
    "timeband_daily_reconciliation": (1, 2),
    "usage_sessions": (2, 1),
    "subscriber_timeband_profile": (1, 1),
    "subscriber_top_categories": (2, 1),
    "rolling_usage_features": (2, 1),
    "usage_spikes": (2, 1),
    "category_hierarchy_rollup": (2, 1),
    "net_sales_by_product": (2, 2),
    "net_sales_by_location_day": (4, 2),
    "net_sales_reconciliation": (3, 2),
    "net_sales_trend": (4, 2),
    "unmatched_promotions": (3, 2),
    "filter_segment": (0, 1),
}


@pytest.fixture
def explain(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, medium_dir, explain):
    return lambda name: explain(QUERIES[name](spark, medium_dir))


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_relational_queries_stay_distributed_and_in_the_jvm(plan_of, name):
    plan, (max_shuffles, expected_scans) = plan_of(name), PLAN_BUDGETS[name]
    assert (
        len(re.findall(r"- Exchange ", plan)) <= max_shuffles
        and plan.count("FileScan") == expected_scans
    )
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["join_daily_totals", "unknown_applications", "usage_drop_audit"]
)
def test_master_table_is_broadcast_only_within_size_limit(
    plan_of, set_conf, monkeypatch, name
):
    assert plan_of(name).count("BroadcastHashJoin") == 1
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert plan_of(name).count("BroadcastHashJoin") == 1
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "StringStartsWith(starttime,20251001)" in plan_of("filter_day_prefix")
    assert "GreaterThan(ul_kbyte,0)" in plan_of("sum_timeband_usage")
    assert not re.search("running_no|loaded_at", plan_of("net_sales_by_location_day"))


def test_run_date_filters_prune_partitions(spark, small_dir, out, explain):
    usage_df = load_table(spark, small_dir, "app_usage_daily").filter(
        "partition_date LIKE '2025-10-0_'"
    )
    usage_df.write.partitionBy("partition_date").parquet(f"{out}/usage")
    one_day_df = scan_day_partition(spark, f"{out}/usage", "20251001", "partition_date")
    two_days_df = app_category_daily(
        spark.read.parquet(f"{out}/usage"), ["20251001", "20251002"]
    )
    assert all("2025-10-01" in path for path in one_day_df.inputFiles())
    for df in (one_day_df, two_days_df):
        assert re.search(r"PartitionFilters: \[[^\]]*2025-10-01", explain(df))


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("top_products_by_location")
    )
