"""Tests for generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyband.operators import (
    columns,
    filters,
    overlap,
    pagerank,
    ranking,
    sequences,
    sketches,
)
from tallyband.operators.components import connected_components
from tallyband.operators.skew import with_group_totals
from tallyband.sources.literal import create_literal_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import NOON, feed, after_noon


def test_require_columns_reports_all_schema_errors(spark):
    df = create_literal_df(spark, [], "a int, b double")
    with pytest.raises(
        columns.SchemaError, match="slips: b is double, not integer; c is missing"
    ):
        columns.require_columns(
            df, "slips", {"a": "integer", "b": "integer", "c": "text"}
        )


def test_unpivot_keeps_null_names(spark):
    levels_df = columns.unpivot_levels(
        create_literal_df(spark, [(7, "x", None)], "n int, a string, b string"),
        {"top": "a", "low": "b"},
    )
    assert levels_df.columns == ["n", "category_level", "category_name"]
    assert_same_rows(levels_df, [(7, "top", "x"), (7, "low", None)])


def test_filter_day_prefix_supports_non_consecutive_days(spark):
    start_times = [
        "20250930",
        "20250930zz",
        "20251001000000",
        "20251009235959",
        "20251010",
        "2025100",
        None,
    ]
    events_df = feed(
        spark,
        "usage_events",
        *[{"starttime": start_time} for start_time in start_times],
    )
    filtered_df = filters.filter_day_prefix(
        events_df, "starttime", "20251009", "2025-09-30"
    )
    assert_same_rows(
        filtered_df.select("starttime"),
        [("20250930",), ("20250930zz",), ("20251009235959",)],
    )


def test_split_by_arrival_assigns_boundary_rows_to_next_batch(spark):
    events_df = feed(
        spark, "usage_events", {"loaded_at": after_noon(microseconds=-1)}, {}, {}
    )
    assert [
        batch_df.count()
        for batch_df in filters.split_by_arrival(events_df, [str(NOON), "2026-01-01"])
    ] == [1, 2, 0]


def test_preview(spark):
    assert ranking.preview(spark.range(100)).count() == 5
    assert ranking.preview(spark.range(3)).count() == 3
    assert_same_rows(ranking.preview(spark.range(9, 0, -1), 2, ["id"]), [(1,), (2,)])


def test_row_numbers_are_contiguous_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    included_ids = [n for n in range(400) if n % 3 and not 90 < n < 220]
    numbered_df = ranking.number_in_order(
        spark.range(399, -1, -1), "id", col("id").isin(included_ids), "place"
    )
    assert_same_rows(
        numbered_df,
        [(n, included_ids.index(n) if n in included_ids else None) for n in range(400)],
    )


def test_group_totals_match_window_aggregation(spark):
    rows = [("hot" if n % 3 else str(n % 7), n) for n in range(3000)]
    aggregations = {"least": (F.min, col("n")), "size": (F.sum, lit(1))}
    count_by_key = Counter(key for key, _ in rows)
    min_by_key = dict(reversed(rows))
    result_df = with_group_totals(
        create_literal_df(spark, rows, "key string, n int"), "key", "n", aggregations
    )
    assert_same_rows(
        result_df, [(key, n, min_by_key[key], count_by_key[key]) for key, n in rows]
    )


def test_with_previous_lags_across_block_boundaries(spark):
    rng = random.Random(0)
    boundaries = [n * sequences.BLOCK_SECONDS for n in (-1, 0, 1, 2)]
    rows = [
        (
            rng.choice("ab"),
            rng.choice(boundaries) + 10 * rng.randint(-9, 9),
            rng.randrange(3),
        )
        for _ in range(80)
    ]
    expected = [
        (
            *row,
            (
                prev_row[2]
                if prev_row[0] == row[0] and row[1] - prev_row[1] <= 30
                else None
            ),
        )
        for prev_row, row in pairwise([("", 0, 0), *sorted(set(rows))])
    ]
    df = create_literal_df(spark, rows, "key string, second bigint, app int")
    assert_same_rows(
        sequences.with_previous(df, ["key"], "second", "app", 30), expected
    )


def test_find_missing_ranges_reports_gaps_of_any_size_once(spark):
    rng = random.Random(0)
    boundaries = [
        block << shift
        for shift in sequences.GAP_SEARCH_SHIFTS[:-1]
        for block in (1, 2, 5)
    ]
    base_values = [5, *boundaries, 2**63 - 4]
    rows = [
        (rng.randrange(12), rng.choice(base_values) + rng.randint(-3, 3))
        for _ in range(300)
    ]
    expected = [
        (a[0], a[1] + 1, b[1] - 1)
        for a, b in pairwise(sorted(set(rows)))
        if a[0] == b[0] and b[1] - a[1] > 1
    ]
    assert_same_rows(
        sequences.find_missing_ranges(
            create_literal_df(spark, rows, "key int, n bigint"), ["key"], "n"
        ),
        expected,
    )


def test_threshold_crossing_times_match_running_totals(spark):
    rng = random.Random(0)
    thresholds = [10, 12, 50, 10_000]
    initial_totals = {"a": 0, "b": 10, "c": 49}
    events = [
        (key, after_noon(seconds=s), rng.randint(1, 6))
        for key in initial_totals
        for s in range(0, 400, 13)
    ]
    expected = []
    for key, initial_total in initial_totals.items():
        times, amounts = zip(*[row[1:] for row in events if row[0] == key])
        for time, (prev_total, total) in zip(
            times, pairwise(accumulate(amounts, initial=initial_total))
        ):
            expected += [
                (key, threshold, time)
                for threshold in thresholds
                if prev_total < threshold <= total
            ]
    current_df = create_literal_df(
        spark, events, "key string, time timestamp_ntz, amount bigint"
    )
    history_df = create_literal_df(
        spark, [("b", 4), ("b", 6), ("c", 49), ("d", 99)], "key string, amount bigint"
    )
    assert_same_rows(
        sequences.find_threshold_crossings(
            current_df, history_df, ["key"], "time", "amount", thresholds
        ),
        expected,
    )


@pytest.mark.parametrize("block_items", [4, 1024])
def test_co_occurrence_matches_brute_force_pair_counts(spark, monkeypatch, block_items):
    monkeypatch.setattr(overlap, "BLOCK_ITEMS", block_items)
    rng = random.Random(0)
    rows = [
        (min(rng.randrange(60), 40), rng.choice([*"abcdefgABé", ""]))
        for _ in range(200)
    ]
    item_sets = defaultdict(set)
    for owner, item in rows:
        item_sets[owner].add(item)
    pair_counts = Counter(
        pair
        for items in item_sets.values()
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    result_df = overlap.co_occurrence(
        overlap.item_sets(
            create_literal_df(spark, rows, "owner int, item string"), "owner", "item"
        )
    )
    assert_same_rows(
        result_df,
        [
            (None, None, len(item_sets)),
            *[(*pair, count) for pair, count in pair_counts.items()],
        ],
    )


@pytest.mark.parametrize("block_edges", [1, 40, 100_000])
def test_connected_components_on_chain_star_and_cycle(spark, block_edges):
    nodes = [f"n{n:03d}" for n in range(260)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:130]
    star = nodes[130:250]
    cycle = nodes[250:259]
    isolated = nodes[259]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise(cycle * 2),
        (isolated, isolated),
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "a string, b string"), "a", "b", block_edges
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_pagerank_matches_exact_stationary_distribution(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_NODES", broadcast_limit)
    weights = np.random.default_rng(0).integers(0, 5, (12, 12))
    weights[:2], weights[:, 1:3] = 0, 0
    edges = [(*map(int, pair), int(weights[pair])) for pair in zip(*weights.nonzero())]
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * (transitions / transitions.sum(axis=1, keepdims=True)).T,
        np.full(12, 0.15 / 12),
    )
    edges_df = create_literal_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    assert_same_rows(
        pagerank.pagerank(spark.range(12).toDF("node"), edges_df),
        enumerate(expected.tolist()),
    )


def test_pagerank_without_edges_or_nodes(spark):
    empty_edges_df = create_literal_df(
        spark, [], "source bigint, target bigint, weight bigint"
    )
    assert_same_rows(
        pagerank.pagerank(spark.range(2).toDF("node"), empty_edges_df),
        [(0, 0.5), (1, 0.5)],
    )
    assert_same_rows(pagerank.pagerank(spark.range(0).toDF("node"), empty_edges_df), [])


def test_heavy_hitters_error_bounds_hold_when_sketch_overflows(spark):
    counts = Counter(
        {f"often {count}": count for count in range(150, 900, 50)} | {"": 9000}
    )
    counts.update(f"rare {n}" for n in range(30_000))
    values = [*counts.elements(), *[None] * 20_000]
    random.Random(0).shuffle(values)
    result_df = sketches.heavy_hitters(
        create_literal_df(spark, zip(values), "v string"), ["v"], one_in=100
    )
    estimates = {value: count for _, value, count in collect_sorted_rows(result_df)}
    threshold = counts.total() / 100
    assert {value for value, count in counts.items() if count >= threshold} <= set(
        estimates
    )
    assert all(
        counts[value] >= threshold / 2
        and abs(estimate - counts[value]) <= threshold / 2
        for value, estimate in estimates.items()
    )


def test_profile_columns_uses_numeric_ordering_and_counts_empty_strings(spark):
    df = create_literal_df(
        spark,
        [(9, "", None), (10, "b", None), (10, None, None)],
        "n int, `a.b` string, nothing string",
    )
    expected = [
        ("n", 3, 0, "9", "10", 2),
        ("a.b", 3, 1, "", "b", 2),
        ("nothing", 3, 3, None, None, 0),
    ]
    assert_same_rows(sketches.profile_columns(df), expected)
    assert_same_rows(
        sketches.profile_columns(df.select("n").limit(0)), [("n", 0, 0, None, None, 0)]
    )
