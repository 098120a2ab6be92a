"""Test ranking, clustering, prediction and recommendation models against brute force and held-out data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from tallyband.plans.audience import clusters, inactivity, queries, recommendations
from tallyband.plans.usage.duckdb_sql import USAGE_CTES
from tallyband.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import feed

CUTOFF = queries.PREDICTION_CUTOFF


def test_transition_rank_matches_exact_pagerank(spark, data_dir):
    transitions_sql = f"""{USAGE_CTES}
        SELECT if(epoch(started - lag(started) OVER own) <= 1800, lag(application) OVER own, NULL), application
        FROM counted_events WHERE msisdn IS NOT NULL AND started IS NOT NULL AND application IS NOT NULL
        WINDOW own AS (PARTITION BY msisdn ORDER BY started, application)"""
    transitions = collect_sorted_rows(run_sql(transitions_sql, data_dir))
    app_index = {app: n for n, app in enumerate({app for _, app in transitions})}
    counts = np.zeros((len(app_index), len(app_index)), int)
    for previous_app, app in transitions:
        if previous_app not in (None, app):
            counts[app_index[previous_app], app_index[app]] += 1
    weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    scores = np.linalg.solve(
        np.eye(len(app_index)) - 0.85 * weights.T / weights.sum(axis=1),
        np.full(len(app_index), 0.15 / len(app_index)),
    )
    expected = zip(
        app_index,
        counts.sum(axis=0).tolist(),
        counts.sum(axis=1).tolist(),
        scores.tolist(),
    )
    assert_same_rows(queries.app_transition_rank(spark, data_dir), expected)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 6, replace=False
    )
    for _ in range(50):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, medium_dir, out):
    usage_sql = (
        f"{USAGE_CTES} SELECT mobile_no, category_level_1, duration FROM counted_usage"
    )
    durations = (
        run_sql(usage_sql, medium_dir)
        .to_pandas()
        .pivot_table("duration", "mobile_no", "category_level_1", "sum", 0)
    )
    clusters_df = clusters.subscriber_usage_clusters(
        load_table(spark, medium_dir, "app_usage_daily"), f"{out}/centres"
    )
    mobile_numbers, assignments, distances = map(
        np.array, zip(*sorted(collect_sorted_rows(clusters_df)))
    )
    assert list(mobile_numbers) == list(durations.index) and set(assignments) == set(
        range(6)
    )
    points = durations.div(durations.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert distances == pytest.approx(
        ((points - centroids[assignments]) ** 2).sum(axis=1)
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == assignments
    ).mean() >= 0.95
    assert distances.sum() <= 1.25 * min(
        kmeans_cost(points, seed) for seed in range(10)
    )
    for row in spark.read.parquet(f"{out}/centres").collect():
        assert row.category_names == list(
            durations.columns
        ) and row.centre == pytest.approx(centroids[row.cluster_id])


@pytest.mark.parametrize("names", ["", "aaa", "abab", "a" * 300 + "bcdef"], ids=len)
def test_one_cluster_per_profile_when_at_most_k_profiles(spark, out, names):
    usage_df = feed(
        spark,
        "app_usage_daily",
        *[
            {"mobile_no": str(n), "category_level_1": name}
            for n, name in enumerate(names)
        ],
    )
    actual = collect_sorted_rows(
        clusters.subscriber_usage_clusters(usage_df, f"{out}/centres")
    )
    assert len(actual) == len(names) and len(
        {cluster for _, cluster, _ in actual}
    ) == len(set(names))
    assert all(distance < 1e-12 for *_, distance in actual)


def test_clustering_handles_high_cardinality_categories(spark, out):
    rows = [{"mobile_no": str(n % 2), "category_level_1": str(n)} for n in range(5000)]
    actual = collect_sorted_rows(
        clusters.subscriber_usage_clusters(
            feed(spark, "app_usage_daily", *rows), f"{out}/centres"
        )
    )
    assert len({cluster for _, cluster, _ in actual}) == 2


def test_predicts_inactivity_without_data_leakage(spark, medium_dir, out):
    usage_df = load_table(spark, medium_dir, "app_usage_daily")
    predictions_df = queries.predict_subscriber_inactivity(spark, medium_dir)
    labels_sql = f"""{USAGE_CTES} SELECT subscription_identifier, max(usage_date) <= '{CUTOFF}' FROM dated_usage
        WHERE subscription_identifier IS NOT NULL AND usage_date - DATE '{CUTOFF}' BETWEEN -6 AND 7
        GROUP BY subscription_identifier HAVING min(usage_date) <= '{CUTOFF}'"""
    assert_same_rows(predictions_df.drop("risk"), run_sql(labels_sql, medium_dir))

    _, risk, is_inactive = map(np.array, zip(*collect_sorted_rows(predictions_df)))
    auc = (np.sign(risk[is_inactive][:, None] - risk[~is_inactive]).mean() + 1) / 2
    assert 0 <= risk.min() and risk.max() <= 1
    assert auc >= 0.65 and inactivity.area_under_roc(predictions_df) == pytest.approx(
        auc
    )

    history_df = usage_df.where(col("partition_date") <= CUTOFF)
    inactivity.train_inactivity_model(history_df, "2025-09-28", f"{out}/model")
    history_predictions_df = inactivity.predict_inactivity(
        history_df, CUTOFF, LogisticRegressionModel.load(f"{out}/model")
    )
    assert_same_rows(
        history_predictions_df.drop("went_silent"), predictions_df.drop("went_silent")
    )


def test_inactivity_risk_is_zero_without_positive_training_labels(spark, out):
    usage_df = feed(
        spark,
        "app_usage_daily",
        {"partition_date": "2025-09-28"},
        {"partition_date": CUTOFF},
    )
    model = inactivity.train_inactivity_model(usage_df, "2025-09-28", f"{out}/model")
    assert_same_rows(
        inactivity.predict_inactivity(usage_df, CUTOFF, model), [("s1", 0.0, True)]
    )


def used_categories(data_dir: str, date_condition: str) -> dict[str, set[str]]:
    categories_sql = f"""{USAGE_CTES} SELECT mobile_no, list(DISTINCT category_level_2) FROM dated_usage
        WHERE mobile_no IS NOT NULL AND category_level_2 IS NOT NULL AND usage_date {date_condition} GROUP BY ALL"""
    return {
        mobile_no: set(categories)
        for mobile_no, categories in collect_sorted_rows(
            run_sql(categories_sql, data_dir)
        )
    }


def test_recommendations_match_brute_force_scoring(spark, small_dir):
    history = used_categories(small_dir, f"<= '{CUTOFF}'")
    audiences = defaultdict(set)
    for mobile_no, categories in history.items():
        for category in categories:
            audiences[category].add(mobile_no)

    def cosine(a: str, b: str) -> float:
        return (
            len(audiences[a] & audiences[b])
            / (len(audiences[a]) * len(audiences[b])) ** 0.5
        )

    expected = []
    for mobile_no, categories in history.items():
        scores = {
            candidate: sum(cosine(candidate, category) for category in categories)
            / len(categories)
            for candidate in audiences.keys() - categories
        }
        top_categories = sorted(
            scores, key=lambda category: (-round(scores[category], 12), category)
        )[:5]
        expected += [
            (mobile_no, rank, category, scores[category])
            for rank, category in enumerate(top_categories, start=1)
        ]
    usage_df = load_table(spark, small_dir, "app_usage_daily")
    assert_same_rows(recommendations.recommend_categories(usage_df, CUTOFF), expected)


def test_similarities_are_not_truncated_for_large_catalogue(spark):
    categories = [f"c{i:02}" for i in range(60)]
    rows = [("all", category) for category in categories] + [
        ("most", category) for category in categories[:55]
    ]
    usage_df = feed(
        spark,
        "app_usage_daily",
        *[
            {"mobile_no": mobile_no, "category_level_2": category}
            for mobile_no, category in rows
        ],
    )
    expected = [
        ("most", rank, category, 0.5**0.5)
        for rank, category in enumerate(categories[55:], start=1)
    ]
    assert_same_rows(recommendations.recommend_categories(usage_df, CUTOFF), expected)


def test_recommendations_with_few_candidates(spark):
    rows = [
        ("all", "a"),
        ("all", "B"),
        ("all", ""),
        ("one", "a"),
        (None, "c"),
        ("one", None),
    ]
    usage_df = feed(
        spark,
        "app_usage_daily",
        *[
            {"mobile_no": mobile_no, "category_level_2": category}
            for mobile_no, category in rows
        ],
    )
    assert_same_rows(
        recommendations.recommend_categories(usage_df, CUTOFF).drop("score"),
        [("one", 1, ""), ("one", 2, "B")],
    )
    assert_same_rows(recommendations.recommend_categories(usage_df, "2020-01-01"), [])


def test_recommendations_outperform_random_baseline_on_holdout(spark, medium_dir):
    history = used_categories(medium_dir, f"<= '{CUTOFF}'")
    holdout = defaultdict(set, used_categories(medium_dir, f"> '{CUTOFF}'"))
    candidates = {
        mobile_no: set().union(*history.values()) - categories
        for mobile_no, categories in history.items()
    }
    baseline_hits = sum(
        len(categories & holdout[mobile_no]) * min(5 / len(categories), 1)
        for mobile_no, categories in candidates.items()
        if categories
    )
    hits = sum(
        category in holdout[mobile_no]
        for mobile_no, _, category, _ in collect_sorted_rows(
            queries.recommend_categories(spark, medium_dir)
        )
    )
    assert hits >= 1.5 * baseline_hits
