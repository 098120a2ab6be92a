"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from tallyband.llm import queries, subspaces
from tallyband.llm.duckdb_sql import EMBEDDING_NEAR_DEDUP
from tallyband.llm.embedding_dedup import embedding_groups
from tallyband.llm.forest import Forest
from tallyband.llm.neighbours import SearchSettings, nearest_neighbours
from tallyband.sources.tables import load_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import embeddings, expected_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    similarities = np.einsum("id,jd->ij", vectors, vectors) / np.outer(norms, norms)
    np.fill_diagonal(similarities, -2)
    return similarities


@pytest.mark.parametrize(
    ("length", "width", "tile_rows"), [(64, 8, 2048), (64, 8, 40), (10, 4, 16)]
)
def test_degrees_and_connected_components_match_brute_force(
    spark, monkeypatch, length, width, tile_rows
):
    monkeypatch.setattr(subspaces, "SWEEP_ROWS", 24)
    rng = np.random.default_rng(length)
    # A third of the rows cluster around one centroid, and the noise puts many pairs close to the threshold.
    centroids = rng.standard_normal((80, length))[
        np.maximum(rng.integers(-40, 80, 500), 0)
    ]
    vectors = (
        centroids
        + rng.uniform(0.1, 0.4, (500, 1)) * rng.standard_normal(centroids.shape)
    ) * rng.uniform(1, 9, (500, 1))
    vectors[450:] = vectors[rng.integers(5, size=50)]
    labels = rng.integers(2, size=500)
    adjacency = (compute_cosine_similarities(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    roots = expected_connected_components(range(500), np.argwhere(adjacency).tolist())
    embeddings_df = embeddings(spark, zip(range(500), vectors, labels))
    groups_df = embedding_groups(
        embeddings_df, 0.93, "label", width, tile_rows * length
    )
    assert_same_rows(
        groups_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_isolates_invalid_vectors_and_groups_duplicates(spark):
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2)
    ]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    duplicate_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (32, [1e300, 1e299], 1),
        (30, [1e-300, -0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    assert_same_rows(
        embedding_groups(
            embeddings(spark, isolated_rows + duplicate_rows), within="label"
        ),
        expected,
    )


def test_dedup_query_matches_reference_sql(spark, out):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((40, 16))[
        rng.integers(40, size=150)
    ] + 0.25 * rng.standard_normal((150, 16))
    rows = [
        (vec_id, vector, vec_id % 3 or None)
        for vec_id, vector in enumerate([*vectors, *INVALID_VECTORS])
    ]
    embeddings(spark, rows).write.parquet(f"{out}/embeddings.parquet")
    assert_matches_sql(
        queries.embedding_near_dedup(spark, out), EMBEDDING_NEAR_DEDUP, out
    )


def recall(neighbour_rows: list[tuple], vectors: np.ndarray) -> float:
    """Validate the scores and rank order, then return recall@5 against the exact nearest neighbours."""
    similarities = compute_cosine_similarities(vectors)
    hits = 0
    for query_id in range(0, len(vectors), 50):
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbour_rows if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and scores == pytest.approx(
            sorted(similarities[query_id, ids], reverse=True), abs=1e-14
        )
        hits += len(set(ids) & set(np.argsort(-similarities[query_id])[:5].tolist()))
    return hits / len(neighbour_rows)


@pytest.mark.parametrize("shard_values", [1 << 21, 4000])
def test_recall_on_random_vectors(spark, shard_values):
    vectors = np.random.default_rng(0).standard_normal((4000, 64))
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 50 = 0"),
        5,
        SearchSettings(shard_values=shard_values),
    )
    assert recall(collect_sorted_rows(neighbours_df), vectors) >= 0.9


def test_recall_on_sample_data(spark, medium_dir):
    vectors = np.array(
        [
            row.embedding
            for row in load_table(spark, medium_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert (
        recall(
            collect_sorted_rows(queries.approximate_neighbours(spark, medium_dir)),
            vectors,
        )
        >= 0.9
    )


def test_forest_returns_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((400, 32))[
        rng.integers(400, size=8000)
    ] + 0.2 * rng.standard_normal((8000, 32))
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    forest = Forest(unit_vectors, trees=32, leaf_rows=32, seed=0)
    assert len(forest.candidates(unit_vectors[0], forest.leaves_needed(5, 0.97))) < 800


def test_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    rows = [(vec_id, [3.0, 4.0], 0) for vec_id in range(300, 100, -1)] + [
        (101, [3.0, 4.0], 0),
        (None, [3.0, 4.0], 0),
    ]
    rows += [(vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_VECTORS)]
    rows += [(50, [1.0, 0.0, 0.0], None), (51, [-2.0, 0.0, 0.0], 0), (60, [1.0], 0)]
    embeddings_df = embeddings(spark, rows)
    expected = [
        (102, rank, neighbour_id, 1.0)
        for rank, neighbour_id in enumerate([101, 103, 104, 105, 106], 1)
    ] + [(50, 1, 51, -1.0)]
    assert_same_rows(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id <= 50 OR vec_id IN (60, 102)")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert (
        embedding_groups(empty_df).isEmpty()
        and nearest_neighbours(empty_df, empty_df).isEmpty()
    )
