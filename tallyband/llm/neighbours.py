"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Rows are hash-partitioned by id into shards of bounded size, so frequently repeated vectors do not cause skew. Each task
builds one shard's forest, searches it for one block of queries and reranks the candidates by exact score. Spark then
merges the top results from all shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tallyband.llm.batches import to_scaled_matrix
from tallyband.llm.columns import is_valid_vector
from tallyband.llm.forest import Forest

# Maximum number of vector components per shard or query block: 32,768 vectors of 64 dimensions.
SHARD_VALUES = 1 << 21

SEARCH_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each forest calibrates how many leaves to probe per query to reach the target ``recall``."""

    recall: float = 0.97
    trees: int = 32
    leaf_rows: int = 32
    shard_values: int = SHARD_VALUES
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id or a
    vector of a different dimension. Ties go to the smaller id. Rows with a null id are skipped, as are vectors that are
    null, empty, zero or contain a null or non-finite value. A duplicate id appears once, with its highest score.
    """
    index_df, n_shards = _partition_vectors(vectors, "shard", settings.shard_values)
    query_df, n_blocks = _partition_vectors(queries, "block", settings.shard_values)
    index_df = index_df.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    query_df = query_df.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    group_keys = ["length", "shard", "block"]
    cogrouped = index_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    shard_results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, settings),
        "query_id long, vec_id long, score double",
    )
    best_scores = shard_results.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with their ``length`` and partition id, along with the partition count."""
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    rows = rows.filter(
        col("id").isNotNull() & is_valid_vector(col("vector"))
    ).withColumn("length", size("vector"))
    n_partitions = math.ceil(
        (rows.agg(F.sum("length")).first()[0] or 1) / values_per_partition
    )
    return (
        rows.distinct().withColumn(
            partition_col, pmod(F.hash("id"), lit(n_partitions))
        ),
        n_partitions,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return SEARCH_RESULT_SCHEMA.empty_table()
    ids, vectors = _limit_duplicate_vectors(
        shard["id"].to_numpy(), to_scaled_matrix(shard["vector"]), k + 1
    )
    norms = np.linalg.norm(vectors, axis=1)
    leaf_size = max(settings.leaf_rows, 2 * (k + 1))
    forest = Forest(
        (vectors / norms[:, None]).astype(np.float32),
        settings.trees,
        leaf_size,
        settings.seed,
    )
    n_leaves = forest.leaves_needed(k, settings.recall)
    results = []
    for query_id, query in zip(
        block["id"].to_pylist(), to_scaled_matrix(block["vector"])
    ):
        query_norm = np.linalg.norm(query)
        candidates = forest.candidates(
            (query / query_norm).astype(np.float32), n_leaves
        )
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors[candidates], query) / (
            norms[candidates] * query_norm
        )
        top_indices = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
        for index in top_indices[
            np.lexsort((ids[candidates[top_indices]], -scores[top_indices]))
        ][:k]:
            results.append(
                {
                    "query_id": query_id,
                    "vec_id": ids[candidates[index]],
                    "score": scores[index],
                }
            )
    return pa.Table.from_pylist(results, SEARCH_RESULT_SCHEMA)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector. The rest lose every tie and only bloat the leaves."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    retained_indices = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]
    return ids[retained_indices], vectors[retained_indices]
