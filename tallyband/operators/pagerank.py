"""Weighted PageRank by power iteration over an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallyband.operators.columns import union_by_position
from tallyband.operators.skew import with_group_totals
from tallyband.workspace import checkpoint, materialize

# Each (node, score) row takes 16 bytes. Larger score tables use a sort-merge join.
MAX_BROADCAST_NODES = 1_000_000
STEPS_PER_TEST = 6


def _teleport_probabilities(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float
) -> DataFrame:
    """Return each node's teleport probability as ``jump``: 1 for dangling nodes, otherwise ``1 - damping``."""
    sources_df = edges_df.select(
        col("source").alias("node"), lit(1 - damping).alias("jump")
    ).distinct()
    return (
        nodes_df.select("node").join(sources_df, "node", "left").fillna({"jump": 1.0})
    )


def _build_transition_matrix(
    teleport_df: DataFrame,
    edges_df: DataFrame,
    damping: float,
    node_count: int,
    kept: float,
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``.

    Teleports go through a virtual node with a null ID, which redistributes them uniformly. This avoids a global
    aggregation per iteration and preserves the relative scores of the real nodes. The virtual node has a self-loop
    with probability ``kept`` to stop scores from oscillating between it and the real nodes.
    """
    out_weights_df = with_group_totals(
        edges_df, "source", "target", {"outgoing": (F.sum, col("weight"))}
    )
    virtual_node = lit(None)
    return union_by_position(
        out_weights_df.select(
            "source", "target", damping * col("weight") / col("outgoing")
        ),
        teleport_df.select("node", virtual_node, "jump"),
        teleport_df.select(virtual_node, "node", lit((1 - kept) / node_count)),
        edges_df.sparkSession.range(1, numPartitions=1).select(
            virtual_node, virtual_node, lit(kept)
        ),
    ).toDF("node", "target", "share")


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 400,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from edges with a ``source``, a ``target`` and a positive ``weight``.

    Teleports and the scores of dangling nodes are distributed uniformly over all nodes. Iteration stops when the
    L1 change in scores falls below ``tolerance``. Each query runs ``STEPS_PER_TEST`` iterations, and only the last
    is materialized and checked for convergence.
    """
    teleport_df = checkpoint(_teleport_probabilities(nodes_df, edges_df, damping))
    node_count, mean_teleport = teleport_df.agg(count("*"), avg("jump")).first()
    scores_df = teleport_df.select("node", lit(1 / max(node_count, 1)).alias("score"))
    if node_count == 0 or mean_teleport == 1:
        return scores_df
    transitions_df = checkpoint(
        _build_transition_matrix(
            teleport_df, edges_df, damping, node_count, kept=min(mean_teleport, 0.5)
        ).hint("rebalance")
    )

    def compute_contributions(current_scores_df: DataFrame) -> DataFrame:
        source_scores_df = current_scores_df.select(
            col("node").alias("holder"), "score"
        )
        source_scores_df = source_scores_df.hint(
            "broadcast" if node_count <= MAX_BROADCAST_NODES else "merge"
        )
        joined_df = transitions_df.join(
            source_scores_df, col("node").eqNullSafe(col("holder"))
        )
        return joined_df.select(
            col("target").alias("node"), (col("score") * col("share")).alias("score")
        )

    for _ in range(0, max_steps, STEPS_PER_TEST):
        for _ in range(STEPS_PER_TEST - 1):
            scores_df = (
                compute_contributions(scores_df)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        combined_df = compute_contributions(scores_df).unionByName(
            scores_df.withColumnRenamed("score", "previous"), allowMissingColumns=True
        )
        residual = Observation()
        updated_df = combined_df.groupBy("node").agg(
            F.sum("score").alias("score"), F.sum("previous").alias("previous")
        )
        updated_df = updated_df.observe(
            residual, F.sum(F.abs(col("score") - col("previous"))).alias("total")
        )
        scores_df = materialize(updated_df.drop("previous"), "scores")
        if residual.get["total"] < tolerance:
            real_nodes_df = scores_df.filter(col("node").isNotNull())
            return real_nodes_df.withColumn(
                "score", col("score") / real_nodes_df.agg(F.sum("score")).scalar()
            )
    raise RuntimeError(f"PageRank did not settle within {max_steps} steps")
