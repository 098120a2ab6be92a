"""Connected components of a graph stored as an edge list.

Uses the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), to reduce each component to a star rooted at its minimum node. The iteration count grows with the
logarithm of the longest path, and each iteration starts by contracting edges locally within each partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tallyband.operators.skew import with_group_totals
from tallyband.workspace import materialize

BLOCK_EDGES = 500_000


def connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, block_size: int = BLOCK_EDGES
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Root nodes have no row of their own."""
    links_df = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        deduped_df = links_df.filter(col("node") != col("root")).distinct()
        contracted_df = deduped_df.mapInArrow(
            lambda batches: _contract_edge_blocks(batches, block_size),
            deduped_df.schema,
        )
        links_df = materialize(contracted_df, "components")
        if _is_star_forest(links_df):
            return links_df
        links_df = _small_star(_large_star(links_df))


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    forward_edge = struct(col("node").alias("centre"), col("root").alias("neighbour"))
    reverse_edge = struct(col("root").alias("centre"), col("node").alias("neighbour"))
    return edges_df.select(inline(array(forward_edge, reverse_edge)))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrise_edges(edges_df).groupBy("centre")
    node_stats_df = by_node.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return node_stats_df.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min_df = with_group_totals(
        _symmetrise_edges(edges_df),
        "centre",
        "neighbour",
        {"least": (F.min, col("neighbour"))},
    )
    larger_neighbours_df = with_min_df.filter(col("neighbour") > col("centre"))
    return larger_neighbours_df.select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_totals(
        edges_df, "node", "root", {"least": (F.min, col("root"))}
    )
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return with_min_df.select(relinked_node.alias("node"), col("least").alias("root"))


def _contract_edge_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract each block of at most ``block_size`` edges into a star forest with the same components."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, block_size):
            chunk = batch.slice(offset, block_size)
            if buffered_rows + chunk.num_rows > block_size:
                yield _block_to_star_edges(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += chunk.num_rows
    if buffer:
        yield _block_to_star_edges(pa.concat_batches(buffer))


def _block_to_star_edges(block: pa.RecordBatch) -> pa.RecordBatch:
    node_ids = pa.concat_arrays(block.columns).unique().sort()
    src_idx, dst_idx = (
        pc.index_in(endpoints, node_ids).to_numpy() for endpoints in block.columns
    )
    return star_edges(node_ids, src_idx, dst_idx)


def star_edges(
    node_ids: pa.Array, src_idx: np.ndarray, dst_idx: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges, given as indices into ``node_ids``, to a ``(node, root)`` star forest with the same components."""
    root = np.arange(len(node_ids))
    while (root[src_idx] != root[dst_idx]).any():
        np.minimum.at(
            root,
            np.maximum(root[src_idx], root[dst_idx]),
            np.minimum(root[src_idx], root[dst_idx]),
        )
        while (root[root] != root).any():
            root = root[root]
    non_root_idx = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids.take(non_root_idx), "root": node_ids.take(root[non_root_idx])}
    )
