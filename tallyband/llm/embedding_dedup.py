"""Near-duplicate detection for embeddings, using an exact pigeonhole join over low-dimensional subspaces.

Exact duplicates are merged first. Each subspace is then range-joined on a grid with one Spark group per cell, and
oversized cells are split into tiles of bounded size for tasks to scan. A candidate pair is verified only in the first
subspace in which it is close, so deduplicating candidates needs no shuffle. Tasks return link counts and star edges
instead of all matching pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyband.llm.batches import to_scaled_matrix
from tallyband.llm.columns import fingerprint, is_valid_vector
from tallyband.llm.subspaces import Subspaces
from tallyband.operators.components import connected_components, star_edges
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.skew import with_group_totals
from tallyband.workspace import materialize

THRESHOLD = 0.93
SUBSPACE_WIDTH = 8
ASSIGNMENT_BATCH_SIZE = 512

# Approximate number of vector components on each side of a tile: 32,768 vectors of dimension 64.
TILE_VALUES = 1 << 21

CELL_KEYS = ["family", "subspace", "cell"]

SubspacesFactory = Callable[[int], Subspaces]


def embedding_groups(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    width: int = SUBSPACE_WIDTH,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` flag.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, their vectors have the
    same dimension and they match on the ``within`` column. There are no false negatives. A row is kept without links
    if its id or ``within`` is null, or if its vector is null, empty, zero or contains a null or non-finite value.
    Repeated rows are linked like any other duplicates. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    make_subspaces = partial(Subspaces, width=width, threshold=threshold)
    group = col(within) if within else lit(0)
    vector = col("embedding")
    is_valid = col("vec_id").isNotNull() & group.isNotNull() & is_valid_vector(vector)
    rows = vectors.select(
        "vec_id",
        vector,
        struct(group.alias("group"), size(vector).alias("length")).alias("family"),
        when(is_valid, fingerprint(group, vector)).alias("node"),
    )
    valid_rows = rows.filter(col("node").isNotNull())
    distinct = valid_rows.groupBy("node", "family", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    rotated = distinct.mapInArrow(
        lambda batches: _rotate(batches, make_subspaces),
        _extend_schema(distinct, "rotated binary"),
    )
    points = materialize(rotated, "points")

    tiles = _build_tiles(points, make_subspaces, tile_values).groupBy(
        *CELL_KEYS, "low", "high"
    )
    matches = tiles.applyInArrow(
        lambda tile: _join_tile(tile, make_subspaces),
        "node binary, root binary, links long",
    )
    matches = materialize(matches, "links")
    roots = connected_components(
        matches.filter(col("root").isNotNull()), "node", "root"
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        points.select("node", "first_id", "copies")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    nodes = nodes.withColumn("root", coalesce("root", "node"))
    nodes = with_group_totals(
        nodes, "root", "node", {"component_id": (F.min, col("first_id"))}
    )

    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labelled_rows = valid_rows.join(nodes, "node").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = rows.filter(col("node").isNull()).select("vec_id", lit(0), "vec_id")
    return labelled_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _decode_coordinates(rotated: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rotated.to_pylist()), np.int16).reshape(
        len(rotated), -1
    )


def _group_by_value(
    batch: pa.RecordBatch, values: pa.Array
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for value in values.unique():
        yield value.as_py(), batch.filter(pc.equal(values, value))


def _rotate(
    batches: Iterator[pa.RecordBatch], make_subspaces: SubspacesFactory
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, rows in _group_by_value(batch, batch["family"].field("length")):
            vectors = to_scaled_matrix(rows["embedding"])
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            rotated = np.rint(unit_vectors @ make_subspaces(dim).rotation()).astype(
                np.int16
            )
            yield rows.append_column(
                "rotated", pa.array([row.tobytes() for row in rotated])
            )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], make_subspaces: SubspacesFactory
) -> Iterator[pa.RecordBatch]:
    """Emit each row, per subspace, once for its home cell and once for each neighbouring cell it is replicated to."""
    for batch in (
        full_batch.slice(offset, ASSIGNMENT_BATCH_SIZE)
        for full_batch in batches
        for offset in range(0, len(full_batch), ASSIGNMENT_BATCH_SIZE)
    ):
        for dim, dim_batch in _group_by_value(batch, batch["family"].field("length")):
            for grid_depth, rows in _group_by_value(dim_batch, dim_batch["halvings"]):
                subspaces = make_subspaces(dim)
                coordinates = _decode_coordinates(rows["rotated"])
                for subspace in range(subspaces.count):
                    row_idx, cell_ids, is_home = subspaces.cells(
                        subspaces.part(coordinates, subspace), grid_depth
                    )
                    new_columns = [
                        np.full(len(row_idx), subspace, np.int32),
                        cell_ids,
                        is_home,
                    ]
                    names = [*rows.schema.names, "subspace", "cell", "is_home"]
                    yield pa.record_batch(
                        [*rows.take(row_idx).columns, *new_columns], names
                    )


def _build_tiles(
    points: DataFrame, make_subspaces: SubspacesFactory, tile_values: int
) -> DataFrame:
    """Assign points to the ``(low, high)`` tiles of each grid cell.

    A cell's home points are hash-partitioned into its first slices, and replicas from other cells into later slices.
    A tile pairs a home slice with itself or with a later slice.
    """
    tile_rows = tile_values / col("family.length")
    grid_depth = greatest(ceil(log2(count("*") / tile_rows)), lit(0))
    grids = materialize(
        points.groupBy("family").agg(grid_depth.alias("halvings")), "grids"
    )
    points_with_grid = points.join(broadcast_if_small(grids), "family")

    def explode_to_cells(*payload_columns: str) -> DataFrame:
        rows = points_with_grid.select(
            "family", "halvings", "rotated", *payload_columns
        )
        schema = _extend_schema(rows, "subspace int, cell long, is_home boolean")
        return rows.mapInArrow(
            lambda batches: _assign_cells(batches, make_subspaces), schema
        )

    is_home = col("is_home")
    slice_counts = (
        explode_to_cells()
        .groupBy(*CELL_KEYS)
        .agg(
            ceil(count_if(is_home) / tile_rows).alias("homes"),
            ceil(count_if(~is_home) / tile_rows).alias("visits"),
        )
    )
    slice_counts = materialize(slice_counts.filter("homes > 0"), "cells")
    rows = explode_to_cells("node", "copies", "embedding").join(
        broadcast_if_small(slice_counts), CELL_KEYS
    )
    node_hash = xxhash64("node")
    home_slices = col("homes")
    replica_slices = col("visits")
    slice_id = when(is_home, pmod(node_hash, home_slices)).otherwise(
        home_slices + pmod(node_hash, replica_slices)
    )
    paired_slices = sequence(
        lit(0), when(is_home, home_slices + replica_slices).otherwise(home_slices) - 1
    )
    rows = rows.withColumn("slice", slice_id).withColumn(
        "partner", explode(paired_slices)
    )
    tile_keys = [
        least("slice", "partner").alias("low"),
        greatest("slice", "partner").alias("high"),
    ]
    return rows.select(
        *CELL_KEYS, *tile_keys, "slice", "node", "copies", "embedding", "rotated"
    )


def _join_tile(tile: pa.Table, make_subspaces: SubspacesFactory) -> pa.Table:
    """Return a tile's per-node link counts and the star edges that connect its linked nodes."""
    tile_key = (
        tile.select(["family", "subspace", "low", "high"]).slice(0, 1).to_pylist()[0]
    )
    subspaces = make_subspaces(tile_key["family"]["length"])
    coordinates = _decode_coordinates(tile["rotated"])
    left, right = (
        np.flatnonzero(tile["slice"].to_numpy() == tile_key[side])
        for side in ("low", "high")
    )
    vectors = to_scaled_matrix(tile["embedding"])
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(tile.num_rows, np.int64)
    edges = [np.zeros((2, 0), int)]
    right_or_none = None if tile_key["low"] == tile_key["high"] else right
    for left_idx, right_idx, is_candidate in subspaces.candidates(
        coordinates, left, right_or_none, tile_key["subspace"]
    ):
        is_linked = is_candidate & (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.outer(norms[left_idx], norms[right_idx])
            >= subspaces.threshold
        )
        n_links[left_idx] += np.einsum("ij,j->i", is_linked, copies[right_idx])
        n_links[right_idx] += np.einsum("ij,i->j", is_linked, copies[left_idx])
        rows, columns = np.nonzero(is_linked)
        edges.append(
            np.array(
                star_edges(
                    pa.array(np.concatenate([left_idx, right_idx])),
                    rows,
                    len(left_idx) + columns,
                ).columns
            )
        )
    edge_table = pa.table(
        star_edges(tile["node"].combine_chunks(), *np.concatenate(edges, axis=1))
    )
    count_table = pa.table({"node": tile["node"], "links": n_links}).filter(n_links > 0)
    return pa.concat_tables([edge_table, count_table], promote_options="default")
