"""Item co-occurrence counts, computed without exploding each owner's items into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, greatest, least

BLOCK_ITEMS = 1024
BLOCK_OWNERS = 16384


def item_sets(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Collect each owner's distinct ``items``. Set size is bounded by item cardinality, not by the owner's row count."""
    return df.groupBy(owner_col).agg(collect_set(item_col).alias("items"))


def _count_block_overlaps(sets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper-triangular entries of ``X.T @ X`` for each block's owner-item incidence matrix ``X``."""
    encoded_items = sets.flatten().dictionary_encode()
    item_names = encoded_items.dictionary
    if len(sets) > 1 and (len(item_names) > BLOCK_ITEMS or len(sets) > BLOCK_OWNERS):
        yield from _count_block_overlaps(sets[: len(sets) // 2])
        yield from _count_block_overlaps(sets[len(sets) // 2 :])
        return
    incidence = np.zeros((len(sets), len(item_names)), np.float32)
    incidence[
        np.repeat(np.arange(len(sets)), pc.list_value_length(sets)),
        encoded_items.indices,
    ] = 1
    for offset in range(0, len(item_names), BLOCK_ITEMS):
        overlap_matrix = np.triu(
            incidence[:, offset : offset + BLOCK_ITEMS].T @ incidence[:, offset:]
        )
        rows, cols = overlap_matrix.nonzero()
        counts = overlap_matrix[rows, cols].astype(np.int64)
        yield pa.record_batch(
            {
                "a": item_names.take(rows + offset),
                "b": item_names.take(cols + offset),
                "owners": counts,
            }
        )


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch.column("items")
        null_item = pa.nulls(1, sets.type.value_type)
        yield pa.record_batch({"a": null_item, "b": null_item, "owners": [len(sets)]})
        yield from _count_block_overlaps(sets)


def co_occurrence(item_sets_df: DataFrame) -> DataFrame:
    """Count the ``owners`` whose set of string ``items`` contains each pair, ordered so that ``item_a <= item_b``.

    A self-pair holds that item's owner count, and the row with null items holds the total owner count. Each task
    pre-aggregates with blockwise matrix multiplication, so it shuffles per-block counts rather than per-owner pairs.
    """
    partial_counts_df = item_sets_df.select("items").mapInArrow(
        _count_overlaps, "a string, b string, owners bigint"
    )
    pair_keys = (least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b"))
    return partial_counts_df.groupBy(*pair_keys).agg(F.sum("owners").alias("owners"))
