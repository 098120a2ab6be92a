"""Corpus-wide bin packing of document pieces into as few training sequences as possible.

Only a histogram of piece lengths is collected to the driver. The layouts planned from it assign a slot to the n-th
piece of each length, so Spark numbers the pieces and joins them to their slots.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tallyband.llm.layouts import GROUPS, Layout, plan_layouts
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.skew import salt_column
from tallyband.sources.literal import create_literal_df
from tallyband.workspace import materialize


def pack_pieces(pieces: DataFrame, capacity: int, n_groups: int = GROUPS) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``, filling each sequence contiguously.

    ``pieces`` needs a ``doc_id``, a ``piece`` number and a ``length``. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``. Pieces of equal length are assigned in an order determined by their ids and the number
    of shuffle partitions. Every row gets its own slot, even with null or duplicate ids. Other columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    salt = salt_column(pieces, "doc_id", "piece")
    row_struct = struct("*").dropFields("sequence_id", "offset")
    rows = materialize(
        pieces.select("length", salt.alias("salt"), row_struct.alias("row")), "pieces"
    )
    is_valid_length = col("length").between(1, capacity)
    histogram = dict(
        rows.groupBy(when(is_valid_length, col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = "length long, first long, last long, each long, first_sequence long, first_offset long"
    slots = create_literal_df(
        pieces.sparkSession,
        _slot_ranges(plan_layouts(histogram, capacity, n_groups)),
        schema,
    )
    assigned = (
        _number_pieces_by_length(rows)
        .join(broadcast_if_small(slots), "length")
        .filter("number BETWEEN first AND last")
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + (number - first) DIV each").alias("sequence_id"),
        expr("first_offset + (number - first) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: its ``ids``, plus piece ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _number_pieces_by_length(rows: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, using the salt to spread skewed lengths across tasks."""
    salt_window = Window.partitionBy("length").orderBy("salt")
    salt_offset = F.sum("count").over(salt_window) - col("count")
    offsets_df = (
        rows.groupBy("length", "salt")
        .count()
        .select("length", "salt", salt_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    return rows.join(offsets_df, ["length", "salt"]).withColumn(
        "number", col("before") + row_number - 1
    )


def _slot_ranges(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece numbers assigned to each run of equal lengths in a layout, across all its sequences."""
    assigned_counts, first_sequence = Counter(), 0
    for n_sequences, lengths in layouts:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first = assigned_counts[length]
            assigned_counts[length] += n_sequences * per_sequence
            yield length, first, assigned_counts[
                length
            ] - 1, per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += n_sequences
