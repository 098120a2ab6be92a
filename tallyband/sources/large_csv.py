"""Parallel parsing of CSV files too large for one task, with support for multiline quoted fields.

A newline ends a record only outside quotes, and the parser state at the start of a mid-file piece is unknown. Each
piece is therefore scanned once per possible start state. Chaining these state transitions resolves each piece's actual
start state and first record boundary. Bytes before that boundary are shuffled to the segment where their record began.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from tallyband.operators.columns import require_columns
from tallyband.operators.joins import broadcast_if_small
from tallyband.sources.csv_files import split_records
from tallyband.sources.files import PIECE_KINDS, flat_map_files
from tallyband.workspace import materialize

# Parser states. A quote starts quoting only at the start of a field or right after another quote; otherwise it is literal.
MAY_OPEN, UNQUOTED, QUOTED = range(3)
OPENING_QUOTE = re.compile(rb'[,\n]"')

PIECES_PER_BATCH = 16


def _scan_record_boundary(data: bytes, state: int) -> tuple[int, int | None]:
    """Return the parser state after ``data`` and the offset just past its first record terminator, if any."""
    position, boundary = 0, None
    while position < len(data):
        if state == QUOTED:
            closing_quote = data.find(b'"', position)
            state, position = (
                (MAY_OPEN, closing_quote + 1)
                if closing_quote >= 0
                else (QUOTED, len(data))
            )
        elif state == MAY_OPEN and data.startswith(b'"', position):
            state, position = QUOTED, position + 1
        else:
            opening_quote = OPENING_QUOTE.search(data, position)
            end = opening_quote.end() if opening_quote else len(data)
            boundary = boundary or data.find(b"\n", position, end) + 1 or None
            state = (
                QUOTED
                if opening_quote
                else MAY_OPEN if data[-1] in b",\n" else UNQUOTED
            )
            position = end
    return state, boundary


def _summarise_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each piece's end state and first record boundary for every possible start state."""
    for batch in batches:
        transitions = []
        for offset, piece in zip(
            batch["piece_offset"].to_pylist(), batch["piece_bytes"]
        ):
            data = piece.as_py()
            bom = codecs.BOM_UTF8[offset : offset + len(data)]
            if bom and data.startswith(bom):
                data = b"," * len(bom) + data[len(bom) :]
            transitions.append(
                [
                    list(_scan_record_boundary(data, state))
                    for state in (MAY_OPEN, UNQUOTED, QUOTED)
                ]
            )
        piece_keys = batch.select(["file_path", "piece_offset"])
        yield piece_keys.append_column(
            "outcomes", pa.array(transitions, pa.list_(pa.list_(pa.int32())))
        )


def _resolve_split_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each piece's first record boundary (``cut``) and the start offset of the ``segment`` preceding it.

    The input summaries must be sorted by file and offset.
    """
    current_path = None
    state = MAY_OPEN
    segment_start = 0
    for batch in batches:
        boundaries, segment_starts = [], []
        for file_path, offset, transitions in zip(*batch.to_pydict().values()):
            if file_path != current_path:
                current_path = file_path
                state = MAY_OPEN
                segment_start = 0
            state, boundary = transitions[state]
            boundaries.append(boundary)
            segment_starts.append(segment_start)
            segment_start = offset + boundary if boundary else segment_start
        new_columns = {
            "cut": pa.array(boundaries, pa.int32()),
            "segment": pa.array(segment_starts, pa.int64()),
        }
        yield pa.record_batch(
            {
                "file_path": batch["file_path"],
                "piece_offset": batch["piece_offset"],
                **new_columns,
            }
        )


def incomplete_files(pieces_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each file whose pieces do not cover every byte exactly once."""
    sized_df = require_columns(pieces_df, "pieces", PIECE_KINDS).withColumn(
        "length", length("piece_bytes")
    )
    window = (
        Window.partitionBy("file_path")
        .orderBy("piece_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_contiguous = (
        F.sum("length").over(window) - col("length") == col("piece_offset")
    ) | (col("length") == 0)
    size_matches = (F.sum("length") == F.min("file_size")) & (
        F.sum("length") == F.max("file_size")
    )
    files_df = (
        sized_df.withColumn("in_place", is_contiguous)
        .groupBy("file_path")
        .agg((every("in_place") & size_matches).alias("whole"))
    )
    return files_df.filter("whole IS NOT TRUE").select("file_path")


def read_large_chunks(pieces_df: DataFrame) -> DataFrame:
    """Parse the pieces of complete files into chunks in the same format as ``csv_files.read_chunks``."""
    non_empty_df = pieces_df.filter(length("piece_bytes") > 0)
    non_empty_df = non_empty_df.select(
        "file_path", col("piece_offset").cast("bigint"), "piece_bytes"
    )
    summaries_df = non_empty_df.mapInArrow(
        _summarise_pieces,
        "file_path string, piece_offset bigint, outcomes array<array<int>>",
    )
    sorted_df = summaries_df.repartition("file_path").sortWithinPartitions(
        "file_path", "piece_offset"
    )
    boundaries_df = sorted_df.mapInArrow(
        _resolve_split_offsets,
        "file_path string, piece_offset bigint, cut int, segment bigint",
    )

    data = col("piece_bytes")
    offset = col("piece_offset")
    boundary = col("cut")
    head = struct(
        "segment", substring(data, 1, coalesce(boundary, length(data))).alias("part")
    )
    tail = struct(
        (offset + boundary).alias("segment"),
        substring(data, boundary + 1, length(data)).alias("part"),
    )
    parts_df = non_empty_df.join(
        broadcast_if_small(materialize(boundaries_df, "record-ends")),
        ["file_path", "piece_offset"],
    )
    parts_df = parts_df.select("file_path", offset, inline(array(head, tail))).filter(
        length("part") > 0
    )
    sorted_parts = sort_array(collect_list(struct(offset, "part")))["part"]
    segment_bytes = aggregate(
        sorted_parts, lit(b""), lambda acc, part: concat(acc, part)
    )
    # The parser strips one leading BOM. Prepend one to later segments so that only the file's own BOM is removed.
    with_bom = concat(
        when(col("segment") > 0, lit(codecs.BOM_UTF8)).otherwise(lit(b"")),
        segment_bytes,
    )
    segments_df = parts_df.groupBy("file_path", "segment").agg(
        with_bom.alias("file_bytes")
    )
    parsed_df = flat_map_files(
        segments_df,
        "records array<array<string>>",
        lambda _path, content: [(list(split_records(content)),)],
        PIECES_PER_BATCH,
    )
    return _with_headers(
        materialize(
            parsed_df.withColumn("size", size("records")).filter("size > 0"), "segments"
        )
    )


def _with_headers(segments_df: DataFrame) -> DataFrame:
    record_offset = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("segment")
    ) - col("size")
    offsets_df = materialize(
        segments_df.select("file_path", "segment", record_offset.alias("before")),
        "segment-places",
    )
    indexed_df = segments_df.join(
        broadcast_if_small(offsets_df), ["file_path", "segment"]
    )
    is_first_segment = col("before") == 0
    headers_df = materialize(
        indexed_df.filter(is_first_segment).select(
            "file_path", get("records", 0).alias("header")
        ),
        "headers",
    )
    return indexed_df.join(broadcast_if_small(headers_df), "file_path").select(
        "file_path",
        "header",
        greatest("before", lit(1)).alias("first_record"),
        when(is_first_segment, F.slice("records", 2, col("size")))
        .otherwise(col("records"))
        .alias("records"),
    )
