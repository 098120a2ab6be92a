"""Load files into DataFrames with one ``file_path`` and ``file_bytes`` row per file, and apply readers to them."""

import math
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyband.operators.columns import require_columns, union_by_name
from tallyband.sources.literal import create_literal_df
from tallyband.sources.parquet import scan_parquet, repartition_for_parallelism
from tallyband.sources.stores import Location
from tallyband.workspace import materialize

FILE_KINDS = {"file_path": "text", "file_bytes": "bytes"}
PIECE_KINDS = {
    "file_path": "text",
    "file_size": "integer",
    "piece_offset": "integer",
    "piece_bytes": "bytes",
}
MAX_COLUMNS = 10_000

PIECE_BYTES = 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
BATCH_BYTES = 16 * 1024 * 1024
NAMES_PER_BATCH = 4096


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files at ``root`` with their relative ``file_path``, storage ``address`` and ``file_size``.

    Executors list the directories one level at a time, so the listing is never collected on a single machine.
    """
    location = Location.of(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = location.connect()
        for path in (
            address or root_path
            for batch in batches
            for address in batch["address"].to_pylist()
        ):
            file_info = filesystem.get_file_info(path)
            entries = (
                [file_info]
                if file_info.is_file
                else filesystem.get_file_info(fs.FileSelector(path))
            )
            base_dir = posixpath.dirname(root_path) if file_info.is_file else root_path
            rows = [
                (
                    entry.path.removeprefix(base_dir).lstrip("/"),
                    entry.path,
                    entry.size if entry.is_file else None,
                )
                for entry in entries
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            for chunk in batched(rows, NAMES_PER_BATCH):
                paths, addresses, sizes = map(list, zip(*chunk))
                yield pa.record_batch(
                    {
                        "file_path": paths,
                        "address": addresses,
                        "file_size": pa.array(sizes, "int64"),
                    }
                )

    listings = []
    pending_dirs = create_literal_df(spark, [(None,)], "address string")
    while not pending_dirs.isEmpty():
        listing_df = pending_dirs.mapInArrow(
            list_children, "file_path string, address string, file_size bigint"
        )
        listings.append(materialize(listing_df, "listing"))
        pending_dirs = (
            listings[-1]
            .where(col("file_size").isNull())
            .select("address")
            .repartition(parallelism, "address")
        )
    return union_by_name(*listings).where(col("file_size").isNotNull())


def _read_byte_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """Read each (``address``, ``offset``, ``length``) range into ``data``, scaling the task count with total size."""
    spark = ranges.sparkSession
    location = Location.of(spark, root)
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = location.connect()
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, row in enumerate(batch.to_pylist(), start=1):
                with filesystem.open_input_file(row["address"]) as file:
                    buffer.append(file.read_at(row["length"], row["offset"]))
                buffered_bytes += row["length"]
                if buffered_bytes >= BATCH_BYTES or end == batch.num_rows:
                    yield batch[end - len(buffer) : end].append_column(
                        "data", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )
    repartitioned_df = ranges.repartition(num_partitions, "address", "offset")
    return repartitioned_df.mapInArrow(
        read_ranges, StructType([*ranges.schema]).add("data", "binary")
    )


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` with their relative paths, including hidden and empty files."""
    ranges = list_folder(spark, root).withColumns(
        {"offset": lit(0), "length": col("file_size")}
    )
    return _read_byte_ranges(ranges, root).select(
        "file_path", col("data").alias("file_bytes")
    )


def open_pieces(
    spark: SparkSession, source: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Load a table of file chunks if ``source`` ends in ``.parquet``; otherwise chunk that file or directory."""
    if source.rstrip("/").endswith(".parquet"):
        return repartition_for_parallelism(
            require_columns(scan_parquet(spark, source), source, PIECE_KINDS),
            "piece_offset",
        )
    size = col("file_size")
    offsets = explode(sequence(lit(0), greatest(size - 1, lit(0)), lit(piece_bytes)))
    ranges = list_folder(spark, source).withColumn("offset", offsets)
    chunks = _read_byte_ranges(
        ranges.withColumn("length", least(size - col("offset"), lit(piece_bytes))),
        source,
    )
    return chunks.select(
        "file_path",
        size,
        col("offset").alias("piece_offset"),
        col("data").alias("piece_bytes"),
    )


def open_files(spark: SparkSession, source: str) -> DataFrame:
    """Load a table of files if ``source`` ends in ``.parquet``; otherwise read the files in that directory."""
    if source.rstrip("/").endswith(".parquet"):
        return repartition_for_parallelism(
            require_columns(scan_parquet(spark, source), source, FILE_KINDS),
            "file_path",
        )
    return scan_folder(spark, source)


def schema_from_rows(columns_df: DataFrame) -> StructType:
    """Build a schema from (column name, type name) rows inferred from a set of files."""
    rows = columns_df.take(MAX_COLUMNS + 1)
    if not 0 < len(rows) <= MAX_COLUMNS:
        raise ValueError(
            f"the files must have from 1 to {MAX_COLUMNS} columns between them to make one table"
        )
    schema = StructType()
    for name, type_name in rows:
        schema.add(name, DataType.fromDDL(type_name))
    return schema


def flat_map_files(
    files: DataFrame,
    schema: StructType | str,
    reader: Callable[[str, bytes | None], Iterable[tuple]],
    batch_size: int,
) -> DataFrame:
    """Replace each file's bytes with the rows yielded by ``reader(file_path, file_bytes)`` as ``schema`` tuples.

    The other columns of ``files`` are copied to each output row. A task buffers at most ``batch_size`` rows at a time.
    """
    passthrough_cols = (
        require_columns(files, "files", FILE_KINDS).drop("file_bytes").columns
    )
    return flat_map_rows(
        files, list(FILE_KINDS), passthrough_cols, schema, reader, batch_size
    )


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    schema: StructType | str,
    reader: Callable[..., Iterable[tuple]],
    batch_size: int,
) -> DataFrame:
    """Call ``reader`` on each row's ``input_cols`` and emit every ``schema`` tuple with its ``passthrough_cols``."""
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    passthrough_schema = StructType([df.schema[name] for name in passthrough_cols])
    arrow_types = to_arrow_schema(result_schema).types

    def iter_results(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        for row_index, values in enumerate(zip(*[batch[name] for name in input_cols])):
            for result in reader(*[value.as_py() for value in values]):
                yield row_index, result

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(iter_results(batch), batch_size):
                row_indices, rows = zip(*chunk)
                passthrough_arrays = [
                    batch[name].take(pa.array(row_indices))
                    for name in passthrough_schema.names
                ]
                result_arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(zip(*rows), arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    passthrough_arrays + result_arrays,
                    names=passthrough_schema.names + result_schema.names,
                )

    return df.mapInArrow(
        read_batches, StructType([*passthrough_schema, *result_schema])
    )
