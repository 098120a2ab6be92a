"""Readers for CSV exports: UTF-8, comma-separated, with a header row and quotes escaped by doubling.

``scan_csv`` uses Spark's built-in reader, which matches columns by position and so requires identical headers. For
files with different headers, use ``read_chunks``, which only tokenizes in Python and leaves the rest to Spark.
"""

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import batched, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyband.functions.parsing import STRICT_PARSERS, parse_strictly
from tallyband.sources.files import flat_map_files, schema_from_rows
from tallyband.sources.outcomes import REASON

RECORDS_PER_CHUNK = 1024
CHUNKS_PER_BATCH = 64

PREVIEW_SCHEMA = "table_name string, column_names array<string>, row_count bigint, preview array<array<string>>, problem string"

# Python's csv reader ends a record at a bare CR, so mask it with a surrogate that cannot occur in valid UTF-8.
LONE_RETURN = re.compile(rb"\r(?!\n)")
STAND_IN = "\udc0d"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with identical headers, inferring types in an extra pass if no ``schema`` is given.

    Disable ``multiline`` if no field contains a line break, so that Spark can split large files across tasks.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
    }
    if schema is not None:
        return spark.read.csv(path, schema=schema, **options)
    df = spark.read.csv(path, inferSchema=True, **options)
    # Widen int to bigint so that the schema stays stable as values grow.
    return df.withColumns(
        {
            name: df[f"`{name}`"].cast("bigint")
            for name, dtype in df.dtypes
            if dtype == "int"
        }
    )


def split_records(data: bytes) -> Iterator[list[str]]:
    """Split CSV bytes into one list of fields per record. Records end at LF or CRLF; blank lines are skipped."""
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(
        io.BytesIO(data), encoding="utf-8-sig", errors="replace", newline="\n"
    )
    if not LONE_RETURN.search(data):
        return filter(None, csv.reader(lines))
    masked_lines = (
        line.replace("\r", STAND_IN).replace(f"{STAND_IN}\n", "\r\n") for line in lines
    )
    return (
        [field.replace(STAND_IN, "\r") for field in record]
        for record in csv.reader(masked_lines)
        if record
    )


def _iter_chunks(_path: str, data: bytes | None) -> Iterator[tuple]:
    records = split_records(data or b"")
    header = next(records, None)
    if header is not None:
        chunks = batched(records, RECORDS_PER_CHUNK)
        yield header, 1, next(chunks, ())
        for chunk_index, chunk in enumerate(chunks, start=1):
            yield header, chunk_index * RECORDS_PER_CHUNK + 1, chunk


def read_chunks(files: DataFrame) -> DataFrame:
    """Split each file into chunks of ``records``, each with the file's ``header`` and its ``first_record`` number."""
    schema = "header array<string>, first_record bigint, records array<array<string>>"
    return flat_map_files(
        files.select("file_path", "file_bytes"), schema, _iter_chunks, CHUNKS_PER_BATCH
    )


def preview_files(files: DataFrame, num_rows: int) -> DataFrame:
    """Return each file's header, valid record count and first ``num_rows`` valid records, or a ``problem`` if empty."""

    def read_preview(_path: str, data: bytes | None) -> list[tuple]:
        records = split_records(data or b"")
        header = next(records, None)
        if header is None:
            return [(None, None, None, None, "file is empty")]
        valid_records = (record for record in records if len(record) == len(header))
        preview_rows = [
            [field or None for field in record]
            for record in islice(valid_records, num_rows)
        ]
        return [
            (
                "csv",
                header,
                len(preview_rows) + sum(1 for _ in valid_records),
                preview_rows,
                None,
            )
        ]

    return flat_map_files(
        files.select("file_path", "file_bytes"),
        PREVIEW_SCHEMA,
        read_preview,
        CHUNKS_PER_BATCH,
    )


def parse_records(chunks: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into typed rows with their ``file_path``, flagging any whose field count differs from the header.

    Columns are matched by name against each file's header. Missing, empty and unparseable values become null.
    """
    is_valid = size("fields") == size("header")

    def parse_column(column: StructField) -> Column:
        text = get("fields", array_position("header", lit(column.name)).cast("int") - 1)
        return when(
            is_valid, parse_strictly(nullif(text, lit("")), column.dataType)
        ).alias(column.name)

    record_no = (col("first_record") + col("position")).alias("record_no")
    reject_reason = struct(
        lit("wrong field count").alias("problem"), record_no, "header", "fields"
    )
    records = chunks.select("*", posexplode("records").alias("position", "fields"))
    return records.select(
        "file_path",
        *map(parse_column, schema),
        when(~is_valid, reject_reason).alias(REASON),
    )


def infer_schema_from_chunks(chunks: DataFrame) -> StructType:
    """Infer a schema with columns ordered by average header position and typed as in :func:`infer_csv_schema`."""
    return schema_from_rows(
        _profile_columns(chunks)
        .orderBy("place", "column_name")
        .select("column_name", "inferred_type")
    )


def infer_csv_schema(files: DataFrame) -> DataFrame:
    """Return one row per column name, with the narrowest type that fits its values in all files' valid records."""
    return _profile_columns(read_chunks(files)).drop("place")


def _profile_columns(chunks: DataFrame) -> DataFrame:
    valid_df = chunks.select(
        "first_record",
        "header",
        F.filter("records", lambda fields: size(fields) == size("header")).alias(
            "records"
        ),
    )
    column_structs = transform(
        "header",
        lambda name, position: struct(
            name.alias("column_name"),
            position.alias("place"),
            (
                (col("first_record") == 1)
                & (array_position("header", name) == position + 1)
            ).alias("opens_file"),
            transform("records", lambda fields: get(fields, position)).alias("values"),
        ),
    )
    values_df = valid_df.select(inline(column_structs)).select(
        "*", posexplode_outer("values").alias("position", "value")
    )
    value = col("value")
    non_empty_count = count_if(value != "")
    candidate_types = [
        when(
            (non_empty_count > 0) & (count(parse(value)) == non_empty_count), type_name
        )
        for type_name, parse in STRICT_PARSERS.items()
    ]
    return values_df.groupBy("column_name").agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        count_if(col("opens_file") & (coalesce("position", lit(0)) == 0)).alias(
            "files"
        ),
        non_empty_count.alias("filled_values"),
        count_if(value == "").alias("empty_values"),
        avg("place").alias("place"),
    )
