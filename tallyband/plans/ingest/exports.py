"""The ingestion jobs. Each writes one table, in which what it could not use lies under ``row_status=set_aside``."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, lit, struct
from pyspark.sql.types import StructType

from tallyband.sources import csv_files, large_csv, sqlite_files
from tallyband.sources.outcomes import REASON, write_by_row_status
from tallyband.sources.parquet import overwrite_partitions
from tallyband.sources.views import sql_over_views
from tallyband.workspace import materialize

log = logging.getLogger(__name__)

LISTINGS_SCHEMA = (
    "listing_id bigint, title string, district string, room_type string, price double, minimum_nights bigint, "
    "rating double"
)
STORES_SCHEMA = (
    "store_id bigint, store_name string, city string, latitude double, longitude double, seats bigint, "
    "opened_on date, drive_through boolean"
)


def filter_by_extension(files_df: DataFrame, extension: str) -> DataFrame:
    """Return the files whose path ends with ``extension``."""
    return files_df.filter(col("file_path").endswith(extension))


def read_sqlite_rows(files_df: DataFrame, table: str, schema: str | None) -> DataFrame:
    """Read ``table`` from all ``.db`` files, using ``schema`` if given and the declared schema otherwise.

    A file that is unreadable or lacks the table produces a single row with the quarantine reason.
    """
    db_files_df = filter_by_extension(files_df, ".db")
    resolved_schema = (
        StructType.fromDDL(schema)
        if schema
        else sqlite_files.read_declared_schema(db_files_df, table)
    )
    chunks_df = sqlite_files.read_table(db_files_df, table, resolved_schema)
    return chunks_df.select(
        "file_path", inline_outer("rows"), col("problem").alias(REASON)
    )


def read_csv_rows(files_df: DataFrame, schema: str | None) -> DataFrame:
    """Read all ``.csv`` files, using ``schema`` if given and an inferred schema otherwise.

    A record with too few or too many fields is flagged for quarantine, with its fields and its record number.
    """
    chunks_df = csv_files.read_chunks(filter_by_extension(files_df, ".csv"))
    return csv_files.parse_records(
        chunks_df,
        (
            StructType.fromDDL(schema)
            if schema
            else csv_files.infer_schema_from_chunks(chunks_df)
        ),
    )


def list_source_tables(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the list of tables in all ``.db`` files, quarantining unreadable files."""
    tables_df = sqlite_files.list_tables(filter_by_extension(files_df, ".db"))
    return write_by_row_status(
        tables_df.withColumnRenamed("problem", REASON), output_dir
    )[0]


def preview_source_tables(
    files_df: DataFrame, output_dir: str, rows: int = 5
) -> DataFrame:
    """Write and return the columns, row count and up to ``rows`` sample rows of each SQLite table and CSV file."""
    sqlite_previews_df = sqlite_files.preview_tables(
        filter_by_extension(files_df, ".db"), rows
    )
    previews_df = sqlite_previews_df.unionByName(
        csv_files.preview_files(filter_by_extension(files_df, ".csv"), rows)
    )
    return write_by_row_status(
        previews_df.withColumnRenamed("problem", REASON), output_dir
    )[0]


def ingest_sqlite(
    files_df: DataFrame, table: str, schema: str | None, output_dir: str
) -> DataFrame:
    """Write the output of :func:`read_sqlite_rows` and return the valid rows."""
    return write_by_row_status(read_sqlite_rows(files_df, table, schema), output_dir)[0]


def ingest_csv(files_df: DataFrame, schema: str | None, output_dir: str) -> DataFrame:
    """Write the output of :func:`read_csv_rows` and return the valid rows."""
    return write_by_row_status(read_csv_rows(files_df, schema), output_dir)[0]


def ingest_large_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    schema: str,
    output_dir: str,
    rows_per_range: int = sqlite_files.ROWS_PER_RANGE,
) -> DataFrame:
    """Like :func:`ingest_sqlite`, but split each file across tasks. ``path`` is a file or a folder of ``.db`` files."""
    rows_df = sqlite_files.scan_sqlite(
        spark, path, table, StructType.fromDDL(schema), rows_per_range
    )
    return write_by_row_status(
        rows_df.withColumnRenamed("problem", REASON), output_dir
    )[0]


def ingest_large_csv(pieces_df: DataFrame, output_dir: str) -> DataFrame:
    """Like :func:`ingest_csv`, for large files split into pieces for parallel reads. Incomplete files are quarantined."""
    incomplete_df = materialize(
        large_csv.incomplete_files(pieces_df), "incomplete-files"
    )
    chunks_df = large_csv.read_large_chunks(
        pieces_df.join(incomplete_df, "file_path", "left_anti")
    )
    quarantine_df = incomplete_df.withColumn(
        REASON, struct(lit("incomplete file").alias("problem"))
    )
    rows_df = csv_files.parse_records(
        chunks_df, csv_files.infer_schema_from_chunks(chunks_df)
    )
    return write_by_row_status(
        rows_df.unionByName(quarantine_df, allowMissingColumns=True), output_dir
    )[0]


def sql_over_sources(
    spark: SparkSession,
    statement: str,
    sources: Mapping[str, DataFrame],
    report_path: str,
) -> DataFrame:
    """Run ``statement`` over named sources: plain tables or output of :func:`read_sqlite_rows` or :func:`read_csv_rows`.

    The statement sees only valid rows. Quarantine reasons are written to ``report_path``, partitioned by source name.
    """
    tables = dict(sources)
    for name, source_df in sources.items():
        if REASON in source_df.columns:
            quarantine_df = source_df.filter(col(REASON).isNotNull()).select(
                "file_path", col(REASON).cast("string")
            )
            if count := overwrite_partitions(
                quarantine_df.withColumn("name", lit(name)), report_path, "name", [name]
            ).count():
                log.warning(
                    "%d files or records of %s were set aside; see %s",
                    count,
                    name,
                    report_path,
                )
            tables[name] = source_df.filter(col(REASON).isNull()).drop(REASON)
    return sql_over_views(spark, statement, **tables)
