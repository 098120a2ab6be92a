"""Entry points that run the ingestion jobs on a data directory's file tables. Output goes to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.plans.ingest import exports
from tallyband.sources import csv_files
from tallyband.sources.files import open_files, open_pieces
from tallyband.sources.tables import table_path
from tallyband.workspace import scratch_path

PLACES_STATEMENT = """
WITH rentals AS (
    SELECT district AS place, count(*) AS listings, avg(price) AS mean_price FROM Listings GROUP BY district
), shops AS (
    SELECT city AS place, count(*) AS stores, count(DISTINCT store_id) AS distinct_stores, sum(seats) AS seats
    FROM Stores GROUP BY city
)
SELECT place, coalesce(listings, 0) AS listings, mean_price,
    coalesce(stores, 0) AS stores, coalesce(distinct_stores, 0) AS distinct_stores, seats
FROM rentals FULL JOIN shops USING (place) WHERE place IS NOT NULL
"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_files(spark, table_path(data_dir, "source_files"))


def list_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in every SQLite file."""
    return exports.list_source_tables(
        _files(spark, data_dir), scratch_path(spark, "source-tables")
    )


def ingest_sqlite_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rental listings from all SQLite files into one typed table."""
    output_dir = scratch_path(spark, "listings")
    return exports.ingest_sqlite(
        _files(spark, data_dir), "listings", exports.LISTINGS_SCHEMA, output_dir
    )


def ingest_csv_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stores from all CSV files into one typed table."""
    return exports.ingest_csv(
        _files(spark, data_dir), exports.STORES_SCHEMA, scratch_path(spark, "stores")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a common schema for all CSV files."""
    return csv_files.infer_csv_schema(
        exports.filter_by_extension(_files(spark, data_dir), ".csv")
    )


def preview_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, row count and five sample rows of each SQLite table and CSV file."""
    return exports.preview_source_tables(
        _files(spark, data_dir), scratch_path(spark, "previews")
    )


def sql_over_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings and stores per place by querying the SQLite and CSV files directly in one statement."""
    files_df = _files(spark, data_dir)
    sources = {
        "Listings": exports.read_sqlite_rows(
            files_df, "listings", exports.LISTINGS_SCHEMA
        ),
        "Stores": exports.read_csv_rows(files_df, exports.STORES_SCHEMA),
    }
    return exports.sql_over_sources(
        spark, PLACES_STATEMENT, sources, scratch_path(spark, "set-aside")
    )


def ingest_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stores from the large CSV files into one table with an inferred schema."""
    pieces_df = exports.filter_by_extension(
        open_pieces(spark, table_path(data_dir, "large_files")), ".csv"
    )
    return exports.ingest_large_csv(pieces_df, scratch_path(spark, "large-stores"))
