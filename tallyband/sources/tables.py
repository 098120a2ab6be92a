"""Paths, loaders and streaming schemas for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.sources.parquet import scan_parquet

FEED_SCHEMAS = {
    "usage_events": (
        "msisdn string, starttime string, ld_hour int, application bigint, "
        "time_cnt bigint, duration_sec bigint, dw_byte bigint, ul_kbyte bigint, loaded_at timestamp_ntz"
    ),
    "app_usage_daily": (
        "mobile_no string, subscription_identifier string, partition_date string, "
        "category_level_1 string, category_level_2 string, category_level_3 string, category_level_4 string, "
        "count_trans bigint, duration bigint, total_byte bigint, download_byte bigint, upload_byte bigint, "
        "loaded_at timestamp_ntz"
    ),
    "sales_detail": (
        "location_id bigint, sales_date date, running_no string, product_code string, "
        "total_amount string, loaded_at timestamp_ntz"
    ),
    "sales_promotion": (
        "location_id bigint, sales_date date, running_no string, product_code string, "
        "discount_amount string, loaded_at timestamp_ntz"
    ),
    "image_files": "file_path string, file_bytes binary, loaded_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return scan_parquet(spark, table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [load_table(spark, data_dir, name) for name in names]
