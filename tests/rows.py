"""Test data builders for the feeds. Tests override only the column values they need."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyband.plans.usage.merges import MASTER_SCHEMA
from tallyband.sources.literal import create_literal_df
from tallyband.sources.tables import FEED_SCHEMAS

NOON = dt.datetime(2025, 10, 1, 12)
SCHEMAS = {**FEED_SCHEMAS, "app_categories": MASTER_SCHEMA}
DEFAULT_ROWS = {
    "usage_events": ("m1", "20251001120000", 12, 1, 1, 1, 1, 1, NOON),
    "app_usage_daily": (
        "m1",
        "s1",
        "2025-10-01",
        "Social",
        "Chat",
        "Chat",
        None,
        1,
        1,
        1,
        1,
        1,
        NOON,
    ),
    "app_categories": (1, "app", "Social", "Chat", "Chat", None, None, NOON),
    "sales_detail": (1, NOON.date(), "1", "A", "10.00", NOON),
    "sales_promotion": (1, NOON.date(), "1", "A", "1.00", NOON),
    "image_files": ("new/a.png", None, NOON),
}


def feed(spark: SparkSession, feed_name: str, *overrides: dict) -> DataFrame:
    """Create a feed DataFrame with one row per override dict, using defaults for the other columns."""
    defaults = dict(
        zip(
            StructType.fromDDL(SCHEMAS[feed_name]).names,
            DEFAULT_ROWS[feed_name],
            strict=True,
        )
    )
    return create_literal_df(
        spark,
        [(defaults | override).values() for override in overrides],
        SCHEMAS[feed_name],
    )


def create_files_df(spark: SparkSession, files: dict[str, bytes | None]) -> DataFrame:
    """Create a DataFrame of file paths and their binary contents."""
    return create_literal_df(
        spark, files.items(), "file_path string, file_bytes binary"
    )


def save(df: DataFrame, path: str) -> str:
    """Write the DataFrame to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)
    return path


def list_parquet_files_by_partition(path: str) -> dict[str, list[str]]:
    """Map each partition value to its Parquet files. Spark never reuses file names, so rewrites are detectable."""
    return {
        partition_dir.name.partition("=")[2]: sorted(
            str(f.relative_to(partition_dir)) for f in partition_dir.rglob("*.parquet")
        )
        for partition_dir in Path(path).glob("*=*")
    }


def after_noon(**delta: float) -> dt.datetime:
    """Return ``NOON`` offset by the given ``timedelta`` arguments."""
    return NOON + dt.timedelta(**delta)
