"""Job entry points for schedulers. Each takes paths and settings and writes output tables.

A file ``source`` is either a directory or a ``.parquet`` table with ``file_path`` and ``file_bytes`` columns.
"""

import datetime as dt
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyband.imaging.networks import Network
from tallyband.imaging.views import VIEW_SIZE
from tallyband.learning.models import load_model, load_onnx_network, scan_models
from tallyband.plans.audience import clusters, inactivity, reach, recommendations
from tallyband.plans.catalog import QUERIES
from tallyband.plans.heads import training as head_training
from tallyband.plans.images import catalogue, features, training
from tallyband.plans.ingest import exports
from tallyband.plans.sales import forecast, net_sales, upsert
from tallyband.plans.sales.feeds import AMOUNT_COLUMNS, validate_sales_feeds
from tallyband.plans.usage import daily, landing, merges, timeband
from tallyband.plans.usage.backfill import DAYS_PER_STEP, Backfill
from tallyband.sources.compaction import TARGET_FILE_BYTES, compact_table
from tallyband.sources.csv_files import infer_csv_schema
from tallyband.sources.files import open_files, open_pieces
from tallyband.sources.incremental import BUCKETS
from tallyband.sources.parquet import MAX_FILES_PER_PARTITION, scan_parquet, write_table
from tallyband.streaming import events as event_streams
from tallyband.streaming import images as image_streams
from tallyband.streaming import sales as sales_streams
from tallyband.streaming import usage as usage_streams
from tallyband.streaming.arrivals import (
    FILES_PER_BATCH,
    await_streams,
    read_feed_stream,
)
from tallyband.workspace import scratch_path

COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _scan_paths(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [scan_parquet(spark, path) for path in paths]


def _show_report(report: DataFrame) -> None:
    """Print a small report (one row per day, epoch or partition) without truncation."""
    report.show(report.count(), truncate=False)


def _load_bound_table(spark: SparkSession, table_spec: str) -> DataFrame:
    source_format, _, location = table_spec.partition(":")
    if source_format == "csv":
        return exports.read_csv_rows(open_files(spark, location), None)
    if source_format == "sqlite":
        table, _, source = location.partition("@")
        return exports.read_sqlite_rows(open_files(spark, source), table, None)
    return scan_parquet(spark, table_spec)


def _load_network(spark: SparkSession, path: str, name: str) -> tuple[Network, int]:
    """Load a network and return it with its input image size."""
    if path.endswith(".onnx"):
        return load_onnx_network(spark, path), VIEW_SIZE
    model = load_model(scan_models(spark, path), name)
    if model.layer is None:
        raise ValueError(f"model {name} has no feature layer")
    return model.layer, model.img_size


@_command
def query(
    spark: SparkSession, name: Literal[*QUERIES], data_dir: str, output: str
) -> None:
    """Run a named query on a data directory and write the result."""
    write_table(QUERIES[name](spark, data_dir), output)


@_command
def sql(
    spark: SparkSession, statement_file: Path, output: str, bindings: list[str]
) -> None:
    """Run a file's SQL statement over tables given as NAME=PARQUET, NAME=csv:SOURCE or NAME=sqlite:TABLE@SOURCE."""
    tables = {
        name: _load_bound_table(spark, spec)
        for name, spec in (binding.split("=", 1) for binding in bindings)
    }
    statement = statement_file.read_text(encoding="utf-8")
    write_table(
        exports.sql_over_sources(
            spark, statement, tables, scratch_path(spark, "set-aside")
        ),
        output,
    )


@_command
def daily_usage(
    spark: SparkSession,
    day: dt.date,
    usage: str,
    output: str,
    max_files: int = MAX_FILES_PER_PARTITION,
) -> None:
    """Aggregate one day of usage by subscriber and category."""
    daily.run_daily_job(spark, day, usage, output, max_files)


@_command
def timeband_usage(
    spark: SparkSession,
    day: dt.date,
    events: str,
    categories: str,
    daily_table: str,
    output: str,
    match_level: bool = False,
) -> None:
    """Aggregate one day of usage by time band and include the daily totals."""
    timeband.run_timeband_job(
        spark, day, events, categories, daily_table, output, match_level
    )


@_command
def backfill(
    spark: SparkSession,
    usage: str,
    events: str,
    categories: str,
    output_dir: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Backfill both usage tables for all pending days."""
    job = Backfill(
        *_scan_paths(spark, usage, events, categories), output_dir, first_day, last_day
    )
    job.run(days_per_step)
    _show_report(job.report().sort("event_partition_date"))


@_command
def rerun_late_days(
    spark: SparkSession, usage: str, loaded_since: str, daily_table: str
) -> None:
    """Rebuild the daily table partitions affected by rows loaded since the given time."""
    feed = scan_parquet(spark, usage)
    print(
        *daily.publish_affected_days(
            feed, feed.filter(feed["loaded_at"] >= loaded_since), daily_table
        ),
        sep="\n",
    )


@_command
def land_events(spark: SparkSession, events: str, table: str, quarantine: str) -> None:
    """Cleanse raw events into a day-partitioned table."""
    landing.land_usage_events(scan_parquet(spark, events), table, quarantine)


@_command
def compact(
    spark: SparkSession,
    table: str,
    partition_by: str = "partition_date",
    max_files: int = MAX_FILES_PER_PARTITION,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the small files in each partition of a table."""
    _show_report(
        compact_table(spark, table, partition_by, max_files, target_file_bytes)
    )


@_command
def merge_monthly_usage(
    spark: SparkSession, delivery: int, usage: str, table: str, buckets: int = BUCKETS
) -> None:
    """Merge a numbered delivery of the daily feed into the monthly table."""
    merges.merge_monthly_usage(scan_parquet(spark, usage), delivery, table, buckets)


@_command
def merge_category_edits(
    spark: SparkSession, delivery: int, edits: str, table: str, quarantine: str
) -> None:
    """Merge a numbered batch of edits into the category master."""
    merges.merge_category_edits(scan_parquet(spark, edits), delivery, table, quarantine)


@_command
def rolling_reach(
    spark: SparkSession, usage: str, sketches: str, output: str, days: int = 7
) -> None:
    """Store audience sketches for the days in a feed, and estimate reach from all stored sketches."""
    write_table(
        reach.rolling_reach(
            reach.store_audience_sketches(scan_parquet(spark, usage), sketches), days
        ),
        output,
    )


@_command
def cluster_numbers(
    spark: SparkSession, usage: str, output_dir: str, count: int = 6, seed: int = 0
) -> None:
    """Cluster mobile numbers by their share of usage time in each top-level category."""
    assignments = clusters.subscriber_usage_clusters(
        scan_parquet(spark, usage), f"{output_dir}/centres", count, seed=seed
    )
    write_table(assignments, f"{output_dir}/numbers")


@_command
def predict_inactivity(
    spark: SparkSession, cutoff: dt.date, usage: str, output_dir: str
) -> None:
    """Predict which subscriptions will be inactive in the week after the cutoff date."""
    inactivity.run_inactivity_job(scan_parquet(spark, usage), cutoff, output_dir)


@_command
def recommend(
    spark: SparkSession, cutoff: dt.date, usage: str, output: str, count: int = 5
) -> None:
    """Recommend categories that each mobile number has not used as of the cutoff date."""
    write_table(
        recommendations.recommend_categories(scan_parquet(spark, usage), cutoff, count),
        output,
    )


@_command
def product_sales(
    spark: SparkSession,
    detail: str,
    promotion: str,
    output: str,
    count_once: bool = False,
) -> None:
    """Write line-matched net sales per location, day and product."""
    write_table(
        net_sales.net_sales_by_product(
            *_scan_paths(spark, detail, promotion), count_once
        ),
        output,
    )


@_command
def location_sales(
    spark: SparkSession, detail: str, promotion: str, output: str
) -> None:
    """Report product-matched net sales per location and day."""
    write_table(
        net_sales.net_sales_by_location_day(*_scan_paths(spark, detail, promotion)),
        output,
    )


@_command
def validate_sales(
    spark: SparkSession, detail: str, promotion: str, output_dir: str
) -> None:
    """Validate the retail feeds, writing typed tables and quarantining invalid rows."""
    validate_sales_feeds(*_scan_paths(spark, detail, promotion), output_dir)


@_command
def merge_sales(
    spark: SparkSession,
    delivery: int,
    detail: str,
    promotion: str,
    table: str,
    quarantine: str,
    buckets: int = BUCKETS,
) -> None:
    """Merge a numbered delivery of the retail feeds into net sales per product."""
    upsert.merge_sales(
        *_scan_paths(spark, detail, promotion), delivery, table, quarantine, buckets
    )


@_command
def forecast_sales(
    spark: SparkSession, cutoff: dt.date, detail: str, promotion: str, output_dir: str
) -> None:
    """Forecast each location's net sales for the week after the cutoff date."""
    forecast.run_forecast_job(
        *_scan_paths(spark, detail, promotion), cutoff, output_dir
    )


@_command
def list_tables(spark: SparkSession, source: str, output: str) -> None:
    """List the tables in a set of SQLite files."""
    exports.list_source_tables(open_files(spark, source), output)


@_command
def ingest_sqlite(
    spark: SparkSession, source: str, table: str, output: str, schema: str | None = None
) -> None:
    """Ingest one table from SQLite files, using the given schema (e.g. 'id bigint, name string') or the declared one."""
    exports.ingest_sqlite(open_files(spark, source), table, schema, output)


@_command
def csv_schema(spark: SparkSession, source: str, output: str) -> None:
    """Infer a common schema for a set of CSV files."""
    write_table(
        infer_csv_schema(
            exports.filter_by_extension(open_files(spark, source), ".csv")
        ),
        output,
    )


@_command
def ingest_csv(
    spark: SparkSession, source: str, output: str, schema: str | None = None
) -> None:
    """Ingest CSV files, using the given schema (e.g. 'id bigint, name string') or an inferred one."""
    exports.ingest_csv(open_files(spark, source), schema, output)


@_command
def preview_tables(
    spark: SparkSession, source: str, output: str, rows: int = 5
) -> None:
    """Write the columns, row count and sample rows of every SQLite table and CSV file."""
    exports.preview_source_tables(open_files(spark, source), output, rows)


@_command
def ingest_large_csv(spark: SparkSession, path: str, output: str) -> None:
    """Ingest a CSV file too large for one task, or a directory of such files, with inferred types."""
    exports.ingest_large_csv(
        exports.filter_by_extension(open_pieces(spark, path), ".csv"), output
    )


@_command
def ingest_large_sqlite(
    spark: SparkSession, path: str, table: str, schema: str, output: str
) -> None:
    """Ingest a table from an SQLite file too large for one task, or from a directory of such files."""
    exports.ingest_large_sqlite(spark, path, table, schema, output)


@_command
def catalogue_images(spark: SparkSession, source: str, output: str) -> None:
    """List image files with their labels and sizes, flagging invalid files."""
    write_table(catalogue.scan_image_folder(open_files(spark, source)), output)


@_command
def extract_features(
    spark: SparkSession,
    source: str,
    network: str,
    output: str,
    name: str = "classifier",
) -> None:
    """Extract and store image features. The network is an .onnx file or a model table containing the named model."""
    extracted = features.extract_features(
        open_files(spark, source), *_load_network(spark, network, name)
    )
    features.store_results(extracted, output)


@_command
def train_images(
    spark: SparkSession,
    source: str,
    network: str,
    models: str,
    base_name: str = "cnn_best",
    name: str = "classifier",
    seed: int = 0,
    epochs: int = training.Training.epochs,
    views: int = training.Training.views,
) -> None:
    """Train a classifier from class folders. The network is an .onnx file, or a model table with the base model."""
    backbone, img_size = _load_network(spark, network, base_name)
    config = training.Training(models, seed, name, img_size, epochs, views=views)
    _show_report(
        training.train_image_classifier(open_files(spark, source), backbone, config)
    )


@_command
def classify_images(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    name: str = "classifier",
    onnx: str | None = None,
) -> None:
    """Predict a class for every image file. A model trained on an ONNX network requires the same ONNX file."""
    model = load_model(scan_models(spark, models), name)
    network = load_onnx_network(spark, onnx) if onnx else None
    write_table(
        features.classify_images(open_files(spark, source), model, network), output
    )


@_command
def tune_head(
    spark: SparkSession,
    items: str,
    models: str,
    name: str = "head",
    width: int = head_training.FEATURE_WIDTH,
) -> None:
    """Tune a linear head's regularization strength on cached features and save the best model."""
    _show_report(
        head_training.tune_head_penalty(
            scan_parquet(spark, items), models, name, width=width
        )
    )


@_command
def stream_daily_usage(
    spark: SparkSession,
    inbox: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> None:
    """Incrementally update daily usage per category from a file stream."""
    usage = read_feed_stream(spark, inbox, "app_usage_daily", files_per_batch)
    await_streams(usage_streams.start_daily_usage(usage, table, interval, buckets))


@_command
def stream_timeband_usage(
    spark: SparkSession,
    inbox: str,
    categories: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> None:
    """Incrementally update usage per time band from an event stream."""
    events = read_feed_stream(spark, inbox, "usage_events", files_per_batch)
    await_streams(
        usage_streams.start_timeband_usage(
            events, scan_parquet(spark, categories), table, interval, buckets
        )
    )


@_command
def stream_unique_events(
    spark: SparkSession,
    inbox: str,
    table: str,
    side_table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Deduplicate an event stream and write it to a table."""
    events = read_feed_stream(spark, inbox, "usage_events", files_per_batch)
    await_streams(
        event_streams.start_deduplication(events, table, side_table, interval)
    )


@_command
def stream_hourly_traffic(
    spark: SparkSession,
    inbox: str,
    table: str,
    side_table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update hourly traffic per app from an event stream."""
    events = read_feed_stream(spark, inbox, "usage_events", files_per_batch)
    await_streams(
        event_streams.start_hourly_traffic(events, table, side_table, interval)
    )


@_command
def stream_volume_alerts(
    spark: SparkSession,
    inbox: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> None:
    """Raise an alert when a mobile number's daily volume reaches a data allowance."""
    events = read_feed_stream(spark, inbox, "usage_events", files_per_batch)
    await_streams(
        event_streams.start_volume_alerts(events, table, interval, buckets=buckets)
    )


@_command
def stream_net_sales(
    spark: SparkSession,
    detail_inbox: str,
    promotion_inbox: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> None:
    """Incrementally update net sales per location and day from file streams."""
    inboxes = zip((detail_inbox, promotion_inbox), AMOUNT_COLUMNS)
    feeds = [
        read_feed_stream(spark, inbox, feed, files_per_batch) for inbox, feed in inboxes
    ]
    await_streams(sales_streams.start_net_sales(*feeds, table, interval, buckets))


@_command
def stream_promotion_matches(
    spark: SparkSession,
    detail_inbox: str,
    promotion_inbox: str,
    table: str,
    side_table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    salts: int = sales_streams.SALT_BUCKETS,
    settle: bool = False,
) -> None:
    """Join the sales and promotion streams. --settle flushes all pending sales and cannot be undone."""
    inboxes = zip((detail_inbox, promotion_inbox), AMOUNT_COLUMNS)
    feeds = [
        read_feed_stream(spark, inbox, feed, files_per_batch) for inbox, feed in inboxes
    ]
    start_join = partial(
        sales_streams.start_promotion_matches, *feeds, table, side_table, salts=salts
    )
    await_streams(start_join(None if settle else interval))
    if settle:
        sales_streams.advance_match_watermark(spark, table)
        await_streams(start_join())


@_command
def stream_classify_images(
    spark: SparkSession,
    inbox: str,
    models: str,
    table: str,
    name: str = "classifier",
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Classify images from a stream of file records."""
    model = load_model(scan_models(spark, models), name)
    files = read_feed_stream(spark, inbox, "image_files", files_per_batch)
    await_streams(image_streams.start_classification(files, model, table, interval))
