"""File source and sink helpers for Structured Streaming."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyband.operators.sizing import estimate_tasks
from tallyband.session import STATE_STORE_PACKAGE
from tallyband.sources.folders import Folder
from tallyband.sources.incremental import DELIVERY, IncrementalTable
from tallyband.sources.parquet import replace_partitions
from tallyband.sources.tables import FEED_SCHEMAS
from tallyband.workspace import checkpoint

# Seconds added to every watermark delay, because Spark drops rows that fall exactly on the watermark.
WATERMARK_MARGIN = 1

# Without a limit, a backlog would be processed as a single micro-batch.
FILES_PER_BATCH = 1000

# Defaults for feeds that need more than one task per core. Explicit session settings take precedence.
LARGE_FEED_SETTINGS = {
    # Map-side deduplication holds every distinct row of a task's split in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Keep state on disk, with one memory limit shared by all state stores on an executor.
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def create_stream_session(*backlog: DataFrame) -> SparkSession:
    """Return a copy of the session tuned for streaming the data volume of the ``backlog`` tables.

    A streaming query permanently keeps one state store per shuffle partition, and these are never split or
    coalesced. The partition count is therefore derived from the size of the feeds.
    """
    spark = backlog[0].sparkSession
    num_tasks = estimate_tasks(*backlog)
    cores = spark.sparkContext.defaultParallelism
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", max(num_tasks, cores))
    if num_tasks > cores:
        for key, value in LARGE_FEED_SETTINGS.items():
            stream_session.conf.set(key, spark.conf.get(key, value))
    return stream_session


def read_feed_stream(
    spark: SparkSession,
    input_dir: str,
    feed: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, oldest first, using the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(input_dir)


def _start_query(
    writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the table directory, since their batch IDs must stay in sync."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{table_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_to_table(
    df: DataFrame, table_path: str, interval: str | None
) -> StreamingQuery:
    """Append finalised rows to a table using Spark's file sink, which commits each micro-batch exactly once."""
    return _start_query(
        df.writeStream.format("parquet").option("path", table_path),
        table_path,
        interval,
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    table_path: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, since batches can be replayed."""
    return _start_query(
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        table_path,
        interval,
    )


def write_batch(
    df: DataFrame, table_path: str, batch_id: int, *partition_by: str
) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is replayed."""
    replace_partitions(
        df.withColumn(DELIVERY, lit(batch_id)), table_path, *partition_by, DELIVERY
    )


def merge_into(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: IncrementalTable,
    interval: str | None,
) -> StreamingQuery:
    """Aggregate each micro-batch and upsert the subtotals into ``table``, using the batch ID to skip replays."""
    return for_each_batch(
        df,
        lambda batch_df, batch_id: table.merge(aggregate(batch_df), batch_id),
        table.path,
        interval,
    )


def append_with_side_table(
    results_df: DataFrame,
    inputs_df: DataFrame,
    table_path: str,
    side_path: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Append the results of a watermarked stream to a table, and its rejected and late rows to a side table.

    ``inputs_df`` contains every input row, with its watermarked ``time`` and an optional rejection ``reason``. Inputs
    and results share micro-batches, so rows dropped by the watermark can be identified and saved as ``out_of_order``.
    """
    combined_df = results_df.select(struct("*").alias("result")).unionByName(
        inputs_df.select(struct("*").alias("input")), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = unix_micros("input.time") <= 1000 * _read_late_event_watermark(
            batch_df.sparkSession, table_path, batch_id
        )
        reason = coalesce("input.reason", when(is_late, "out_of_order"))
        output_df = checkpoint(
            batch_df.filter(col("result").isNotNull() | reason.isNotNull())
        )
        write_batch(
            output_df.filter(col("result").isNotNull()).select("result.*"),
            table_path,
            batch_id,
        )
        rejected_input = (
            col("input").withField("reason", reason).dropFields("time").alias("input")
        )
        write_batch(
            output_df.filter(reason.isNotNull())
            .select(rejected_input)
            .select("input.*"),
            side_path,
            batch_id,
        )

    return for_each_batch(combined_df, process_batch, table_path, interval, mode)


def _read_late_event_watermark(
    spark: SparkSession, table_path: str, batch_id: int
) -> int:
    """Return a batch's late-event cutoff in epoch milliseconds, which is the previous batch's checkpointed watermark."""
    if batch_id == 0:
        return 0
    offset_log = Folder(spark, table_path).read_text(
        f"_checkpoint/offsets/{batch_id - 1}"
    )
    return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
