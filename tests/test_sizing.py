"""Tests that task count, not task size, grows with the input, and that wide rows are not shuffled unnecessarily."""

import uuid
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyband.operators.sizing import estimate_tasks
from tallyband.plans.catalog import QUERIES
from tallyband.plans.usage.backfill import Backfill
from tallyband.sources.incremental import IncrementalTable, RunningTotals
from tallyband.sources.tables import load_table, load_tables
from tallyband.streaming.arrivals import create_stream_session
from tallyband.workspace import materialize
from tests.comparing import collect_sorted_rows

ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NUM_KEYS = 400_000


def get_max_partition_row_count(df: DataFrame) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "sum_timeband_usage",
        "join_daily_totals",
        "sum_daily_usage",
        "timeband_share_of_day",
    ],
)
def test_partition_size_stays_bounded_with_10x_input(
    spark, small_dir, medium_dir, set_conf, name
):
    set_conf(ADVISORY_SIZE_KEY, "128k")
    small, large = (
        get_max_partition_row_count(QUERIES[name](spark, path))
        for path in (small_dir, medium_dir)
    )
    assert large < 2 * small


def test_unknown_input_size_falls_back_to_shuffle_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 7)
    assert (
        estimate_tasks(spark.createDataFrame(spark.sparkContext.emptyRDD(), "n int"))
        == 7
    )


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jsc, tracker = sc._jsc.sc(), sc.statusTracker()
    jsc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in jsc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        jsc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stages
        if tracker.getStageInfo(n)
    )


@pytest.fixture
def table(out) -> IncrementalTable:
    totals = RunningTotals(
        out,
        "day",
        "key",
        lambda df: df.groupBy("day", "key").agg(F.sum("n").alias("n")),
    )
    return IncrementalTable(totals, "day string, key bigint, n bigint")


@pytest.fixture
def delivery(spark) -> DataFrame:
    return spark.range(NUM_KEYS).selectExpr(
        "if(id % 2 = 0, 'a', NULL) AS day", "nullif(id, 7) AS key", "1L AS n"
    )


def test_large_merge_shuffles_rows_once(spark, table, delivery):
    table.merge(delivery, 1)
    totals = []
    num_shuffled = count_shuffled_rows(
        spark, lambda: table.totals.add(delivery, 2, lambda _, df: totals.append(df))
    )
    assert 2 * NUM_KEYS <= num_shuffled < 2.01 * NUM_KEYS
    assert collect_sorted_rows(totals[0].groupBy("n").count()) == [(2, NUM_KEYS)]


def test_backfill_writes_tables_without_extra_shuffle(spark, small_dir, out):
    job = Backfill(
        *load_tables(
            spark, small_dir, "app_usage_daily", "usage_events", "app_categories"
        ),
        out,
    )
    daily, timeband = (
        count_shuffled_rows(spark, lambda: job.run(days_per_step=100, max_steps=1))
        for _ in range(2)
    )
    assert 0 < daily < job.table("daily").count()
    assert 0 < timeband < 2 * job.events.count() + job.table("daily").count()


def test_totals_are_published_without_extra_shuffle(spark, table, delivery):
    assert (
        NUM_KEYS
        <= count_shuffled_rows(spark, lambda: table.merge(delivery, 1))
        < 1.01 * NUM_KEYS
    )
    assert collect_sorted_rows(table.read(spark).groupBy("n").count()) == [
        (1, NUM_KEYS)
    ]


def test_state_store_partitions_scale_with_feed_size(
    spark, small_dir, medium_dir, set_conf
):
    set_conf(ADVISORY_SIZE_KEY, "128k")
    conf_before = spark.conf.getAll
    small, large = (
        create_stream_session(load_table(spark, path, "usage_events"))
        for path in (small_dir, medium_dir)
    )
    assert int(large.conf.get("spark.sql.shuffle.partitions")) > 5 * int(
        small.conf.get("spark.sql.shuffle.partitions")
    )
    assert (
        large.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage")
        == "true"
    )
    assert spark.conf.getAll == conf_before


def test_arrow_batch_size_is_bounded_for_long_strings(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"bytes": [batch.nbytes], "rows": [batch.num_rows]})
            for batch in batches
        )

    text_df = spark.range(0, 400, 1, 1).selectExpr(
        "concat(id, repeat('x', 50000)) AS text"
    )
    sizes_df = materialize(
        text_df.mapInArrow(measure_batches, "bytes long, rows long"), "sizes"
    )
    max_batch_bytes, total_rows = sizes_df.agg(F.max("bytes"), F.sum("rows")).first()
    assert max_batch_bytes < 3_000_000 and total_rows == 400
