"""Tests for partitioned writes, compaction, incremental tables, temp views and the shared scratch directory."""

import datetime as dt
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyband import workspace
from tallyband.sources import compaction, incremental, parquet
from tallyband.sources.literal import create_literal_df
from tallyband.sources.views import sql_over_views
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import list_parquet_files_by_partition, save

SCHEMA = "day string, n bigint"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_arguments):
    raise SimulatedCrash


def test_partitioned_write_overwrites_only_affected_partitions(spark, out):
    parquet.write_partitioned(
        create_literal_df(spark, [("007", 1), ("8", 2)], SCHEMA), out, "day"
    )
    parquet.write_partitioned(create_literal_df(spark, [("8", 3)], SCHEMA), out, "day")
    assert_same_rows(parquet.scan_parquet(spark, out, SCHEMA), [("007", 1), ("8", 3)])


def test_write_table_fails_if_table_exists(spark, out):
    parquet.write_table(spark.range(3), f"{out}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        parquet.write_table(spark.range(1), f"{out}/table")


def test_capped_write_respects_max_files_per_partition(spark, out, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.files.maxRecordsPerFile", 10)
    parquet.write_capped(
        spark.range(0, 600, 1, 12).withColumn("day", col("id") % 2),
        out,
        "day",
        max_files=3,
    )
    assert all(
        1 < len(files) <= 3 for files in list_parquet_files_by_partition(out).values()
    )
    assert spark.read.parquet(out).count() == 600


def test_capped_write_file_count_is_independent_of_input_partitions(spark, out):
    parquet.write_capped(
        spark.range(0, 600, 1, 8).withColumn("day", col("id") % 10), out, "day"
    )
    assert [len(files) for files in list_parquet_files_by_partition(out).values()] == [
        1
    ] * 10


def test_overwrite_clears_partition_with_no_input_rows(spark, out):
    days = [dt.date(2025, 10, n) for n in (1, 2, 3)]
    parquet.overwrite_partitions(
        create_literal_df(spark, [(str(day), 1) for day in days], SCHEMA),
        out,
        "day",
        days,
    )
    parquet.overwrite_partitions(
        create_literal_df(spark, [("2025-10-02", 2)], SCHEMA), out, "day", days[:2]
    )
    assert_same_rows(
        parquet.scan_parquet(spark, out, SCHEMA), [("2025-10-02", 2), ("2025-10-03", 1)]
    )


def deliver(spark, path: str, rows: list[tuple]) -> list[tuple]:
    create_literal_df(spark, rows, SCHEMA).coalesce(1).write.mode("append").partitionBy(
        "day"
    ).parquet(path)
    return rows


@pytest.fixture
def small_files(spark, out) -> list[tuple]:
    """Write four identical batches with edge-case partition values, plus one single-file partition; return all rows."""
    rows = [
        (day, n) for day in ("2025-10-01", "007", "a/b=c%}", None) for n in range(20)
    ]
    return sum(
        (deliver(spark, out, rows) for _ in range(4)),
        deliver(spark, out, [("single", 0)]),
    )


def test_compaction_merges_files_and_preserves_rows(spark, out, small_files):
    files_before = list_parquet_files_by_partition(out)["single"]
    report = compaction.compact_table(spark, out, "day")
    assert_same_rows(
        report,
        [
            ("single", 1, 1, 1),
            *[(day, 80, 4, 1) for day in ("2025-10-01", "007", "a/b=c%}", None)],
        ],
    )
    assert_same_rows(parquet.scan_parquet(spark, out, SCHEMA), small_files)
    assert list_parquet_files_by_partition(out)["single"] == files_before


def test_compaction_respects_max_files_and_never_increases_file_count(
    spark, out, small_files, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    files_before = list_parquet_files_by_partition(out)
    compaction.compact_table(spark, out, "day", target_file_bytes=1)
    assert list_parquet_files_by_partition(out) == files_before
    compaction.compact_table(spark, out, "day", max_files=2, target_file_bytes=1)
    assert max(map(len, list_parquet_files_by_partition(out).values())) == 2
    assert_same_rows(parquet.scan_parquet(spark, out, SCHEMA), small_files)


@pytest.mark.parametrize("late_rows", [[], [("007", 99)]])
def test_compaction_recovers_from_crash_during_swap(
    spark, out, small_files, monkeypatch, late_rows
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(compaction, "_move_into_place", stop)
        compaction.compact_table(spark, out, "day")
    deliver(spark, out, late_rows)
    compaction.compact_table(spark, out, "day")
    assert_same_rows(parquet.scan_parquet(spark, out, SCHEMA), small_files + late_rows)


def test_compaction_aborts_on_row_count_mismatch(spark, out, small_files, monkeypatch):
    files_before = list_parquet_files_by_partition(out)
    write = compaction._write_staged
    monkeypatch.setattr(
        compaction, "_write_staged", lambda df, *args: write(df.where("n > 0"), *args)
    )
    with pytest.raises(RuntimeError, match="row counts"):
        compaction.compact_table(spark, out, "day")
    assert list_parquet_files_by_partition(out) == files_before


def test_compaction_skips_partition_with_concurrent_append(
    spark, out, small_files, monkeypatch
):
    write = compaction._write_staged
    monkeypatch.setattr(
        compaction,
        "_write_staged",
        lambda *args: (write(*args), deliver(spark, out, [("007", 99)])),
    )
    compaction.compact_table(spark, out, "day")
    assert len(list_parquet_files_by_partition(out)["007"]) == 5
    assert_same_rows(
        parquet.scan_parquet(spark, out, SCHEMA), [*small_files, ("007", 99)]
    )


@pytest.fixture
def sums(spark, out) -> incremental.IncrementalTable:
    totals = incremental.RunningTotals(
        out, "day", "day", lambda df: df.groupBy("day").agg(F.sum("n").alias("n"))
    )
    table = incremental.IncrementalTable(totals, SCHEMA)
    assert table.merge(
        create_literal_df(spark, [("a", 1), ("b", 2), (None, 4)], SCHEMA), 1
    )
    return table


def test_merge_upserts_rows_and_preserves_other_partitions(spark, sums):
    files_before = list_parquet_files_by_partition(sums.path)["a"]
    batch_df = create_literal_df(spark, [("b", 10), ("c", 20), (None, 40)], SCHEMA)
    assert [
        sums.merge(batch_df, 2),
        sums.merge(batch_df, 2),
        sums.merge(batch_df.limit(0), 3),
    ] == [True, False, True]
    assert_same_rows(sums.read(spark), [("a", 1), ("b", 12), ("c", 20), (None, 44)])
    assert list_parquet_files_by_partition(sums.path)["a"] == files_before
    assert sums.merged(spark).finished() == ["1", "2", "3"]


@pytest.mark.parametrize(
    "step", ["incremental.write_partitioned", "folders.Ledger.record"]
)
def test_merge_can_be_retried_after_crash(spark, sums, monkeypatch, step):
    batch_df = create_literal_df(spark, [("b", 10)], SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(f"tallyband.sources.{step}", stop)
        sums.merge(batch_df, 2)
    assert sums.merge(create_literal_df(spark, [("b", 100)], SCHEMA), 3) and sums.merge(
        batch_df, 2
    )
    assert_same_rows(sums.read(spark), [("a", 1), ("b", 112), (None, 4)])


def test_files_read_per_merge_do_not_grow_with_batch_count(spark, out):
    def aggregate(df):
        files_read.append(len(df.inputFiles()))
        return df.groupBy("day", "key").agg(F.sum("n").alias("n"))

    schema = "day string, key int, n bigint"
    files_read = []
    table = incremental.IncrementalTable(
        incremental.RunningTotals(out, "day", "key", aggregate, buckets=4), schema
    )
    table.merge(
        create_literal_df(spark, [("a", key, 1) for key in range(40)], schema), 1
    )
    files_before = set(list_parquet_files_by_partition(out)["a"])
    for batch_id in range(2, 31):
        table.merge(create_literal_df(spark, [("a", 0, 1)], schema), batch_id)
    assert (
        files_read[-1] == files_read[2] == 1
        and len(files_before & set(list_parquet_files_by_partition(out)["a"])) == 3
    )
    assert len(list_parquet_files_by_partition(f"{out}/_totals")["a"]) == 5
    assert_same_rows(
        table.read(spark), [("a", key, 1 if key else 30) for key in range(40)]
    )
    with pytest.raises(ValueError, match="8 buckets"):
        incremental.RunningTotals(out, "day", "key", aggregate, buckets=8).add(
            table.read(spark), 31, stop
        )


def test_single_row_group_file_is_repartitioned_to_default_parallelism(
    spark, out, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    df = spark.read.parquet(save(spark.range(5000), f"{out}/numbers.parquet"))
    partition_ids_df = (
        parquet.repartition_for_parallelism(df, "id")
        .select(spark_partition_id())
        .distinct()
    )
    assert (
        df.rdd.getNumPartitions()
        > partition_ids_df.count()
        == spark.sparkContext.defaultParallelism
    )


def test_sql_over_views_preserves_session_views_and_cache(spark):
    spark.range(7).createOrReplaceTempView("Detail")
    with workspace.cached(spark.range(2)) as cached_df:
        statement = "WITH both AS (FROM Detail UNION ALL FROM statement) SELECT count(*), '{braces}' FROM both"
        result_df = sql_over_views(
            spark, statement, Detail=spark.range(3), statement=cached_df
        )
        assert cached_df.storageLevel.useMemory
    assert collect_sorted_rows(result_df) == [(5, "{braces}")]
    assert spark.table("Detail").count() == 7 and not spark.catalog.tableExists(
        "statement"
    )
    spark.catalog.dropTempView("Detail")


def test_sql_over_views_accepts_pandas_dataframe(spark):
    views = {
        "ids": spark.range(3),
        "names": pd.DataFrame({"id": [1, 7], "name": ["one", "seven"]}),
    }
    assert collect_sorted_rows(
        sql_over_views(spark, "SELECT * FROM ids JOIN names USING (id)", **views)
    ) == [(1, "one")]


def test_materialize_writes_to_checkpoint_dir(spark, out, set_conf):
    workspace.shared_folder(spark)
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf("spark.checkpoint.dir", out)
    assert all(
        out in path
        for path in workspace.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
