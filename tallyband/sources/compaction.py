"""Small-file compaction for partitioned Parquet tables.

Each run writes compacted files to ``_compaction/<run>/staged`` under the table path and validates their row counts.
For each partition, it then moves the old directory to ``_compaction/<run>/replaced`` and the staged one into place.
Nothing is deleted: replaced files are hidden from readers and remain until the table owner removes them. If a run is
interrupted between the two moves, the next run completes the swap first. Ingestion should be paused during
compaction; a partition is skipped if its file count has changed by the time of the swap.
"""

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays
from pyspark.sql.types import StructType

from tallyband.functions.keys import bucket_by_row_position
from tallyband.sources.folders import Folder
from tallyband.sources.literal import create_literal_df
from tallyband.sources.parquet import MAX_FILES_PER_PARTITION

TARGET_FILE_BYTES = 128 * 1024 * 1024
WORK_FOLDER = "_compaction"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compact_table(
    spark: SparkSession,
    path: str,
    partition_by: str,
    max_files: int = MAX_FILES_PER_PARTITION,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with too many files, and return each partition's row count and before/after file counts."""
    if max_files < 1 or target_file_bytes < 1:
        raise ValueError("the file cap and the target file size must be positive")
    table_dir = Folder(spark, path)
    _recover_interrupted_runs(table_dir)
    partition_dirs = {
        _parse_partition_value(name): name
        for name in table_dir.entries()
        if name.startswith(f"{partition_by}=")
    }
    report_schema = (
        f"`{partition_by}` string, row_count bigint, files_before int, files_after int"
    )
    if not partition_dirs:
        return create_literal_df(spark, [], report_schema)
    files_before = {
        value: table_dir.count(name) for value, name in partition_dirs.items()
    }

    # Merge schemas to keep every file's columns, and read partition values as strings to avoid type inference.
    schema = (
        spark.read.option("mergeSchema", True).parquet(path).drop(partition_by).schema
    )
    reader = spark.read.schema(StructType(list(schema)).add(partition_by, "string"))
    source = reader.parquet(path)
    row_counts, sizes = _get_partition_stats(source, partition_by)
    target_files = {
        value: min(max_files, math.ceil(size / target_file_bytes))
        for value, size in sizes.items()
    }
    plan = {
        value: num_files
        for value, num_files in target_files.items()
        if num_files < files_before.get(value, 0)
    }

    if plan:
        run_dir = f"{WORK_FOLDER}/{uuid.uuid4().hex}"
        _write_staged(source, partition_by, plan, f"{table_dir.path}/{run_dir}/staged")
        staged_row_counts, _ = _get_partition_stats(
            reader.parquet(f"{table_dir.path}/{run_dir}/staged"), partition_by
        )
        if staged_row_counts != {value: row_counts[value] for value in plan}:
            raise RuntimeError(
                f"the compacted copy of {path} has other row counts; the table is unchanged"
            )
        for value in plan:
            if table_dir.count(partition_dirs[value]) == files_before[value]:
                table_dir.move(
                    partition_dirs[value], f"{run_dir}/replaced/{partition_dirs[value]}"
                )
                _move_into_place(table_dir, run_dir, partition_dirs[value])

    report = [
        (value, row_counts.get(value, 0), files_before[value], table_dir.count(name))
        for value, name in partition_dirs.items()
    ]
    return create_literal_df(spark, report, report_schema)


def _parse_partition_value(dir_name: str) -> str | None:
    value = dir_name.partition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)


def _get_partition_stats(df: DataFrame, partition_by: str) -> tuple[dict, dict]:
    """Return the row counts and byte sizes per partition, without decoding any data columns."""
    file_stats = df.groupBy(
        partition_by, "_metadata.file_name", "_metadata.file_size"
    ).count()
    totals = (
        file_stats.groupBy(partition_by)
        .agg(F.sum("count"), F.sum("file_size"))
        .collect()
    )
    return {value: row_count for value, row_count, _ in totals}, {
        value: size for value, _, size in totals
    }


def _write_staged(
    source: DataFrame, partition_by: str, plan: dict[str | None, int], path: str
) -> None:
    """Write each partition in ``plan`` to the staging path, using at most its target number of files."""
    partition_value = coalesce(col(partition_by), lit(NULL_PARTITION))
    planned_values = [NULL_PARTITION if value is None else value for value in plan]
    num_files = map_from_arrays(lit(planned_values), lit(list(plan.values())))[
        partition_value
    ]
    bucketed_df = source.withColumn("_slot", bucket_by_row_position(num_files)).filter(
        partition_value.isin(planned_values)
    )
    repartitioned_df = bucketed_df.repartition(partition_by, "_slot").drop("_slot")
    repartitioned_df.write.option("maxRecordsPerFile", 0).partitionBy(
        partition_by
    ).parquet(path)


def _move_into_place(table_dir: Folder, run_dir: str, partition: str) -> None:
    staged_dir = f"{run_dir}/staged/{partition}"
    if not table_dir.exists(partition):
        table_dir.move(staged_dir, partition)
        return
    # Another writer recreated the partition directory after its old files were moved out.
    for name in table_dir.entries(staged_dir):
        table_dir.move(f"{staged_dir}/{name}", f"{partition}/{name}")


def _recover_interrupted_runs(table_dir: Folder) -> None:
    for run_id in table_dir.entries(WORK_FOLDER):
        run_dir = f"{WORK_FOLDER}/{run_id}"
        for partition in table_dir.entries(f"{run_dir}/staged"):
            if table_dir.exists(f"{run_dir}/replaced/{partition}"):
                _move_into_place(table_dir, run_dir, partition)
