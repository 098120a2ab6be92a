"""Read and write Parquet tables. Writes overwrite only their target partitions, never a whole table."""

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from tallyband.functions.dates import parse_day
from tallyband.operators.columns import require_columns
from tallyband.operators.sizing import Shards
from tallyband.sources.folders import Folder

MAX_FILES_PER_PARTITION = 200

# Characters that Spark escapes in partition directory names, in addition to control characters.
PARTITION_ESCAPE_CHARS = "\"#%'*/:=?[\\]^{\x7f"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Called as writer(df, table_path, *partition_columns).
Writer = Callable[..., None]


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    partitions: Iterable[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory, optionally limited to ``partitions`` to avoid listing the others.

    Passing a ``schema`` skips footer reads during planning and preserves the declared type and position of
    partition columns.
    """
    partition_paths = [f"{path}/{name}" for name in partitions]
    reader, paths = (
        (spark.read.option("basePath", path), partition_paths)
        if partition_paths
        else (spark.read, [path])
    )
    if schema is None:
        return reader.parquet(*paths)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in struct_type.names]
    return reader.schema(struct_type).parquet(*paths).select(*quoted_columns)


def scan_day_partition(
    spark: SparkSession, path: str, day: str | dt.date, column: str
) -> DataFrame:
    """Read one day of a table. If that day has its own partition, other partitions are not listed."""
    iso_date = parse_day(day).isoformat()
    partition = f"{column}={iso_date}"
    df = scan_parquet(
        spark,
        path,
        partitions=[partition] if Folder(spark, path).exists(partition) else [],
    )
    return require_columns(df, path, {column: "day"}).filter(col(column) == iso_date)


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` if its splits would leave cores idle. Use before expensive per-row work.

    Counts the rows in each split, without reading any columns, because a file with a single row group can have
    many splits of which only one is non-empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    split_counts_df = (
        df.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    max_split_rows, total_rows = split_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return (
        df.repartition(cores, key)
        if total_rows and max_split_rows * cores >= 2 * total_rows
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return scan_parquet(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, writing one file per task and partition."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=0
    )
    writer.partitionBy(*by).parquet(path)


def write_partitioned(df: DataFrame, path: str, *by: str) -> None:
    """Rebalance and overwrite the partitions present in ``df``: one file for small ones, many tasks for large ones."""
    replace_partitions(df.hint("rebalance", *by), path, *by)


def write_capped(
    df: DataFrame,
    path: str,
    by: str,
    max_files: int = MAX_FILES_PER_PARTITION,
    shards: Shards | None = None,
) -> None:
    """Overwrite the partitions present in ``df``, writing at most ``max_files`` files per partition.

    Rows are hashed into ``max_files`` buckets per partition. ``coalesce`` would also reduce upstream parallelism and
    force all partitions to share the same few write tasks. If ``shards`` already satisfies the limit, its layout is
    used instead.
    """
    if max_files < 1:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    if (
        shards
        and shards.partition_by == by
        and min(shards.count, shards.tasks) <= max_files
    ):
        replace_partitions(shards.deal(df), path, by)
    else:
        replace_partitions(
            df.repartition(col(by), pmod(xxhash64(*df.columns), lit(max_files))),
            path,
            by,
        )


def partition_folder(column: str, value: object) -> str:
    """Return the escaped ``column=value`` directory name that Spark uses for a partition."""
    text = NULL_PARTITION if value in (None, "") else str(value)
    escaped = (
        f"%{ord(char):02X}" if char in PARTITION_ESCAPE_CHARS or char < " " else char
        for char in text
    )
    return f"{column}={''.join(escaped)}"


def overwrite_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Iterable[dt.date | str | None],
    writer: Writer | None = None,
) -> DataFrame:
    """Overwrite the partitions for ``values`` with ``df`` and read them back.

    Dynamic overwrite skips partitions with no new rows, so each of those is overwritten with a single empty file.
    Multi-partition writes are rebalanced by partition first, unless a custom ``writer`` is given.
    """
    table_dir = Folder(df.sparkSession, path)
    files_before = {
        name: table_dir.entries(name)
        for name in (partition_folder(column, value) for value in values)
    }
    (writer or (write_partitioned if len(files_before) > 1 else replace_partitions))(
        df, path, column
    )
    for partition, files in files_before.items():
        if table_dir.entries(partition) == files:
            df.drop(column).limit(0).write.mode("overwrite").parquet(
                f"{table_dir.path}/{partition}"
            )
    return (
        scan_parquet(df.sparkSession, path, df.schema, files_before)
        if files_before
        else df.limit(0)
    )
