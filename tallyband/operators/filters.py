"""Row filters designed for Parquet predicate pushdown."""

import datetime as dt
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyband.functions.dates import parse_day


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_positive(columns: Iterable[str]) -> Column:
    """Build a predicate that checks all ``columns`` are positive. Nulls evaluate to false."""
    return all_of(col(name).isNotNull() & (col(name) > 0) for name in columns)


def all_present(columns: Iterable[str]) -> Column:
    """Build a predicate that checks all ``columns`` are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def filter_positive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all ``columns`` are positive."""
    return df.filter(all_positive(columns))


def filter_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null."""
    return df.filter(all_present(columns))


def filter_castable(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Keep rows where ``column`` is non-null and can be cast to ``data_type``."""
    return df.filter(col(column).try_cast(data_type).isNotNull())


def filter_day_prefix(df: DataFrame, column: str, *days: str | dt.date) -> DataFrame:
    """Keep rows where ``column`` starts with one of ``days``, formatted as ``yyyyMMdd``."""
    prefixes = sorted(parse_day(day).isoformat().replace("-", "") for day in days)
    value = col(column)
    if len(prefixes) == 1:
        return df.filter(value.startswith(prefixes[0]))
    # Substring predicates are not pushed down, so add a range predicate that lets the scan skip whole files.
    in_range = (value >= prefixes[0]) & (value < f"{int(prefixes[-1]) + 1:08d}")
    return df.filter(in_range & value.substr(1, 8).isin(prefixes))


def split_by_arrival(df: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split a feed into load batches by ``loaded_at``. Each of the ascending ``cutoffs`` starts a new batch."""
    cutoff_conditions = [
        col("loaded_at") >= lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs
    ]
    return [
        df.filter(started & ~ended)
        for started, ended in pairwise([lit(True), *cutoff_conditions, lit(False)])
    ]
