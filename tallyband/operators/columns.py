"""Helpers for schema validation, column projection, unions and unpivoting."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

# Accepted Spark data types for each kind of required column.
COLUMN_KINDS = {
    "text": (StringType,),
    "integer": (IntegralType,),
    "key": (StringType, IntegralType),
    "day": (StringType, DateType),
    "amount": (StringType, NumericType),
    "bytes": (BinaryType,),
    "scalar": (AtomicType,),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(
    df: DataFrame, table_name: str, expected_kinds: Mapping[str, str]
) -> DataFrame:
    """Validate ``df`` against ``expected_kinds`` and return it, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} is {actual_types[name].simpleString()}, not {kind}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, kind in expected_kinds.items()
        if not isinstance(actual_types.get(name), COLUMN_KINDS[kind])
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df


def cast_to_string(df: DataFrame, *columns: str) -> DataFrame:
    """Cast ``columns`` to string, skipping those that are already strings."""
    casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if name in columns and dtype != "string"
    }
    return df.withColumns(casts) if casts else df


def project_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using ``aliases``, which maps each output name to its source column."""
    return df.select(*[col(source).alias(name) for name, source in aliases.items()])


def set_null_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a column of typed nulls, replacing any column of that name."""
    return df.withColumn(name, lit(None).cast(data_type))


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown through it.

    Spark would otherwise inline the expression into every downstream filter on the column. It cannot push those
    filters through an ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def union_by_position(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates and the first DataFrame's column names."""
    return reduce(DataFrame.union, dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_levels(df: DataFrame, level_columns: Mapping[str, str]) -> DataFrame:
    """Unpivot the level columns into ``category_level`` and ``category_name``, keeping null names.

    ``level_columns`` maps each level's label to its column. The input is scanned once and, unlike
    ``DataFrame.unpivot``, this preserves its output partitioning in the query plan.
    """
    levels = [
        struct(lit(label).alias("category_level"), col(column).alias("category_name"))
        for label, column in level_columns.items()
    ]
    return df.select("*", inline(array(levels))).drop(*level_columns.values())
