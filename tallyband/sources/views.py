"""Run user-supplied SQL against DataFrames using temporary views."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@contextmanager
def _scoped_temp_view(
    spark: SparkSession, name: str, frame: DataFrame
) -> Iterator[None]:
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    shadowed_df = spark.table(name) if view_exists else None
    # Dropping a view uncaches its plan. The no-op filter prevents this from uncaching the caller's DataFrame.
    frame.where(lit(True)).createOrReplaceTempView(name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if shadowed_df is not None:
            shadowed_df.createTempView(name)


def sql_over_views(
    spark: SparkSession, statement: str, /, **frames: DataFrame | pd.DataFrame
) -> DataFrame:
    """Run ``statement`` with each DataFrame registered as a temporary view named after its keyword.

    Small lookup tables may be pandas DataFrames. The views exist only while the statement is analysed, and any
    temporary views they shadow are restored afterwards.
    """
    with ExitStack() as stack:
        for name, frame in frames.items():
            df = (
                spark.createDataFrame(frame)
                if isinstance(frame, pd.DataFrame)
                else frame
            )
            stack.enter_context(_scoped_temp_view(spark, name, df))
        return spark.sql(statement)
