"""Test cleanup of executor shuffle files and session config when materializing scratch tables."""

import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyband.workspace import SHUFFLE_CLEANUP_SETTING, materialize


def list_shuffle_files(spark) -> set[str]:
    files = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {path for path in files.mkString("\n").splitlines() if "shuffle_" in path}


def counts(spark):
    return spark.range(1000).groupBy((col("id") % 10).alias("digit")).count()


def test_materialize_removes_shuffle_files(spark):
    initial_files = list_shuffle_files(spark)
    counts_df = counts(spark)
    materialized_df = materialize(counts_df, "counts")
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files
    assert dict(materialized_df.collect()) == dict.fromkeys(range(10), 100)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_materialize_preserves_existing_shuffle_cleanup_config(spark, set_conf):
    set_conf(SHUFFLE_CLEANUP_SETTING, "false")
    materialize(counts(spark), "counts")
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_materialize_unsets_shuffle_cleanup_config_on_failure(spark):
    with pytest.raises(PySparkException):
        materialize(spark.range(1).select((1 / col("id")).alias("ratio")), "ratios")
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
