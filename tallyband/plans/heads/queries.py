"""Score and train heads on the tables in a data directory. Models are saved to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyband.learning import scoring
from tallyband.plans.heads import evaluation, training
from tallyband.sources.parquet import repartition_for_parallelism
from tallyband.sources.tables import load_table, table_path
from tallyband.workspace import scratch_path

CURRENT_HEAD = "head_v3"


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        load_table(spark, data_dir, "labelled_features"), "item_id"
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the highest validation accuracy for each past training run."""
    return evaluation.best_epoch(load_table(spark, data_dir, "training_history"))


def train_linear_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a new head, and return its predictions for the validation split."""
    return training.train_linear_head(
        _load_items(spark, data_dir), scratch_path(spark, "models")
    )


def tune_head_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the L2 penalty, save the best head, and return the metrics for each penalty."""
    return training.tune_head_penalty(
        _load_items(spark, data_dir), scratch_path(spark, "models")
    )
