"""Streaming classification of image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyband.learning.models import SavedModel
from tallyband.plans.images.features import classify_images
from tallyband.sources.parquet import scan_parquet
from tallyband.streaming.arrivals import for_each_batch, write_batch

PREDICTIONS_SCHEMA = "file_path string, loaded_at timestamp_ntz, predicted_class string, decodable boolean"


def start_classification(
    files: DataFrame, model: SavedModel, table_path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append a prediction for each file. Undecodable files are quarantined in the ``decodable=false`` partition."""

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(classify_images(batch_df, model), table_path, batch_id, "decodable")

    return [for_each_batch(files, classify_batch, table_path, interval)]


def read_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_classification`, including quarantined files."""
    return scan_parquet(spark, table_path, PREDICTIONS_SCHEMA)
