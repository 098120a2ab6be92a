"""Image jobs over the tables in a data directory. Output tables and models go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyband.plans.images import catalogue, training
from tallyband.sources.files import open_files
from tallyband.sources.tables import load_table, table_path
from tallyband.workspace import scratch_path

IMAGE_MODEL = "cnn_best"
SEED = 0


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_files(spark, table_path(data_dir, "image_files")).select(
        "file_path", "file_bytes"
    )


def scan_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue all image files, flagging those that cannot be decoded."""
    return catalogue.scan_image_folder(_files(spark, data_dir))


def index_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class with the index used in training and its file count per split."""
    return catalogue.index_classes(load_table(spark, data_dir, "image_files"))
