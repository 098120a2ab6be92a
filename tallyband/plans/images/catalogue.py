"""Catalogue an image directory tree. Labelled files are stored under ``train/<class>/`` and ``val/<class>/``."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, length, size, when

from tallyband.operators.ranking import number_in_order
from tallyband.sources.images import read_each_image

SPLITS = ("train", "val")


def with_labels(files: DataFrame) -> DataFrame:
    """Add ``split`` and ``class_name`` columns parsed from the file path. Both are null for unlabelled files."""
    path_parts = F.split("file_path", "/", 3)
    is_labelled = (
        (size(path_parts) == 3)
        & get(path_parts, 0).isin(*SPLITS)
        & (get(path_parts, 1) != "")
    )
    return files.withColumns(
        {
            "split": when(is_labelled, get(path_parts, 0)),
            "class_name": when(is_labelled, get(path_parts, 1)),
        }
    )


def _compute_image_stats(_digest: str, pixels: np.ndarray) -> Iterator[tuple]:
    height, width, _ = pixels.shape
    yield width, height, *pixels.sum(axis=0, dtype=np.int64).sum(axis=0).tolist()


def scan_image_folder(files: DataFrame) -> DataFrame:
    """Return one row per file with its labels and size, plus dimensions and RGB channel sums if it is ``decodable``."""
    labelled = with_labels(files.select("file_path", "file_bytes"))
    files_with_size = labelled.withColumn(
        "size_bytes", length("file_bytes").cast("bigint")
    )
    schema = "width int, height int, red_sum bigint, green_sum bigint, blue_sum bigint"
    return read_each_image(
        files_with_size, schema, _compute_image_stats, batch_rows=1024
    )


def _flatten_channels_first(_digest: str, pixels: np.ndarray) -> Iterator[tuple]:
    yield (pixels.transpose(2, 0, 1).astype(np.int16).ravel(),)


def decode_pixels(files: DataFrame) -> DataFrame:
    """Decode images into flat, channels-first ``pixels`` arrays (0 to 255), dropping files that cannot be decoded."""
    return (
        read_each_image(
            files, "pixels array<smallint>", _flatten_channels_first, batch_rows=16
        )
        .filter("decodable")
        .drop("decodable")
    )


def index_classes(files: DataFrame) -> DataFrame:
    """Index the training classes in sorted order and count files per split. Validation-only classes get a null index.

    Only the file paths are read.
    """
    labelled = with_labels(files.select("file_path")).filter(col("split").isNotNull())
    count_aggs = [
        count_if(col("split") == split).alias(f"{split}_files") for split in SPLITS
    ]
    class_counts = labelled.groupBy("class_name").agg(*count_aggs)
    classes = number_in_order(
        class_counts, "class_name", col("train_files") > 0, "class_index"
    )
    return classes.select(
        "class_name", col("class_index").cast("int"), "train_files", "val_files"
    )
