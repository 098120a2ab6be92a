"""Train an image classifier from class folders by fitting a new linear head on a frozen network."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyband.imaging.networks import Network, PatchLayer
from tallyband.imaging.views import VIEW_SIZE, random_view
from tallyband.learning.models import (
    LinearHead,
    SavedModel,
    save_model,
    store_set_aside,
)
from tallyband.learning.regression import WEIGHT_DECAY, fit_head
from tallyband.learning.scoring import classification_metrics, score
from tallyband.learning.vocabulary import collect_vocabulary
from tallyband.plans.images.catalogue import with_labels
from tallyband.plans.images.features import extract_features, map_views
from tallyband.sources.literal import create_literal_df
from tallyband.threads import map_in_threads
from tallyband.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

MAX_CONCURRENT_FITS = 10

HISTORY_SCHEMA = (
    "epoch int, train_images bigint, val_images bigint, train_loss double, train_acc double, "
    "val_loss double, val_acc double"
)


@dataclass(frozen=True)
class Training:
    """Output path for the best model and the settings needed to reproduce a training run."""

    model_path: str
    seed: int
    name: str = "classifier"
    img_size: int = VIEW_SIZE
    epochs: int = 10
    steps_per_epoch: int = 2
    views: int = 3


def _extract_features(
    files_df: DataFrame, network: Network, config: Training
) -> DataFrame:
    """Decode each labelled file once and materialize its features.

    Training images use randomly augmented views; validation images use the centre crop.
    """
    seed = config.seed
    size = config.img_size
    num_views = config.views

    def generate_views(
        digest: str, pixels: np.ndarray
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        for view_no in range(1, num_views + 1):
            yield (), random_view(pixels, (seed, digest, view_no), size)[1]

    labelled_df = with_labels(files_df.select("file_path", "file_bytes"))
    train_df = map_views(
        labelled_df.filter(col("split") == "train"),
        generate_views,
        [],
        {"features array<float>": network},
    )
    return materialize(
        train_df.union(
            extract_features(labelled_df.filter(col("split") == "val"), network, size)
        ),
        "views",
    )


def train_image_classifier(
    files_df: DataFrame, network: Network, config: Training
) -> DataFrame:
    """Fit a new head on a frozen ``network`` with MLlib, save the best model, and return per-epoch metrics.

    An epoch is ``steps_per_epoch`` full-batch L-BFGS iterations, so partitioning does not change the result. MLlib
    cannot resume a fit, so the epochs are fitted concurrently from the same initial state. Undecodable files and
    validation images of unseen classes are listed in the model table's ``_set_aside`` folder.
    """
    spark = files_df.sparkSession
    features_df = _extract_features(files_df, network, config)
    classes = collect_vocabulary(
        features_df.filter("decodable AND split = 'train'"), "class_name"
    )
    if not classes:
        raise ValueError("there is no decodable image under train/<class>/")
    reject_reason = when(~col("decodable"), "undecodable").when(
        ~col("class_name").isin(*classes), "unseen_class"
    )
    store_set_aside(
        features_df.select("file_path", reject_reason.alias("reason")).dropna(),
        config.model_path,
        config.name,
    )

    examples_df = features_df.filter(reject_reason.isNull()).select(
        "split", "class_name", "features"
    )
    train_df = checkpoint(examples_df.filter(col("split") == "train").hint("rebalance"))
    num_features = len(train_df.first().features)

    def fit_epoch(epoch: int) -> LinearHead:
        return fit_head(
            train_df,
            classes,
            num_features,
            WEIGHT_DECAY,
            epoch * config.steps_per_epoch,
            standardised=True,
        )

    epochs = range(1, config.epochs + 1)
    heads = dict(
        zip(
            map(str, epochs),
            map_in_threads(spark, fit_epoch, epochs, MAX_CONCURRENT_FITS),
        )
    )
    metric_rows = classification_metrics(
        score(examples_df, heads), ["model_name", "split"]
    ).collect()
    metrics = {
        (int(row.model_name), row["split"]): (row.scored, row.mean_loss, row.accuracy)
        for row in metric_rows
    }

    history, best_epoch, best_accuracy = [], 0, 0.0
    for epoch in epochs:
        train_views, train_loss, train_acc = metrics[epoch, "train"]
        val_images, val_loss, val_acc = metrics.get((epoch, "val"), (0, None, None))
        history.append(
            (
                epoch,
                train_views // config.views,
                val_images,
                train_loss,
                train_acc,
                val_loss,
                val_acc,
            )
        )
        log.info(
            "epoch %d: %d and %d images, train loss %s accuracy %s, val loss %s accuracy %s",
            *history[-1]
        )
        if val_images and val_acc > best_accuracy:
            best_epoch, best_accuracy = epoch, val_acc
    if best_epoch:
        layer = network if isinstance(network, PatchLayer) else None
        save_model(
            spark,
            SavedModel(
                config.name, "images", heads[str(best_epoch)], layer, config.img_size
            ),
            config.model_path,
        )
    else:
        log.warning(
            "no epoch classified a validation image correctly, so no model was saved"
        )
    return create_literal_df(spark, history, HISTORY_SCHEMA).withColumn(
        "is_best", col("epoch") == best_epoch
    )
