"""Train a linear softmax head on labelled feature vectors."""

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyband.functions.vectors import is_usable_vector
from tallyband.learning.models import (
    LinearHead,
    SavedModel,
    load_model,
    save_model,
    scan_models,
    store_set_aside,
)
from tallyband.learning.regression import WEIGHT_DECAY, fit_head
from tallyband.learning.scoring import classification_metrics, score
from tallyband.learning.vocabulary import collect_vocabulary
from tallyband.sources.literal import create_literal_df
from tallyband.threads import map_in_threads
from tallyband.workspace import checkpoint

FEATURE_WIDTH = 64
PENALTIES = ("0.001", "0.010", "0.100")
TUNING_SCHEMA = "penalty decimal(4,3), train_rows bigint, val_rows bigint, objective double, val_acc double, is_best boolean"


@dataclass(frozen=True)
class _TrainValSplits:
    """Valid rows of the ``train`` and ``val`` splits, with the class vocabulary from the training split."""

    rows: DataFrame
    classes: tuple[str, ...]
    width: int

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(col("split") == name)

    def fit(self, penalty: float) -> LinearHead:
        return fit_head(self.split("train"), self.classes, self.width, penalty)


def _quarantine_invalid_rows(
    items: DataFrame, width: int, model_path: str, model_name: str
) -> _TrainValSplits:
    """Write invalid ``train`` and ``val`` rows to the model table's ``_set_aside`` directory and return the valid ones."""
    is_usable = col("usable")
    flagged = items.withColumn("usable", is_usable_vector(col("features"), width))
    train_val = checkpoint(flagged.filter(col("split").isin("train", "val")))
    classes = collect_vocabulary(
        train_val.filter(is_usable & (col("split") == "train")), "class_name"
    )
    if not classes:
        raise ValueError("no training row has both a class and a usable vector")
    reason = (
        when(~is_usable, "unusable_vector")
        .when(col("class_name").isNull(), "no_label")
        .when(~col("class_name").isin(*classes), "unseen_class")
    )
    store_set_aside(
        train_val.withColumn("reason", reason)
        .filter(reason.isNotNull())
        .drop("usable"),
        model_path,
        model_name,
    )
    return _TrainValSplits(train_val.filter(reason.isNull()), classes, width)


def train_linear_head(
    items: DataFrame,
    model_path: str,
    model_name: str = "head",
    weight_decay: float = WEIGHT_DECAY,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fit and save a head, then reload it from ``model_path`` and score the validation split."""
    spark = items.sparkSession
    splits = _quarantine_invalid_rows(items, width, model_path, model_name)
    save_model(
        spark, SavedModel(model_name, "features", splits.fit(weight_decay)), model_path
    )
    reloaded = load_model(scan_models(spark, model_path), model_name)
    scored = score(splits.split("val"), {model_name: reloaded.head})
    return scored.select("item_id", "class_name", "predicted_class", "probability")


def tune_head_penalty(
    items: DataFrame,
    model_path: str,
    model_name: str = "head",
    penalties: tuple[str, ...] = PENALTIES,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fit one head per L2 penalty in parallel and return the metrics for each.

    Saves the head with the highest validation accuracy. Ties go to the smaller penalty.
    """
    spark = items.sparkSession
    splits = _quarantine_invalid_rows(items, width, model_path, model_name)
    penalty_grid = sorted(penalties, key=Decimal)
    heads = dict(
        zip(
            penalty_grid,
            map_in_threads(
                spark, splits.fit, map(float, penalty_grid), len(penalty_grid)
            ),
        )
    )
    metrics = classification_metrics(
        score(splits.rows, heads), ["model_name", "split"]
    ).collect()
    train_metrics, val_metrics = (
        {row.model_name: row for row in metrics if row["split"] == split}
        for split in ("train", "val")
    )
    best_penalty = max(
        penalty_grid,
        key=lambda penalty: val_metrics[penalty].accuracy if val_metrics else 0,
    )
    save_model(
        spark, SavedModel(model_name, "features", heads[best_penalty]), model_path
    )

    def build_summary_row(penalty: str) -> tuple:
        l2_term = (
            float(penalty)
            / 2
            * float(np.square(heads[penalty].weight, dtype=np.float64).sum())
        )
        val_rows, val_acc = (
            (val_metrics[penalty].scored, val_metrics[penalty].accuracy)
            if val_metrics
            else (0, None)
        )
        train_result = train_metrics[penalty]
        return (
            Decimal(penalty),
            train_result.scored,
            val_rows,
            train_result.mean_loss + l2_term,
            val_acc,
            penalty == best_penalty,
        )

    return create_literal_df(spark, map(build_summary_row, penalty_grid), TUNING_SCHEMA)
