"""Tests for saving, training and tuning linear heads."""

import numpy as np
import pytest

from tallyband.learning import scoring
from tallyband.plans.heads import queries, training
from tallyband.sources.literal import create_literal_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, split string, class_name string, features array<float>"


def test_score_returns_no_rows_without_heads(spark):
    assert (
        scoring.score(
            create_literal_df(spark, [(1, "val", "a", [1.0])], ITEMS_SCHEMA), {}
        ).count()
        == 0
    )


def load_examples_by_split(data_dir: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each split's valid feature vectors and its labels, one-hot encoded over the training classes."""
    rows = [
        (split, label, vector)
        for _, split, label, vector in collect_sorted_rows(
            run_sql("FROM labelled_features", data_dir)
        )
        if label is not None
        and len(vector or ()) == 64
        and np.isfinite(np.array(vector, float)).all()
    ]
    classes = sorted({label for split, label, _ in rows if split == "train"})
    rows_by_split = {
        split: [row for row in rows if row[0] == split and row[1] in classes]
        for split in ("train", "val")
    }
    one_hot = np.eye(len(classes))
    return {
        split: (
            np.array([r[2] for r in rows]),
            one_hot[[classes.index(r[1]) for r in rows]],
        )
        for split, rows in rows_by_split.items()
    }


def test_linear_head_is_at_least_as_accurate_as_nearest_centroid(spark, medium_dir):
    (x_train, y_train), (x_val, y_val) = load_examples_by_split(medium_dir).values()
    centroids = y_train.T @ x_train / y_train.sum(axis=0)[:, None]
    baseline = ((x_val[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    predictions = queries.train_linear_head(spark, medium_dir).collect()
    assert len(predictions) == len(x_val) and all(
        1 / len(centroids) <= row.probability <= 1 for row in predictions
    )
    assert (
        sum(row.class_name == row.predicted_class for row in predictions)
        >= (baseline == y_val.argmax(axis=1)).sum()
    )


def minimise_loss_with_newton(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise L2-regularised cross-entropy with damped Newton steps; return the loss and weights (biases last)."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros((labels.shape[1], inputs.shape[1]))
    decay = np.broadcast_to(
        np.append(np.full(features.shape[1], l2_penalty), 0), weights.shape
    )
    for step_size in [0.5] * 8 + [1] * 8:
        exp_logits = np.exp(inputs @ weights.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        weighted = (probs[:, :, None] * inputs[:, None]).reshape(len(inputs), -1)
        same_class_mask = np.kron(np.eye(len(weights)), np.ones((inputs.shape[1],) * 2))
        hessian = (
            same_class_mask * np.tile(weighted.T @ inputs, len(weights))
            - weighted.T @ weighted
        ) / len(inputs)
        gradient = (probs - labels).T @ inputs / len(inputs) + decay * weights
        step = np.linalg.solve(
            hessian + np.diag(decay.ravel() + 1e-9), gradient.ravel()
        )
        weights = weights - step_size * step.reshape(weights.shape)
    return -np.log(probs[labels == 1]).mean() + (decay * weights**2).sum() / 2, weights


def test_training_quarantines_invalid_rows_and_supports_single_class(spark, out):
    rows = [
        (1, "train", "a", [1.0]),
        (2, "val", "a", [2.0]),
        (3, "train", "b", [None]),
        (4, "train", None, [1.0]),
        (5, "val", "b", [1.0]),
        (6, None, "a", [1.0]),
    ]
    assert_same_rows(
        training.train_linear_head(
            create_literal_df(spark, rows, ITEMS_SCHEMA), out, width=1
        ),
        [(2, "a", "a", 1.0)],
    )
    quarantined_df = spark.read.parquet(f"{out}/_set_aside").select("item_id", "reason")
    assert_same_rows(
        quarantined_df, [(3, "unusable_vector"), (4, "no_label"), (5, "unseen_class")]
    )


def test_clean_rerun_clears_quarantine_only_for_same_model(spark, out):
    rows = [(1, "train", "a", [1.0]), (2, "train", None, [1.0])]
    for model_name, row_count in [("other", 2), ("v1/50%: [a]", 2), ("v1/50%: [a]", 1)]:
        training.train_linear_head(
            create_literal_df(spark, rows[:row_count], ITEMS_SCHEMA),
            out,
            model_name,
            width=1,
        )
    assert_same_rows(
        spark.read.parquet(f"{out}/_set_aside").select("model_name", "item_id"),
        [("other", 2)],
    )
