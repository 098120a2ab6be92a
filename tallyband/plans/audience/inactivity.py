"""Predict which active subscriptions will be inactive in the following week."""

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tallyband.functions.dates import parse_day
from tallyband.operators.filters import filter_present
from tallyband.plans.usage.feeds import DAY, dated_usage
from tallyband.sources.literal import create_literal_df
from tallyband.sources.parquet import write_table
from tallyband.workspace import checkpoint

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
PENALTY = 0.02
FEATURES = [
    "idle_days",
    "days_this_week",
    "days_last_week",
    "recent_days",
    "rows_this_week",
    "rows_last_week",
    "bytes_this_week",
]


def build_subscription_features(usage: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Build features and the ``went_silent`` label for subscriptions active in the week ending on ``cutoff``.

    Features cover the two weeks ending on the cutoff. Only the label uses data from the following week.
    """
    cutoff_date = parse_day(cutoff)
    start_date, end_date = (
        str(cutoff_date + dt.timedelta(days=offset))
        for offset in (1 - 2 * DAYS_PER_WEEK, DAYS_PER_WEEK)
    )
    daily_usage = (
        filter_present(dated_usage(usage), "subscription_identifier")
        .filter(col(DAY).between(start_date, end_date))
        .groupBy(
            "subscription_identifier",
            datediff(lit(cutoff_date), "usage_date").alias("age"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum(col("total_byte").cast("double")).alias("bytes"),
        )
    )
    age = col("age")
    this_week = age.between(0, DAYS_PER_WEEK - 1)
    last_week = age >= DAYS_PER_WEEK

    def log1p_sum(in_period: Column, measure: str) -> Column:
        return log1p(F.sum(when(in_period, col(measure)).otherwise(0)))

    features = daily_usage.groupBy("subscription_identifier").agg(
        F.min(when(this_week, age)).alias("idle_days"),
        count_if(this_week).alias("days_this_week"),
        count_if(last_week).alias("days_last_week"),
        count_if(age.between(0, 2)).alias("recent_days"),
        log1p_sum(this_week, "rows").alias("rows_this_week"),
        log1p_sum(last_week, "rows").alias("rows_last_week"),
        log1p_sum(this_week, "bytes").alias("bytes_this_week"),
        (F.min(age) >= 0).alias("went_silent"),
    )
    return features.filter(col("days_this_week") > 0)


def train_inactivity_model(
    usage: DataFrame, cutoff: str | dt.date, model_path: str
) -> LogisticRegressionModel:
    """Fit and save a logistic regression model, using inactivity in the week after ``cutoff`` as the label."""
    features = checkpoint(build_subscription_features(usage, cutoff))
    if features.isEmpty():
        raise ValueError(f"no subscription is active in the week up to {cutoff}")
    labelled = features.withColumn("label", col("went_silent").cast("double"))
    training_data = labelled.select(
        "label", array_to_vector(array(FEATURES)).alias("features")
    )
    model = LogisticRegression(family="binomial", regParam=PENALTY, tol=1e-4).fit(
        training_data
    )
    model.save(model_path)
    return model


def predict_inactivity(
    usage: DataFrame, cutoff: str | dt.date, model: LogisticRegressionModel
) -> DataFrame:
    """Return the inactivity ``risk`` and the label observed so far for each subscription active at ``cutoff``."""
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )
    risk = 1 / (1 + exp(-log_odds))
    return build_subscription_features(usage, cutoff).select(
        "subscription_identifier", risk.alias("risk"), "went_silent"
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of the ``risk`` score against the ``went_silent`` label."""
    labelled = predictions.withColumn("label", col("went_silent").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )


def run_inactivity_job(
    usage: DataFrame, cutoff: str | dt.date, output_dir: str
) -> DataFrame:
    """Train on the latest week whose labels are known at ``cutoff`` and return predictions for the next week.

    Writes the ``model``, ``predictions`` and ``quality`` (held-out ROC AUC) under ``output_dir``.
    """
    model = train_inactivity_model(
        usage,
        parse_day(cutoff) - dt.timedelta(days=DAYS_PER_WEEK),
        f"{output_dir}/model",
    )
    predictions = write_table(
        predict_inactivity(usage, cutoff, model), f"{output_dir}/predictions"
    )
    auc = area_under_roc(predictions)
    log.info("held-out area under the ROC curve: %.3f", auc)
    write_table(
        create_literal_df(usage.sparkSession, [(auc,)], "area_under_roc double"),
        f"{output_dir}/quality",
    )
    return predictions
