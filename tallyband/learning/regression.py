"""Fit a linear head with MLlib logistic regression."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyband.functions.vectors import class_index
from tallyband.learning.models import LinearHead

# MLlib's default tolerance can stop up to 1e-6 above the minimum, which would show up in the tuning results.
TOLERANCE = 1e-8
MAX_ITERATIONS = 1000

WEIGHT_DECAY = 0.01


def fit_head(
    train_df: DataFrame,
    classes: tuple[str, ...],
    width: int,
    reg_param: float,
    max_iter: int = MAX_ITERATIONS,
    standardised: bool = False,
) -> LinearHead:
    """Minimise mean cross-entropy plus ``reg_param / 2`` times the squared weights, for up to ``max_iter`` iterations.

    If ``standardised``, the L2 penalty applies to the weights of ``features`` scaled to unit variance.
    """
    if len(classes) == 1:
        return LinearHead(
            classes, np.zeros((1, width), np.float32), np.zeros(1, np.float32)
        )
    label = class_index(col("class_name"), lit(list(classes)))
    examples = train_df.select(
        label.alias("label"), array_to_vector("features").alias("features")
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        standardization=standardised,
        maxIter=max_iter,
        tol=TOLERANCE,
    )
    model = estimator.fit(examples)
    weight = np.ascontiguousarray(model.coefficientMatrix.toArray(), np.float32)
    return LinearHead(classes, weight, np.float32(model.interceptVector.toArray()))
