"""Score a ``features`` column with linear heads and compute evaluation metrics."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tallyband.functions.vectors import (
    argmax_class,
    class_index,
    cross_entropy,
    is_usable_vector,
    top_probability,
)
from tallyband.learning.models import LinearHead


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow column to a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def logits(features: Column, head: LinearHead) -> Column:
    """Return the head's logits, or null for an invalid vector.

    Only the matrix product runs outside the JVM, because array expressions would be interpreted element by element.
    """

    @arrow_udf("array<double>")
    def compute_logits(vectors: pa.Array) -> pa.Array:
        scores = head.logits(to_matrix(vectors, head.width))
        offsets = np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False)) * len(
            head.classes
        )
        return pa.ListArray.from_arrays(
            np.append(0, offsets).astype(np.int32),
            scores.ravel(),
            mask=vectors.is_null(),
        )

    # Marked nondeterministic so Spark does not inline the UDF into filters on its result and evaluate it twice.
    return compute_logits.asNondeterministic()(
        when(is_usable_vector(features, head.width), features)
    )


def with_logits(items: DataFrame, heads: Mapping[str, LinearHead]) -> DataFrame:
    """Return one row per item and head with ``model_name``, ``classes`` and ``logits``, using a single scan."""
    outputs = [
        struct(lit(name), lit(list(head.classes)), logits(col("features"), head))
        for name, head in heads.items()
    ]
    structs = array(outputs).cast(
        "array<struct<model_name: string, classes: array<string>, logits: array<double>>>"
    )
    return items.select("*", inline(structs)).drop("features")


def score(items: DataFrame, heads: Mapping[str, LinearHead]) -> DataFrame:
    """Compute ``predicted_class``, its ``probability`` and the ``loss`` against ``class_name`` per item and head.

    All three are null for an invalid vector; the loss is also null if the label is not among the head's classes.
    """
    logits_col = col("logits")
    classes_col = col("classes")
    score_columns = {
        "predicted_class": argmax_class(logits_col, classes_col),
        "probability": top_probability(logits_col),
        "loss": cross_entropy(logits_col, class_index(col("class_name"), classes_col)),
    }
    return (
        with_logits(items, heads).withColumns(score_columns).drop("logits", "classes")
    )


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count scored and skipped (null loss) items per group, and compute mean loss and accuracy over scored items."""
    correct = when(
        col("loss").isNotNull(),
        (col("predicted_class") == col("class_name")).cast("double"),
    )
    return scored_df.groupBy(*group_cols).agg(
        count("loss").alias("scored"),
        (count("*") - count("loss")).alias("skipped"),
        avg("loss").alias("mean_loss"),
        avg(correct).alias("accuracy"),
    )
