"""Evaluation reports for saved heads and past training runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnan

from tallyband.learning.models import LinearHead
from tallyband.learning.scoring import score
from tallyband.operators.filters import filter_present
from tallyband.operators.ranking import top_per_group


def confusion_matrix(items: DataFrame, heads: Mapping[str, LinearHead]) -> DataFrame:
    """Compute the confusion matrix for each head. On the diagonal, the share columns are recall and precision."""
    scored = filter_present(
        score(filter_present(items, "class_name"), heads), "predicted_class"
    )
    cell_counts = scored.groupBy("model_name", "class_name", "predicted_class").agg(
        F.count("*").alias("item_count")
    )
    share_keys = {
        "share_of_class": "class_name",
        "share_of_predicted": "predicted_class",
    }
    count = col("item_count")
    return cell_counts.withColumns(
        {
            share: count / F.sum(count).over(Window.partitionBy("model_name", key))
            for share, key in share_keys.items()
        }
    )


def best_epoch(history: DataFrame) -> DataFrame:
    """Return the epoch with the highest validation accuracy for each run. Ties go to the earliest epoch.

    Runs whose accuracy never exceeded 0 saved no checkpoint and are excluded.
    """
    eligible_epochs = history.select("run_id", "epoch", "val_acc").filter(
        (col("val_acc") > 0) & ~isnan("val_acc")
    )
    return top_per_group(
        eligible_epochs, ["run_id"], [desc("val_acc"), asc("epoch")], 1, "place"
    ).drop("place")
