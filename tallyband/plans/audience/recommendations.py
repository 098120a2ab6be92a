"""Category recommendations using item-based collaborative filtering."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
)

from tallyband.functions.dates import parse_day
from tallyband.operators.filters import filter_present
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.overlap import co_occurrence, item_sets
from tallyband.operators.ranking import number_in_order, top_per_group
from tallyband.plans.usage.feeds import DAILY_LEVELS, DAY, filter_usage_by_days
from tallyband.workspace import materialize


def similar_categories(pair_counts: DataFrame) -> DataFrame:
    """Compute audience cosine similarity from ``co_occurrence`` counts, emitting each overlapping pair in both orders."""
    audience_sizes = pair_counts.filter("item_a = item_b").select("item_a", "owners")
    pairs = pair_counts.filter("item_a != item_b")
    for side in "ab":
        pairs = pairs.join(
            broadcast_if_small(audience_sizes.toDF(f"item_{side}", f"owners_{side}")),
            f"item_{side}",
        )
    cosine = col("owners") / sqrt(col("owners_a").cast("double") * col("owners_b"))
    directed_pairs = [
        struct(col(f"item_{a}").alias("used"), col(f"item_{b}").alias("category_name"))
        for a, b in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directed_pairs)), cosine.alias("similarity"))


def recommend_categories(
    usage: DataFrame, cutoff: str | dt.date, top_n: int = 5, level: str = "level_2"
) -> DataFrame:
    """Recommend the ``top_n`` categories that each mobile number had not used by ``cutoff``.

    Uses item-based collaborative filtering: a candidate's score is its mean similarity to the categories already
    used. Ties are broken by category name in ascending order.
    """
    category_col = DAILY_LEVELS[level]
    history = filter_present(
        filter_usage_by_days(usage), "mobile_no", category_col
    ).filter(col(DAY) <= str(parse_day(cutoff)))
    category_sets = materialize(
        item_sets(history, "mobile_no", category_col), "used-categories"
    )
    pair_counts = materialize(co_occurrence(category_sets), "shared-audiences")
    similarities = broadcast_if_small(
        materialize(similar_categories(pair_counts), "similar-categories")
    )
    similar_candidates = (
        category_sets.withColumn("used", explode("items"))
        .join(similarities, "used")
        .drop("used")
    )

    # Categories with no overlap tie at 0, so only the first size(items) + top_n by name are needed as fallbacks.
    category_names = pair_counts.filter("item_a = item_b").select(
        col("item_a").alias("category_name")
    )
    name_index = broadcast_if_small(
        materialize(
            number_in_order(category_names, "category_name", lit(True), "place"),
            "names",
        )
    )
    positions = category_sets.withColumn(
        "place", explode(sequence(lit(0), size("items") + top_n - 1))
    )
    fallbacks = (
        positions.join(name_index, "place")
        .drop("place")
        .withColumn("similarity", lit(0.0))
    )

    candidates = similar_candidates.unionByName(fallbacks).filter(
        ~array_contains("items", col("category_name"))
    )
    # Round so that floating-point error, which depends on summation order, does not break ties.
    score = F.round(F.sum(col("similarity") / size("items")), 12)
    scores = candidates.groupBy("mobile_no", "category_name").agg(score.alias("score"))
    ranked = top_per_group(
        scores,
        ["mobile_no"],
        [desc("score"), asc("category_name")],
        top_n,
        "category_rank",
    )
    return ranked.select("mobile_no", "category_rank", "category_name", "score")
