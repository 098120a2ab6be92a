"""K-means clustering of mobile numbers by their share of usage time in each top-level category."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyband.operators.filters import filter_present
from tallyband.operators.joins import broadcast_if_small
from tallyband.operators.ranking import number_in_order
from tallyband.plans.usage.feeds import counted_usage
from tallyband.sources.literal import create_literal_df
from tallyband.sources.parquet import write_table
from tallyband.threads import map_in_threads
from tallyband.workspace import cached, materialize

CLUSTERS_SCHEMA = "mobile_no string, cluster_id int, squared_distance double"


def _build_profiles(durations_df: DataFrame, width: int) -> DataFrame:
    """Build each mobile number's category indices (``positions``), duration ``shares`` and sparse ``features`` vector."""
    entries = sort_array(
        collect_list(struct(col("position").cast("int").alias("position"), "seconds"))
    )
    subscribers_df = durations_df.groupBy("mobile_no").agg(
        entries.alias("used"), F.sum("seconds").alias("total")
    )
    indices = col("used.position")
    shares = transform("used.seconds", lambda duration: duration / col("total"))
    # No built-in function creates a sparse vector, so build its underlying struct and round-trip it through JSON.
    vector_struct = struct(lit(0), lit(width), indices, shares).cast(
        VectorUDT.sqlType().toNullable()
    )
    vector = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
    return subscribers_df.select(
        "mobile_no",
        indices.alias("positions"),
        shares.alias("shares"),
        vector.alias("features"),
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> KMeansModel:
    """Fit k-means models in parallel and return the one with the most non-empty clusters, then the lowest cost."""

    def fit(run: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_clusters,
            seed=seed + run,
            tol=1e-3,
            solver="row",
            predictionCol="cluster_id",
        ).fit(features_df)

    with cached(features_df):
        models = map_in_threads(
            features_df.sparkSession, fit, range(num_runs), num_runs
        )
        return max(
            models,
            key=lambda model: (
                sum(map(bool, model.summary.clusterSizes)),
                -model.summary.trainingCost,
            ),
        )


def subscriber_usage_clusters(
    usage_df: DataFrame,
    centroids_path: str,
    num_clusters: int = 6,
    num_runs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each mobile number's ``cluster_id`` and squared distance to the cluster centroid.

    Also writes the centroids and their category names to ``centroids_path``.
    """
    valid_df = filter_present(counted_usage(usage_df), "mobile_no", "category_level_1")
    totals_df = valid_df.groupBy("mobile_no", "category_level_1").agg(
        F.sum("duration").alias("seconds")
    )
    durations_df = materialize(totals_df, "category-seconds")
    names_df = durations_df.select("category_level_1").distinct()
    categories_df = materialize(
        number_in_order(names_df, "category_level_1", lit(True), "position"),
        "categories",
    )
    width = categories_df.count()
    if not width:
        return create_literal_df(usage_df.sparkSession, [], CLUSTERS_SCHEMA)
    profiles_df = materialize(
        _build_profiles(
            durations_df.join(broadcast_if_small(categories_df), "category_level_1"),
            width,
        ),
        "profiles",
    )
    predictions_df = _fit_best_kmeans(
        profiles_df.select("features"), num_clusters, num_runs, seed
    ).transform(profiles_df)
    centroids_df = predictions_df.groupBy("cluster_id").agg(
        count("*").alias("numbers"),
        vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
    )
    category_names = categories_df.agg(
        sort_array(collect_list("category_level_1"))
    ).scalar()
    centroids_df = write_table(
        centroids_df.withColumn("category_names", category_names), centroids_path
    )
    centroids_df = centroids_df.select(
        "cluster_id",
        "centre",
        _total(transform("centre", lambda mean: mean**2)).alias("length"),
    )
    # ||x - c||^2 = ||c||^2 + sum(x_i * (x_i - 2 * c_i)), so only non-zero features contribute to the sum.
    distance_terms = zip_with(
        "shares",
        "positions",
        lambda share, index: share * (share - 2 * get("centre", index)),
    )
    squared_distance = greatest(col("length") + _total(distance_terms), lit(0.0)).alias(
        "squared_distance"
    )
    return predictions_df.join(broadcast_if_small(centroids_df), "cluster_id").select(
        "mobile_no", "cluster_id", squared_distance
    )
