"""Small DataFrame builders for the corpus tests, and a brute-force reference for connected components."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyband.sources.literal import create_literal_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "lines",
    "node",
    "root",
    "rank",
    "score",
    "length",
    "host",
    "count",
    "_salt",
    "a.b",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, plus the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(vec_id, embedding, label)`` rows, plus the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def expected_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
