"""Build the app transition graph and rank apps with PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, nullif, struct

from tallyband.operators.filters import filter_present
from tallyband.operators.pagerank import pagerank
from tallyband.operators.sequences import with_previous
from tallyband.plans.usage.feeds import filter_timestamped_events
from tallyband.workspace import checkpoint, materialize


def app_switches(events: DataFrame, max_gap_sec: int = 1800) -> DataFrame:
    """Return ``source`` to ``target`` edges whose ``weight`` counts app switches starting within ``max_gap_sec``.

    Events that do not follow a different app get a null source and weight 0, so every app appears as a target.
    """
    app_events = filter_present(filter_timestamped_events(events), "application")
    lagged_events = with_previous(
        app_events, ["mobile_no"], "start_second", "application", max_gap_sec
    )
    source = nullif(col("previous_application"), col("application"))
    edges = lagged_events.select(
        source.alias("source"), col("application").alias("target")
    )
    return edges.groupBy("source", "target").agg(count("source").alias("weight"))


def app_transition_rank(
    events: DataFrame, max_gap_sec: int = 1800, damping: float = 0.85
) -> DataFrame:
    """Return each app's inbound and outbound switch counts and its PageRank ``score`` in the transition graph."""
    edges = materialize(app_switches(events, max_gap_sec), "switches")
    weight = col("weight")
    zero = lit(0).cast("bigint")
    endpoints = array(
        struct(
            col("target").alias("node"), weight.alias("arriving"), zero.alias("leaving")
        ),
        struct(
            col("source").alias("node"), zero.alias("arriving"), weight.alias("leaving")
        ),
    )
    nodes = checkpoint(
        filter_present(edges.select(inline(endpoints)), "node")
        .groupBy("node")
        .agg(
            F.sum("arriving").alias("switches_in"),
            F.sum("leaving").alias("switches_out"),
        )
    )
    scores = pagerank(nodes, filter_present(edges, "source"), damping)
    return nodes.join(scores, "node").withColumnRenamed("node", "application")
