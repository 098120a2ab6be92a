"""Lag, gap detection and running-total operators that avoid sorting all rows for a key in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    when,
)

from tallyband.functions.dates import epoch_seconds
from tallyband.operators.columns import union_by_name

BLOCK_SECONDS = 6 * 3600
ARRIVAL_BLOCK_SECONDS = 60

# Each gap detection pass groups sequence numbers into blocks by right-shifting them this many bits.
GAP_SEARCH_SHIFTS = (12, 29, 46, 63)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback_seconds: int,
) -> DataFrame:
    """Deduplicate rows and add ``previous_<value_col>``, the key's preceding value within ``lookback_seconds``.

    Rows are ordered by ``time_col`` (in seconds), then ``value_col``. Each time block is sorted independently. Rows
    within ``lookback_seconds`` of a block's end are replicated to the next block so the lag works across boundaries.
    """
    event_time = col(time_col)
    source_block = floor(event_time / BLOCK_SECONDS)
    window = Window.partitionBy(*keys, "_block").orderBy(time_col, value_col)
    previous_value = when(
        event_time - lag(time_col).over(window) <= lookback_seconds,
        lag(value_col).over(window),
    )
    return (
        df.select(*keys, time_col, value_col)
        .distinct()
        .withColumn(
            "_block",
            explode(
                sequence(
                    source_block, floor((event_time + lookback_seconds) / BLOCK_SECONDS)
                )
            ),
        )
        .withColumn(f"previous_{value_col}", previous_value)
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Find gaps in each key's non-negative sequence numbers, as inclusive ranges ``gap_from`` to ``gap_to``.

    The first pass finds gaps within small blocks. Only each block's minimum and maximum go on to the next,
    coarser pass, so window partition size is bounded regardless of the data distribution.
    """
    current_value = col(sequence_col)
    next_value = col("_after")
    values_df = df.select(*keys, sequence_col).distinct()
    gap_dfs, previous_shift = [], 0
    for shift in GAP_SEARCH_SHIFTS:
        window = Window.partitionBy(*keys, "_block").orderBy(sequence_col)
        neighbours_df = values_df.withColumn(
            "_block", shiftright(current_value, shift)
        ).withColumns(
            {
                "_before": lag(current_value).over(window),
                "_after": lead(current_value).over(window),
            }
        )
        crosses_boundary = shiftright(current_value, previous_shift) != shiftright(
            next_value, previous_shift
        )
        new_gaps_df = neighbours_df.filter(
            crosses_boundary & (next_value - current_value > 1)
        )
        gap_dfs.append(
            new_gaps_df.select(
                *keys,
                (current_value + 1).alias("gap_from"),
                (next_value - 1).alias("gap_to"),
            )
        )
        values_df = neighbours_df.filter(
            col("_before").isNull() | next_value.isNull()
        ).select(*keys, sequence_col)
        previous_shift = shift
    return union_by_name(*gap_dfs)


def find_threshold_crossings(
    events_df: DataFrame,
    opening_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount_col: str,
    thresholds: Sequence[int],
) -> DataFrame:
    """Find the time at which each key's running total of ``amount_col`` first reaches each threshold (``limit``).

    Amounts must be positive. ``events_df`` has one row per key and time; ``opening_df`` holds the opening balances.
    Per-minute totals locate the minute of each crossing, so only that minute's events need to be sorted.
    """
    bucketed_df = events_df.withColumn(
        "_minute", floor(epoch_seconds(col(time_col)) / ARRIVAL_BLOCK_SECONDS)
    )
    crosses_threshold = (col("_total") >= col("limit")) & (
        col("_total") - col(amount_col) < col("limit")
    )
    minute_window = Window.partitionBy(*keys).orderBy(asc_nulls_first("_minute"))
    crossing_minutes_df = (
        bucketed_df.unionByName(
            opening_df.select(*keys, amount_col), allowMissingColumns=True
        )
        .groupBy(*keys, "_minute")
        .agg(F.sum(amount_col).alias(amount_col))
        .withColumn("_total", F.sum(amount_col).over(minute_window))
        .withColumn("limit", explode(lit(list(thresholds)).cast("array<bigint>")))
        .filter(crosses_threshold)
        .select(
            *keys,
            "_minute",
            "limit",
            (col("_total") - col(amount_col)).alias("_before"),
        )
    )
    event_window = Window.partitionBy(*keys, "_minute", "limit").orderBy(time_col)
    return (
        bucketed_df.join(crossing_minutes_df, [*keys, "_minute"])
        .withColumn("_total", col("_before") + F.sum(amount_col).over(event_window))
        .filter(crosses_threshold)
        .select(*keys, "limit", time_col)
    )
