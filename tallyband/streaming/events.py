"""Streaming jobs over raw events: deduplication, hourly traffic and volume alerts.

Deduplication and volume alerts expect micro-batches in ``loaded_at`` order. Row order within a batch does not matter.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, floor, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyband.functions.dates import (
    to_utc_timestamp,
    compact_timestamp,
    epoch_seconds,
    from_epoch_seconds,
)
from tallyband.operators.columns import with_pushdown_barrier
from tallyband.operators.sequences import find_threshold_crossings
from tallyband.plans.usage.feeds import counted_events, filter_timestamped_events
from tallyband.sources.incremental import BUCKETS, IncrementalTable, RunningTotals
from tallyband.sources.parquet import scan_parquet
from tallyband.sources.tables import FEED_SCHEMAS
from tallyband.streaming.arrivals import (
    WATERMARK_MARGIN,
    append_to_table,
    append_with_side_table,
    for_each_batch,
    merge_into,
    write_batch,
)

REDELIVERY_SECONDS = 7 * 24 * 3600
LATENESS_SECONDS = 2 * 3600
ALLOWANCES = (10_000_000, 100_000_000, 1_000_000_000)

UNIQUE_EVENTS_SCHEMA = FEED_SCHEMAS["usage_events"].replace(
    "loaded_at", "first_loaded_at"
)
HOURLY_TOTALS = ["event_count", "total_visit_count", "total_volume_byte"]
HOURLY_SCHEMA = "hour_start timestamp_ntz, application bigint, " + ", ".join(
    f"{name} bigint" for name in HOURLY_TOTALS
)
ALERTS_SCHEMA = (
    "mobile_no string, usage_date date, allowance_byte bigint, reached_at timestamp_ntz"
)


def _with_rejection_reason(events: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Add the event time as ``started`` and a rejection ``reason``, which is null for on-time events.

    The check uses only the row itself: an event is on time if it arrived within ``max_delay_seconds`` after it started.
    """
    timestamped_df = with_pushdown_barrier(
        events, "started", compact_timestamp(col("starttime"))
    )
    delay = col("loaded_at") - col("started")
    reason = (
        when(delay.isNull(), "bad_start")
        .when(delay < dt.timedelta(0), "too_early")
        .when(delay > dt.timedelta(seconds=max_delay_seconds), "too_late")
    )
    return timestamped_df.withColumn("reason", reason)


def start_deduplication(
    events: DataFrame,
    table_path: str,
    side_path: str,
    interval: str | None = None,
    seconds: int = REDELIVERY_SECONDS,
) -> list[StreamingQuery]:
    """Append deduplicated events with their ``first_loaded_at``. Rows more than ``seconds`` late go to the side table.

    ``dropDuplicates`` would keep an arbitrary duplicate from a batch and shuffle all of them to one task. An
    aggregation finds the earliest and combines duplicates before the shuffle. As long as files arrive in order, an
    on-time event never falls behind the watermark; any that does also goes to the side table.
    """
    flagged_df = _with_rejection_reason(events, seconds).withColumn(
        "started", to_utc_timestamp(col("started"))
    )
    on_time_df = flagged_df.filter(col("reason").isNull()).withWatermark(
        "started", f"{seconds + WATERMARK_MARGIN} seconds"
    )
    dedup_keys = [name for name in events.columns if name != "loaded_at"]
    # In a streaming query this is the micro-batch timestamp, which stays the same when a restart replays the batch.
    batch_time_df = on_time_df.withColumn("batch_time", current_timestamp())
    deduplicated_df = batch_time_df.groupBy("started", *dedup_keys).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_events_df = deduplicated_df.filter("is_new").select(
        *dedup_keys, "first_loaded_at"
    )
    input_df = flagged_df.withColumnRenamed("started", "time")
    return [
        append_with_side_table(
            new_events_df, input_df, table_path, side_path, interval, "update"
        )
    ]


def read_unique_events(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_deduplication`."""
    return scan_parquet(spark, table_path, UNIQUE_EVENTS_SCHEMA)


def _sum_hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("traffic_date", "hour_start", "application").agg(
        *[F.sum(name).alias(name) for name in HOURLY_TOTALS]
    )


def hourly_traffic_table(path: str) -> IncrementalTable:
    """Return the table of event, visit and volume totals per hour and app.

    It is partitioned by day, and partition size does not grow with traffic.
    """
    return IncrementalTable(
        RunningTotals(
            path, "traffic_date", "application", _sum_hourly_totals, buckets=1
        ),
        HOURLY_SCHEMA,
    )


def start_hourly_traffic(
    events: DataFrame,
    table_path: str,
    side_path: str,
    interval: str | None = None,
    seconds: int = LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Update the hourly table, including incomplete hours. Rows more than ``seconds`` late go to the side table.

    The stream is stateless, and a day partition is never reread once its hours are final. No watermark is needed, so
    files may arrive in any order.
    """
    flagged_df = _with_rejection_reason(events, seconds)
    hour_start = from_epoch_seconds(floor(epoch_seconds(col("started")) / 3600) * 3600)
    metrics = dict(zip(HOURLY_TOTALS, [lit(1), col("time_cnt"), col("volume_byte")]))
    on_time_df = counted_events(flagged_df.filter(col("reason").isNull()))
    hourly_df = on_time_df.withColumns(
        {
            "traffic_date": col("started").cast("date"),
            "hour_start": hour_start,
            **metrics,
        }
    )
    return [
        merge_into(
            hourly_df, _sum_hourly_totals, hourly_traffic_table(table_path), interval
        ),
        append_to_table(
            flagged_df.filter(col("reason").isNotNull()).drop("started"),
            side_path,
            interval,
        ),
    ]


def start_volume_alerts(
    events: DataFrame,
    table_path: str,
    interval: str | None = None,
    allowances: Sequence[int] = ALLOWANCES,
    buckets: int = BUCKETS,
) -> list[StreamingQuery]:
    """Append an alert in the micro-batch where a mobile number's daily volume reaches each allowance.

    There is no lateness limit, so a running total per mobile number and day is stored in a hidden table subdirectory.
    """
    keys = ["mobile_no", "usage_date"]
    volume_sum = F.sum("volume_byte").alias("volume_byte")
    totals = RunningTotals(
        table_path,
        "usage_date",
        "mobile_no",
        lambda rows: rows.groupBy(keys).agg(volume_sum),
        buckets,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = filter_timestamped_events(batch_df).withColumn(
            "usage_date", from_epoch_seconds(col("start_second")).cast("date")
        )

        def write_alerts(
            previous_totals_df: DataFrame, _updated_totals_df: DataFrame
        ) -> None:
            increments_df = dated_df.groupBy(*keys, "loaded_at").agg(volume_sum)
            crossings_df = find_threshold_crossings(
                increments_df,
                previous_totals_df,
                keys,
                "loaded_at",
                "volume_byte",
                allowances,
            )
            write_batch(
                crossings_df.toDF(*keys, "allowance_byte", "reached_at"),
                table_path,
                batch_id,
            )

        totals.add(totals.fold(dated_df), batch_id, write_alerts)

    return [for_each_batch(events, process_batch, table_path, interval)]


def read_volume_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_volume_alerts`."""
    return scan_parquet(spark, table_path, ALERTS_SCHEMA)
