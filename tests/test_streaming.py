"""Tests for the streaming jobs. Queries restart after each input batch, and some tests also replay a micro-batch."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from tallyband.operators.filters import split_by_arrival
from tallyband.plans.sales import duckdb_sql as sales_sql
from tallyband.plans.usage import duckdb_sql as usage_sql
from tallyband.sources.tables import load_table
from tallyband.streaming import arrivals, events, sales, usage
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import NOON, feed, after_noon, save

SALES_FEEDS = ("sales_detail", "sales_promotion")


class StreamingJobHarness:
    """Test harness for a streaming job with one input directory per feed and one output table."""

    def __init__(self, spark, base_dir: str, feed_names: tuple[str, ...], start):
        self.spark = spark
        self.start = start
        self.table = f"{base_dir}/table"
        self.deliveries = 0
        self.inboxes = {name: f"{base_dir}/{name}" for name in feed_names}
        for input_dir in self.inboxes.values():
            Path(input_dir).mkdir()

    def deliver(self, *dfs) -> list:
        """Write each DataFrame to its feed's input directory, run until all are processed, and return the queries."""
        self.deliveries += 1
        for input_dir, df in zip(self.inboxes.values(), dfs):
            save(df, f"{input_dir}/{self.deliveries}.parquet")
        streams = [
            arrivals.read_feed_stream(self.spark, input_dir, name)
            for name, input_dir in self.inboxes.items()
        ]
        queries = self.start(*streams, self.table)
        arrivals.await_streams(queries)
        return queries

    def deliver_rows(self, *row_overrides: list[dict]) -> list:
        return self.deliver(
            *[
                feed(self.spark, name, *rows)
                for name, rows in zip(self.inboxes, row_overrides)
            ]
        )

    def forget_last_commit(self) -> None:
        """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.table, "_checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f"*{last_batch_id}.crc"),
        ]:
            path.unlink()


def make_event(hours: float, delay_hours: float = 0, **overrides) -> dict:
    return {
        "starttime": f"{after_noon(hours=hours):%Y%m%d%H%M%S}",
        "loaded_at": after_noon(hours=hours + delay_hours),
        **overrides,
    }


def count_state_rows(queries: list) -> int:
    return sum(
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    )


def replay_out_of_order(harness: StreamingJobHarness, data_dir: str) -> None:
    """Process the late rows before the early ones, forcing a replay of the first micro-batch in between."""
    splits = [
        split_by_arrival(
            load_table(harness.spark, data_dir, name), ["2025-10-01 01:00"]
        )
        for name in harness.inboxes
    ]
    early_dfs, late_dfs = zip(*splits)
    harness.deliver(*late_dfs)
    harness.forget_last_commit()
    harness.deliver(*early_dfs)


def test_daily_usage_matches_batch_result(spark, out, awkward_dir):
    harness = StreamingJobHarness(
        spark, out, ("app_usage_daily",), usage.start_daily_usage
    )
    replay_out_of_order(harness, awkward_dir)
    assert_matches_sql(
        usage.daily_usage_table(harness.table).read(spark),
        usage_sql.SUM_DAILY_USAGE,
        awkward_dir,
    )


def test_timeband_usage_matches_batch_result(spark, out, awkward_dir):
    categories_df = load_table(spark, awkward_dir, "app_categories")
    harness = StreamingJobHarness(
        spark,
        out,
        ("usage_events",),
        lambda df, path: usage.start_timeband_usage(df, categories_df, path),
    )
    replay_out_of_order(harness, awkward_dir)
    assert_matches_sql(
        usage.timeband_usage_table(harness.table).read(spark),
        usage_sql.SUM_TIMEBAND_USAGE,
        awkward_dir,
    )


def test_net_sales_match_batch_result(spark, out, awkward_dir):
    harness = StreamingJobHarness(spark, out, SALES_FEEDS, sales.start_net_sales)
    replay_out_of_order(harness, awkward_dir)
    assert_matches_sql(
        sales.net_sales_table(harness.table).read(spark),
        sales_sql.NET_SALES_BY_LOCATION_DAY,
        awkward_dir,
    )


def test_deduplication_writes_each_event_once_and_evicts_state(spark, out):
    harness = StreamingJobHarness(
        spark,
        out,
        ("usage_events",),
        partial(events.start_deduplication, side_path=f"{out}/side"),
    )
    week = 7 * 24
    harness.deliver_rows(
        [
            make_event(0, 2),
            make_event(0, 1),
            make_event(0, 3),
            make_event(0, 1, msisdn=None),
            make_event(week),
            make_event(900, -899),
        ]
    )
    harness.deliver_rows(
        [
            make_event(0, week),
            make_event(0, week, msisdn=None),
            make_event(0, week, dw_byte=-1),
            make_event(week),
        ]
    )
    queries = harness.deliver_rows(
        [
            make_event(0, week + 1),
            make_event(3 * week),
            make_event(3 * week, starttime="20251001"),
        ]
    )
    expected = [
        ("m1", 1, 1),
        (None, 1, 1),
        ("m1", 1, week),
        ("m1", -1, week),
        ("m1", 1, 3 * week),
    ]
    result_df = events.read_unique_events(spark, harness.table).select(
        "msisdn", "dw_byte", "first_loaded_at"
    )
    assert_same_rows(
        result_df,
        [
            (msisdn, volume, after_noon(hours=hours))
            for msisdn, volume, hours in expected
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/side").select("reason"),
        zip(["too_early", "too_late", "bad_start"]),
    )
    assert count_state_rows(queries) == 1


def test_deduplication_is_exactly_once_on_batch_replay(spark, out, set_conf):
    set_conf("spark.sql.streaming.noDataMicroBatches.enabled", False)
    harness = StreamingJobHarness(
        spark,
        out,
        ("usage_events",),
        partial(events.start_deduplication, side_path=f"{out}/side"),
    )
    for rows in (
        [make_event(0)],
        [make_event(0, 1), make_event(1)],
        [make_event(1, 1), make_event(2)],
    ):
        harness.deliver_rows(rows)
        harness.forget_last_commit()
    result_df = events.read_unique_events(spark, harness.table).select(
        "first_loaded_at"
    )
    assert_same_rows(result_df, [(after_noon(hours=hours),) for hours in range(3)])


def test_rows_behind_watermark_are_routed_to_side_output(spark, out):
    harness = StreamingJobHarness(
        spark,
        out,
        ("usage_events",),
        partial(events.start_deduplication, side_path=f"{out}/side"),
    )
    harness.deliver_rows([make_event(1000)])
    harness.deliver_rows([make_event(0), make_event(831), make_event(832)])
    side_output_df = spark.read.parquet(f"{out}/side").select("reason", "loaded_at")
    assert_same_rows(
        side_output_df,
        [("out_of_order", after_noon(hours=hours)) for hours in (0, 831)],
    )
    assert events.read_unique_events(spark, harness.table).count() == 2


def test_hourly_traffic_accepts_events_within_allowed_lateness(spark, out, set_conf):
    harness = StreamingJobHarness(
        spark,
        out,
        ("usage_events",),
        partial(events.start_hourly_traffic, side_path=f"{out}/side"),
    )
    set_conf("spark.sql.streaming.noDataMicroBatches.enabled", False)
    harness.deliver_rows(
        [
            make_event(0),
            make_event(0),
            make_event(0.5, time_cnt=0),
            make_event(2.75, application=None),
        ]
    )
    harness.forget_last_commit()
    set_conf("spark.sql.streaming.noDataMicroBatches.enabled", True)
    dst_gap_hour = 3 * 24 + 14
    queries = harness.deliver_rows(
        [
            make_event(0.75, 2, dw_byte=10),
            make_event(0.75, 2.001),
            make_event(dst_gap_hour),
        ]
    )
    expected = [
        (NOON, 1, 3, 3, 15),
        (after_noon(hours=2), None, 1, 1, 2),
        (after_noon(hours=dst_gap_hour), 1, 1, 1, 2),
    ]
    assert_same_rows(events.hourly_traffic_table(harness.table).read(spark), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/side").select("reason"), [("too_late",)]
    )
    assert count_state_rows(queries) == 0
    harness.deliver_rows([make_event(0)])
    assert (
        events.hourly_traffic_table(harness.table)
        .read(spark)
        .filter("event_count = 4")
        .count()
        == 1
    )


def test_volume_alert_fires_once_in_batch_that_crosses_threshold(spark, out):
    harness = StreamingJobHarness(
        spark,
        out,
        ("usage_events",),
        lambda *args: events.start_volume_alerts(*args, allowances=[10, 20, 30]),
    )
    harness.deliver_rows(
        [
            make_event(3),
            make_event(2, dw_byte=7),
            make_event(1),
            make_event(1, msisdn=None, dw_byte=99),
        ]
    )
    first_alert = ("m1", NOON.date(), 10, after_noon(hours=2))
    assert_same_rows(events.read_volume_alerts(spark, harness.table), [first_alert])
    harness.forget_last_commit()
    harness.deliver_rows(
        [make_event(24), make_event(0, 900, dw_byte=6), make_event(0, 901, dw_byte=10)]
    )
    harness.deliver_rows([make_event(999, time_cnt=0)])
    later_alerts = [
        ("m1", NOON.date(), allowance, after_noon(hours=901)) for allowance in (20, 30)
    ]
    assert_same_rows(
        events.read_volume_alerts(spark, harness.table), [first_alert, *later_alerts]
    )
    totals_df = spark.read.parquet(
        f"{harness.table}/_totals/usage_date={NOON.date()}"
    ).select("slot", "volume_byte")
    assert_same_rows(totals_df, [(1, 12), (0, 30)])


def test_promotions_join_within_two_days_before_or_after_sale(spark, out):
    def make_line(receipt: str | None, hours: float, **overrides) -> dict:
        # The later rows fall after a daylight saving time transition in the session time zone.
        return {
            "running_no": receipt,
            "loaded_at": after_noon(hours=48 + hours),
            **overrides,
        }

    def start_queries(detail_df, promotion_df, table_path: str) -> list:
        match_queries = sales.start_promotion_matches(
            detail_df, promotion_df, table_path, f"{out}/side", salts=3
        )
        return match_queries + sales.start_net_sales(
            detail_df, promotion_df, f"{out}/net"
        )

    harness = StreamingJobHarness(spark, out, SALES_FEEDS, start_queries)
    harness.deliver_rows(
        [make_line("1", 0), make_line("1", 0), make_line("3", 0), make_line(None, 48)],
        [make_line("2", 0), make_line(None, 48)],
    )
    harness.deliver_rows(
        [make_line("02", 48)],
        [
            make_line("1", 48),
            make_line("1", 48, discount_amount="bad"),
            make_line("3", 48.001),
        ],
    )
    queries = harness.deliver_rows([make_line("4", 200)], [make_line("9", 200)])
    assert count_state_rows(queries) == 1 + 3
    sales.advance_match_watermark(spark, harness.table)
    assert count_state_rows(harness.deliver()) == 0
    matched_rows = [(1, 1, True), (1, None, True)] * 2 + [(2, 1, True)]
    expected = matched_rows + [(receipt, None, False) for receipt in (3, None, 4)]
    matches_df = sales.read_promotion_matches(spark, harness.table)
    assert_same_rows(
        matches_df.select("running_no", "discount_amount", "matched"), expected
    )
    harness.deliver_rows([make_line("5", 300)])
    assert_same_rows(
        spark.read.parquet(f"{out}/side").select("running_no", "reason"),
        [(5, "out_of_order")],
    )
    assert_same_rows(
        sales.net_sales_table(f"{out}/net").read(spark), [(1, NOON.date(), 7 * 10 - 5)]
    )


def test_query_failure_stops_other_queries(spark, out):
    save(feed(spark, "usage_events", {}), f"{out}/inbox/1.parquet")
    stream_df = arrivals.read_feed_stream(spark, f"{out}/inbox", "usage_events")
    healthy_query = arrivals.append_to_table(stream_df, f"{out}/healthy", "1 second")
    failing_query = arrivals.for_each_batch(
        stream_df, lambda _df, _batch_id: 1 / 0, f"{out}/failing", "1 second"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        arrivals.await_streams([healthy_query, failing_query])
    assert not healthy_query.isActive
