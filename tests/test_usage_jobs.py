"""Tests for the usage jobs against hand-computed examples, including how they update their output tables."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from tallyband.operators import joins
from tallyband.operators.columns import SchemaError
from tallyband.plans.usage import audits, backfill, daily, landing, merges, timeband
from tallyband.plans.usage.feeds import DAILY_MEASURES, DAY, EVENT_MEASURES
from tallyband.sources.folders import Ledger
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import list_parquet_files_by_partition, feed, after_noon, save

VIDEO_CATEGORY = {"category_level_2": "Video", "category_level_3": "Clips"}
SOCIAL_DAY = (3, 90, 1500, 1100, 300)
CHAT_DAY = (2, 60, 1000, 700, 200)
VIDEO_DAY = (1, 30, 500, 400, 100)


@pytest.fixture
def usage(spark):
    return feed(
        spark,
        "app_usage_daily",
        dict(zip(DAILY_MEASURES, CHAT_DAY)),
        dict(zip(DAILY_MEASURES, VIDEO_DAY)) | VIDEO_CATEGORY,
        {"count_trans": 5, "upload_byte": 0},
        {"partition_date": "2025-10-02"},
        {"partition_date": "2025-10-03", "duration": None},
    )


@pytest.fixture
def events(spark):
    return feed(
        spark,
        "usage_events",
        dict(zip(EVENT_MEASURES, (1, 20, 300, 50)), ld_hour=6),
        dict(zip(EVENT_MEASURES, (1, 30, 400, 100)), ld_hour=11, application=2),
        dict(zip(EVENT_MEASURES, (1, 40, 400, 150)), ld_hour=None),
        {"application": 9},
        {"time_cnt": 0},
        {"starttime": "20251002060000"},
    )


@pytest.fixture
def categories(spark):
    return feed(
        spark,
        "app_categories",
        {},
        {"application_id": 2, "level_2": "Video", "level_3": "Clips", "priority": "1"},
    )


def test_daily_totals(usage):
    expected = [
        ("level_1", "Social", SOCIAL_DAY),
        ("level_2", "Chat", CHAT_DAY),
        ("level_2", "Video", VIDEO_DAY),
        ("level_3", "Chat", CHAT_DAY),
        ("level_3", "Clips", VIDEO_DAY),
        ("level_4", None, SOCIAL_DAY),
    ]
    rows = [
        ("m1", "s1", level, name, None, "2025-10-01", *totals)
        for level, name, totals in expected
    ]
    assert_same_rows(daily.app_category_daily(usage, ["20251001"]), rows)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, set_conf, monkeypatch):
    if request.param == "shuffled":
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.parametrize("match_level, chat_copies", [(False, 2), (True, 1)])
def test_join_fans_out_unless_level_is_in_join_key(
    events, categories, usage, either_join, match_level, chat_copies
):
    morning_chat = (1, 20, 350, 300, 50)
    night = (1, 40, 550, 400, 150)
    expected = [
        ("level_1", "Social", "1", 2, 50, 850, 700, 150, *SOCIAL_DAY, "Morning"),
        ("level_1", "Social", None, *night, *SOCIAL_DAY, "Night"),
        ("level_2", "Video", "1", *VIDEO_DAY, *VIDEO_DAY, "Morning"),
        ("level_3", "Clips", "1", *VIDEO_DAY, *VIDEO_DAY, "Morning"),
    ]
    for level in ["level_2", "level_3"] * chat_copies:
        expected += [
            (level, "Chat", None, *morning_chat, *CHAT_DAY, "Morning"),
            (level, "Chat", None, *night, *CHAT_DAY, "Night"),
        ]
    result_df = timeband.app_category_timeband(
        events, categories, daily.app_category_daily(usage), ["20251001"], match_level
    )
    assert_same_rows(result_df, [("s1", "m1", *row, "2025-10-01") for row in expected])


def test_integer_msisdn_joins_to_string_mobile_number(spark, categories):
    events_df = feed(spark, "usage_events", {}).withColumn("msisdn", lit(42))
    usage_df = feed(spark, "app_usage_daily", {"mobile_no": "42"})
    assert (
        timeband.app_category_timeband(
            events_df, categories, daily.app_category_daily(usage_df)
        ).count()
        == 5
    )
    assert_same_rows(
        audits.usage_drop_audit(events_df, categories, usage_df).select("outcome"),
        [("used",)],
    )


def test_day_without_usage_writes_readable_empty_tables(
    spark, out, usage, events, categories
):
    assert (
        daily.run_daily_job(
            spark, "20251003", save(usage, f"{out}/usage"), f"{out}/daily"
        ).count()
        == 0
    )
    input_paths = (
        save(events, f"{out}/events"),
        save(categories, f"{out}/categories"),
        f"{out}/daily",
    )
    assert (
        timeband.run_timeband_job(
            spark, "20251003", *input_paths, f"{out}/bands"
        ).count()
        == 0
    )


def test_rerun_overwrites_only_its_date_partition(
    spark, out, usage, events, categories
):
    usage.write.partitionBy("partition_date").parquet(f"{out}/usage")
    input_paths = (
        save(events, f"{out}/events"),
        save(categories, f"{out}/categories"),
        f"{out}/daily",
    )
    for day in ("20251001", "20251002", "20251001"):
        daily.run_daily_job(spark, day, f"{out}/usage", f"{out}/daily")
        timeband.run_timeband_job(spark, day, *input_paths, f"{out}/bands")
    for table, row_counts in {"daily": (6, 4), "bands": (12, 5)}.items():
        days = [dt.date(2025, 10, 1), dt.date(2025, 10, 2)]
        assert_same_rows(
            spark.read.parquet(f"{out}/{table}").groupBy(DAY).count(),
            zip(days, row_counts),
        )


@pytest.mark.parametrize("day", [None, "20251399"])
def test_invalid_run_date_raises_before_reading_inputs(spark, day):
    with pytest.raises(ValueError, match="run day"):
        daily.run_daily_job(spark, day, "absent", "absent")
    with pytest.raises(ValueError, match="run day"):
        timeband.run_timeband_job(spark, day, *["absent"] * 4)


def test_missing_or_mistyped_columns_raise_schema_error(usage, events, categories):
    totals_df = daily.app_category_daily(usage)
    with pytest.raises(SchemaError, match="duration is string"):
        daily.app_category_daily(usage.withColumn("duration", lit("1")))
    with pytest.raises(SchemaError, match="ld_hour is missing"):
        timeband.app_category_timeband(events.drop("ld_hour"), categories, totals_df)
    with pytest.raises(SchemaError, match="level_4 is missing"):
        timeband.app_category_timeband(events, categories.drop("level_4"), totals_df)
    with pytest.raises(SchemaError, match="total_visit_count is missing"):
        timeband.app_category_timeband(events, categories, usage)


def test_late_rows_rebuild_only_affected_partitions(spark, out, usage):
    daily.publish_affected_days(usage, usage, out)
    files_before = list_parquet_files_by_partition(out)["2025-10-01"]
    late_df = feed(
        spark,
        "app_usage_daily",
        {"partition_date": "2025-10-02"},
        {"partition_date": "2025-10-09"},
        {"duration": 0},
    )
    expected_df = daily.app_category_daily(usage.union(late_df))
    for _ in range(2):
        assert daily.publish_affected_days(usage.union(late_df), late_df, out) == [
            dt.date(2025, 10, 2),
            dt.date(2025, 10, 9),
        ]
        assert_same_rows(
            spark.read.schema(expected_df.schema)
            .parquet(out)
            .select(expected_df.columns),
            expected_df,
        )
    assert daily.publish_affected_days(usage, late_df.limit(0), out) == []
    assert list_parquet_files_by_partition(out)["2025-10-01"] == files_before


BACKFILL_REPORT = [
    ("2025-10-01", 6, 6000, 12, 6000),
    ("2025-10-02", 4, 4, 5, 10),
    ("2025-10-03", 0, 0, 0, 0),
]


def test_backfill_resumes_without_reprocessing_completed_days(
    out, usage, events, categories
):
    job = backfill.Backfill(usage, events, categories, out)
    assert job.run(days_per_step=1, max_steps=1) == [("daily", ["2025-10-01"])]
    files_before = list_parquet_files_by_partition(f"{out}/daily")["2025-10-01"]
    assert collect_sorted_rows(job.report())[0] == ("2025-10-01", 6, 6000, 0, 0)
    assert job.run() == [
        ("daily", ["2025-10-02", "2025-10-03"]),
        ("timeband", ["2025-10-01", "2025-10-02", "2025-10-03"]),
    ]
    assert job.run() == []
    assert list_parquet_files_by_partition(f"{out}/daily")["2025-10-01"] == files_before
    assert_same_rows(job.report(), BACKFILL_REPORT)


def test_backfill_reprocesses_written_but_uncommitted_days(
    out, usage, events, categories, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(Ledger, "record", lambda *_: None)
        backfill.Backfill(usage.limit(1), events, categories, out).run()
    job = backfill.Backfill(usage, events, categories, out, last_day="20251002")
    job.run()
    assert_same_rows(job.report(), BACKFILL_REPORT[:2])


def test_landing_accepts_or_quarantines_each_row_once(spark, out):
    rejected = {
        "bad_day": {"starttime": "20250931120000", "dw_byte": 0},
        "bad_measure": {"ul_kbyte": None},
    }
    raw_df = feed(
        spark,
        "usage_events",
        {},
        {},
        {"msisdn": None, "starttime": "20251002"},
        *rejected.values(),
    )
    for _ in range(2):
        assert (
            landing.land_usage_events(
                raw_df, f"{out}/events", f"{out}/quarantine"
            ).count()
            == 3
        )
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    for reason, row in rejected.items():
        assert_same_rows(
            quarantine_df.filter(col("reason") == reason).select(raw_df.columns),
            feed(spark, "usage_events", row),
        )
    assert set(list_parquet_files_by_partition(f"{out}/events")) == {
        "2025-10-01",
        "2025-10-02",
    }


def test_rerun_moves_changed_row_between_landing_and_quarantine(spark, out):
    for measure, counts in [(0, (0, 1)), (1, (1, 0)), (0, (0, 1))]:
        landed_df = landing.land_usage_events(
            feed(spark, "usage_events", {"dw_byte": measure}), f"{out}/a", f"{out}/b"
        )
        assert (landed_df.count(), spark.read.parquet(f"{out}/b").count()) == counts


def test_union_deliveries_aligns_different_schemas(spark):
    base_df = feed(
        spark, "app_usage_daily", {"partition_date": "someday", "duration": 9}
    ).drop("loaded_at")
    reordered_df = base_df.select(base_df.columns[::-1]).withColumnRenamed(
        "partition_date", DAY
    )
    union_df = landing.union_deliveries(
        [base_df, reordered_df, base_df.drop("partition_date")],
        [base_df.toDF(*"abcdefghijkl")],
    )
    other_values = ("Social", "Chat", "Chat", None, 1, 9, 1, 1, 1, None)
    assert_same_rows(
        union_df,
        [
            ("m1", "s1", day, *other_values)
            for day in ("someday", "someday", "someday", None)
        ],
    )
    with pytest.raises(SchemaError, match="duration is missing"):
        landing.union_deliveries([base_df.drop("duration")])
    with pytest.raises(SchemaError, match="positional"):
        landing.union_deliveries([base_df], [base_df.drop("duration")])


def test_active_days_are_deduplicated_across_batches(spark, out):
    first_df = feed(
        spark,
        "app_usage_daily",
        {"partition_date": "2025-10-31"},
        {"partition_date": "2025-09-30"},
    )
    second_df = feed(
        spark,
        "app_usage_daily",
        {"partition_date": "2025-10-31"},
        {"partition_date": "2025-09-01"},
    )
    merged = [
        merges.merge_monthly_usage(*batch, out)
        for batch in [(first_df, 1), (second_df, 2), (second_df, 2)]
    ]
    assert merged == [True, True, False]
    monthly_df = (
        merges.monthly_usage_table(out).read(spark).filter("category_level = 'level_1'")
    )
    assert_same_rows(
        monthly_df.select("usage_month", "total_visit_count", "active_days"),
        [("2025-09", 2, 2), ("2025-10", 2, 1)],
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_category_merge_is_order_independent(spark, out, order):
    expected = [
        {"updated_at": after_noon(days=1), "level_1": None},
        {"application_id": 2, "level_4": ""},
    ]
    batches = [
        [{}, expected[1], {"application_id": None}],
        [expected[0], {"application_id": 2}, {"updated_at": None}],
    ]
    for batch_id, i in enumerate(order):
        merges.merge_category_edits(
            feed(spark, "app_categories", *batches[i]),
            batch_id,
            f"{out}/apps",
            f"{out}/bad",
        )
    assert_same_rows(
        merges.category_master_table(f"{out}/apps").read(spark),
        feed(spark, "app_categories", *expected),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/bad").select("application_id")
    ) == [(None,)]
