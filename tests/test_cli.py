"""Test CLI command coverage and argument validation."""

import shlex
import sqlite3
from pathlib import Path

import pytest

from tallyband import cli
from tallyband.commands import COMMANDS
from tests.rows import save

SALES = "{sales_detail} {sales_promotion}"
SALES_INBOXES = "{inbox}/sales_detail {inbox}/sales_promotion"

# Each script is a sequence of commands. The last one writes a table to ``{out}`` or a directory of tables to ``{dir}``.
SCRIPTS = [
    ["query best_epoch {data} {out}"],
    [
        "sql {statement} {out} Slips={bills} Stores=csv:{exports} Rooms=sqlite:rooms@{exports}"
    ],
    [
        "daily-usage 2025-10-01 {app_usage_daily} {side}",
        "timeband-usage 20251001 {usage_events} {app_categories} {side} {out}",
    ],
    [
        "backfill {app_usage_daily} {usage_events} {app_categories} {dir} --first-day 20251011"
    ],
    ["rerun-late-days {app_usage_daily} '2025-10-12 00:00' {out}"],
    [
        "land-events {inbox}/usage_events {out} {side}",
        "compact {out} --partition-by event_partition_date",
    ],
    ["merge-monthly-usage 1 {app_usage_daily} {out}"],
    ["merge-category-edits 1 {app_categories} {out} {side}"],
    ["rolling-reach {app_usage_daily} {side} {out} --days 3"],
    ["cluster-numbers {app_usage_daily} {dir} --count 2"],
    ["predict-inactivity 20251005 {app_usage_daily} {dir}"],
    ["recommend 20251005 {app_usage_daily} {out}"],
    [f"forecast-sales 20251005 {SALES} {{dir}}"],
    [f"product-sales {SALES} {{out}} --count-once"],
    [f"location-sales {SALES} {{out}}"],
    [f"validate-sales {SALES} {{dir}}"],
    [f"merge-sales 1 {SALES_INBOXES} {{out}} {{side}}"],
    ["list-tables {source_files} {out}"],
    ["preview-tables {exports} {out}"],
    ["ingest-sqlite {source_files} listings {out}"],
    [
        "csv-schema {source_files} {side}",
        "ingest-csv {source_files} {out} --schema 'store_id bigint'",
    ],
    ["ingest-large-csv {exports}/stores.csv {out}"],
    ["ingest-large-sqlite {exports}/rooms.db rooms 'id bigint' {out}"],
    ["catalogue-images {images} {out}"],
    ["extract-features {images} {model_checkpoints} {out} --name cnn_best"],
    [
        "train-images {images} {model_checkpoints} {side} --epochs 1",
        "classify-images {images} {side} {out}",
    ],
    ["tune-head {labelled_features} {out}"],
    ["stream-daily-usage {inbox}/app_usage_daily {out}"],
    ["stream-timeband-usage {inbox}/usage_events {inbox}/app_categories {out}"],
    ["stream-unique-events {inbox}/usage_events {out} {side}"],
    ["stream-hourly-traffic {inbox}/usage_events {out} {side}"],
    ["stream-volume-alerts {inbox}/usage_events {out}"],
    [f"stream-net-sales {SALES_INBOXES} {{out}}"],
    [
        f"stream-promotion-matches {SALES_INBOXES} {{out}} {{side}} --settle --salts 2 --files-per-batch 1"
    ],
    [
        "stream-classify-images {inbox}/image_files {model_checkpoints} {out} --name cnn_best"
    ],
]


def test_every_command_has_a_script():
    assert {line.split()[0] for script in SCRIPTS for line in script} == set(COMMANDS)


@pytest.mark.parametrize(
    "line",
    [
        "daily-usage in out",
        "daily-usage 20251399 in out",
        "timeband-usage 1.10.25 a b c d",
    ],
)
def test_missing_or_malformed_date_exits_before_spark_starts(monkeypatch, line):
    monkeypatch.setattr(cli, "start_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
