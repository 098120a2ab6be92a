"""Edge-case tests for column expressions."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, unix_micros

from tallyband.functions import dates, money, parsing
from tallyband.sources.literal import create_literal_df

MAX_LONG = 2**63 - 1


@pytest.fixture
def evaluate(spark):
    """Evaluate a column expression for each input, given as a scalar or a tuple of arguments."""

    def evaluate_expression(expr_fn, types: str, inputs) -> list:
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split()))
        df = create_literal_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
        )
        return df.select(expr_fn(*map(col, df.columns))).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expr_fn, types: str, cases: dict) -> None:
        assert dict(zip(cases, evaluate(expr_fn, types, cases))) == cases

    return assert_cases


def test_parse_day_accepts_compact_and_iso_formats():
    assert {
        dates.parse_day(day) for day in ("20240229", "2024-02-29", dt.date(2024, 2, 29))
    } == {dt.date(2024, 2, 29)}


@pytest.mark.parametrize(
    "day",
    [
        None,
        "",
        "20251399",
        "2025-02-29",
        "2025-1-01",
        "2025-W40-3",
        "20251001\n",
        "202510011",
    ],
)
def test_parse_day_rejects_malformed_dates(day):
    with pytest.raises(ValueError, match="run day"):
        dates.parse_day(day)


def test_timeband(check):
    timebands = {
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
        17: "Afternoon",
        18: "Evening",
        23: "Evening",
    }
    check(
        dates.timeband, "int", timebands | dict.fromkeys([-1, 0, 5, 24, None], "Night")
    )


def test_compact_to_iso_date_does_not_validate_dates(check):
    check(
        dates.compact_to_iso_date,
        "string",
        {"20251001060000": "2025-10-01", "20251399": "2025-13-99", None: None},
    )


def test_date_parsers_require_valid_dates_in_exact_format(check):
    leap_day = dt.date(2024, 2, 29)
    invalid = [
        "2025-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "20240229",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    check(dates.iso_date, "string", {"2024-02-29": leap_day} | dict.fromkeys(invalid))
    invalid = ["20250229", "2024022", "2024022 ", "2024-02-29", " 20240229", "", None]
    check(
        dates.compact_date,
        "string",
        {"20240229": leap_day, "20240229 whenever": leap_day} | dict.fromkeys(invalid),
    )


def test_timestamps_in_dst_gap_are_preserved(check):
    gap_time = dt.datetime(2025, 10, 5, 2, 30)
    seconds = int(gap_time.replace(tzinfo=dt.UTC).timestamp())
    invalid = ["20251005240000", "20251005023060", "20251005", "202510050230001"]
    check(
        dates.compact_timestamp,
        "string",
        {"20251005023000": gap_time} | dict.fromkeys(invalid),
    )
    check(dates.epoch_seconds, "timestamp_ntz", {gap_time: seconds})
    check(dates.from_epoch_seconds, "bigint", {seconds: gap_time})
    check(
        lambda timestamp: unix_micros(dates.to_utc_timestamp(timestamp)),
        "timestamp_ntz",
        {gap_time.replace(microsecond=7): seconds * 10**6 + 7},
    )


def test_try_bigint(check):
    invalid = ["7.0", "1e2", "0x10", "N/A", "", "+", str(MAX_LONG + 1), None]
    check(
        parsing.try_bigint,
        "string",
        {"007": 7, " 7 ": 7, "+7": 7, "-7": -7} | dict.fromkeys(invalid),
    )


def test_try_money(check):
    valid = {"1.005": "1.01", "-1.005": "-1.01", " 1e2 ": "100", ".5": "0.5"}
    invalid = ["1,200.00", "NaN", "", "9999999999999999.995", None]
    check(
        parsing.try_money,
        "string",
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_try_money_handles_extreme_exponents(check):
    valid = dict.fromkeys(
        [
            "1e-999999999",
            "-1E-15000000",
            "0e99",
            " 0.0e+999999999999 ",
            "1e-" + "9" * 400,
        ],
        "0",
    )
    valid |= {
        "5e-3": "0.01",
        "0." + "0" * 59 + "7e61": "70",
        "1" + "0" * 60 + "e-60": "1",
    }
    invalid = ["1e999999999", "1e16", "e5", "0e", "1e-\u0669" + "9" * 8, "1e1e1"]
    check(
        parsing.try_money,
        "string",
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_strict_parsers_return_null_for_invalid_input(check):
    parsers = parsing.STRICT_PARSERS
    check(
        parsers["bigint"],
        "string",
        {"-01": -1} | dict.fromkeys([" 1", "1\n", "1.0", str(MAX_LONG + 1)]),
    )
    check(
        parsers["double"],
        "string",
        {"1.": 1, "-.5E1": -5} | dict.fromkeys(["NaN", "inf", "1d", " 1", "."]),
    )
    check(
        parsers["boolean"],
        "string",
        {"TRUE": True, "False": False} | dict.fromkeys(["t", "yes", "1", "true "]),
    )


def test_net_amount(check):
    cases = {
        (Decimal(5), None): 5,
        (None, Decimal(2)): None,
        (Decimal(1), Decimal(2)): -1,
    }
    check(money.net_amount, "decimal(38,2) decimal(38,2)", cases)


def test_line_cost(check):
    check(
        money.line_cost,
        "bigint bigint",
        {(3, 20): 60, (0, 20): 0, (-2, -5): 0, (None, 1): 0, (MAX_LONG, 2): None},
    )


def test_change_due(check):
    null_cases = [(100, 100), (100, 70), (None, 1), (-1, MAX_LONG)]
    check(
        money.change_due, "bigint bigint", {(70, 100): 30} | dict.fromkeys(null_cases)
    )


def test_bill_charges_do_not_compound(evaluate):
    totals = evaluate(
        money.bill_total, "double double", [(100.0, 10.0), (100.0, 200.0), (None, 1.0)]
    )
    assert totals == [pytest.approx(105.3), pytest.approx(-117), None]
