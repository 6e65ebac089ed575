"""Boundary-value tests for column functions. Malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from showledger import run_dates
from showledger.functions import display, money, scores, text, times, values
from tests.support import at, frame, to_epoch_millis


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert a column expression's output for inputs `x`, or `x` and `y`, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_column_values(column, schema, cases):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        assert [
            row[0] for row in frame(session, schema, inputs).select(column).collect()
        ] == list(cases.values())

    return assert_column_values


def test_zero_or_out_of_range_epoch_millis_are_null(check):
    cases = {
        to_epoch_millis("2025-03-09 02:30:00.123"): at("2025-03-09 02:30:00.123"),
        to_epoch_millis("0001-01-01"): datetime.min,
        to_epoch_millis("0001-01-01") - 1: None,
        to_epoch_millis("9999-12-31 23:59:59.999"): at("9999-12-31 23:59:59.999"),
        to_epoch_millis("2025-01-01") * 1000: None,
        -(2**63): None,
        0: None,
        None: None,
    }
    check(times.from_epoch_millis("x"), "x bigint", cases)


def test_epoch_text_must_be_plain_digits(check):
    cases = {
        "1000": at("1970-01-01 08:00:01"),
        " 1000": None,
        "1e3": None,
        "soon": None,
        "9" * 30: None,
        "0": None,
    }
    check(times.from_epoch_text("x"), "x string", cases)


def test_clock_text_requires_valid_timestamp_in_exact_format(check):
    invalid = ["2025-02-30 00:00:00", "2025-01-01 24:00:00", "0000-01-01 00:00:00"]
    malformed = ["2025-01-01", "2025-01-01 00:00:00\n"]
    cases = {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        **dict.fromkeys(invalid + malformed),
    }
    check(times.from_clock_text("x"), "x string", cases)


def test_serial_dates_round_to_nearest_second_and_floor_to_date(check):
    invalid = dict.fromkeys([float("nan"), float("inf"), -1e300, 2958466.0, None])
    check(
        times.from_serial("x"),
        "x double",
        {45566.499999: at("2024-10-01 12:00"), **invalid},
    )
    check(
        times.serial_to_date("x"),
        "x double",
        {45566.9999999: date(2024, 10, 1), -0.5: date(1899, 12, 29), **invalid},
    )


def test_business_day_starts_at_4am(check):
    cases = {
        at("2025-01-01 03:59:59.999"): date(2024, 12, 31),
        at("2025-01-01 04:00"): date(2025, 1, 1),
        None: None,
    }
    check(times.business_day("x"), "x timestamp_ntz", cases)


def test_week_start_and_month_text(check):
    sunday = at("2025-03-09 02:30")
    monday = at("2025-03-10")
    check(
        times.week_start_monday("x"),
        "x timestamp_ntz",
        {sunday: date(2025, 3, 3), monday: date(2025, 3, 10)},
    )
    check(
        times.week_start_sunday("x"),
        "x timestamp_ntz",
        {sunday: date(2025, 3, 9), monday: date(2025, 3, 9)},
    )
    check(
        times.month_text("x"),
        "x timestamp_ntz",
        {at("2024-12-31 23:59:59"): "2024-12", None: None},
    )


def test_minutes_between_truncates_toward_zero_and_ignores_dst(check):
    start = at("2025-03-09 01:00")
    cases = {
        (start, at("2025-03-09 04:00:59.999")): 180,
        (start, at("2025-03-09 00:58:30")): -1,
    }
    check(times.minutes_between("x", "y"), "x timestamp_ntz, y timestamp_ntz", cases)


def test_unit_conversions_preserve_precision(check):
    check(
        money.from_cents("x"),
        "x bigint",
        {10**17 + 1: Decimal("1000000000000000.01"), 2**62: None, None: None},
    )
    check(money.from_fee_units("x"), "x bigint", {-123457: Decimal("-1.23457")})
    check(money.from_per_mille("x"), "x int", {125: Decimal("0.125")})


def test_amount_text_accepts_only_plain_numbers(check):
    malformed = [
        "1.234",
        "1.",
        ".5",
        " 1",
        "1\n",
        "+1",
        "1,000",
        "¥1",
        "１",
        "1234567890123",
        "",
    ]
    check(
        money.from_amount_text("x"),
        "x string",
        {"-2.5": Decimal("-2.5"), "7": 7, **dict.fromkeys(malformed)},
    )


def test_ratios_handle_division_by_zero(check):
    check(
        money.ratio("x", "y"),
        "x int, y int",
        {(1, 4): 0.25, (1, 0): None, (None, 2): None},
    )
    check(
        money.ratio("x", "y", on_zero=0), "x int, y int", {(1, 0): 0.0, (1, None): None}
    )
    rates = {
        (1, 32): Decimal("0.0313"),
        (19999, 20000): Decimal(1),
        (2, 3): Decimal("0.6667"),
        (0, 0): None,
    }
    check(money.rounded_rate("x", "y"), "x bigint, y bigint", rates)


def test_path_level_falls_back_to_last_level(check):
    check(
        text.path_level("x", 3),
        "x string",
        {"a>b>c>d": "c", "a> b": " b", "a": "a", "": "", None: None},
    )


def test_blank_values_become_null_without_trimming(check):
    check(
        text.blank_to_null("x"),
        "x string",
        {"": None, "-": None, " ": " ", "- ": "- ", None: None},
    )


def test_sql_literals_preserve_special_characters_and_timestamps(check):
    check(
        values.decode("x", {1: "it's", -1: "a\\b"}, "?"),
        "x int",
        {1: "it's", -1: "a\\b", 2: "?", None: "?"},
    )
    check(
        expr(values.literal(at("2025-03-09 02:30"))),
        "x int",
        {0: at("2025-03-09 02:30")},
    )


def test_display_text_rounds_half_away_from_zero(check):
    amounts = {
        "12500": "1.3万",
        "10000": "1.0万",
        "9999.95": "10000.0元",
        "-0.05": "-0.1元",
        "-0.04": "0.0元",
    }
    check(
        display.format_amount("x"),
        "x decimal(18,2)",
        {Decimal(amount): label for amount, label in amounts.items()},
    )
    shares = {
        (Decimal(1), Decimal(32)): "3.13%",
        (Decimal(5), Decimal(5)): "100.00%",
        (Decimal(1), Decimal(0)): None,
    }
    check(display.format_percent("x", "y"), "x decimal(18,2), y decimal(18,2)", shares)
    check(
        display.rate_band("x"),
        "x double",
        {0.9: "green", 0.6: "yellow", 0.3: "orange", 0.29: "red", None: None},
    )


def test_scores_at_breakpoints(check):
    check(
        scores.roi_score("x"),
        "x double",
        {-1.0: 0, 5.9: 0, 6.0: 0.8, 8.0: 1, 10.0: 1.1, 11.0: 1.2, None: None},
    )
    cases = {
        0.1: 1.5,
        0.2: 1.5,
        0.25: 1.125,
        0.3: 1,
        0.4: 0.888889,
        0.6: 0,
        0.7: 0,
        None: None,
    }
    check(scores.share_score("x"), "x double", cases)


def test_first_of_month_reports_previous_month():
    assert run_dates.month_to_date(at("2025-01-01 07:00")) == (
        date(2024, 12, 1),
        date(2024, 12, 31),
    )
    assert run_dates.month_before(date(2025, 3, 31)) == date(2025, 2, 28)
