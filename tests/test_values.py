"""Test parsing of money, quantity and timestamp strings. The invalid values are synthetic."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tillbook.common.frames import create_local_df
from tillbook.functions import dates, values
from tillbook.period import DEFAULT_PERIOD, Period, get_week_start

NUMBER_PATTERN = (
    r" *[+-]?([0-9]{1,16}\.?[0-9]{0,8}|\.[0-9]{1,8})([eE][+-]?[0-9]{1,2})? *"
)


def evaluate(spark, expression, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text STRING")
    return dict(collect_rows(df.selectExpr("text", f"{expression} AS value")))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_parsing(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid_inputs = {
        **{
            "12.50": "12.5",
            " 7 ": "7",
            "-3.1": "-3.1",
            "+.5": "0.5",
            "5.": "5",
            "1.5e2": "150",
        },
        **{
            "0.00005": "0.0001",
            "-0.00005": "-0.0001",
            "0.00004": "0",
            "0e999": "0",
            "1e-999999999": "0",
        },
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "12,50",
        "NaN",
        "inf",
        "1_000",
        "1e14",
        "1e999999999",
        "5d",
        "7\n",
        "\t7",
        "٣",
        ".",
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, values.parse_money("text"), expected) == expected
    assert set(evaluate(spark, values.money("text"), invalid_inputs).values()) == {0}


def test_extract_shop_money_is_independent_of_json_formatting(spark):
    shop_money = '"shop_money":{"amount":"4.90","currency_code":"EUR"}'
    presentment_money = '"presentment_money":{"amount":"5.30","currency_code":"USD"}'
    compact_json = f"{{{shop_money},{presentment_money}}}"
    valid_inputs = [
        compact_json,
        f"{{{shop_money}}}",
        f"{{{presentment_money},{shop_money}}}",
        compact_json.replace(":", ": "),
        f"{compact_json}\n",
    ]
    valid_inputs += [
        compact_json.replace('"4.90"', "4.90"),
        compact_json.replace("4.90", r"\u0034.90"),
    ]
    invalid_inputs = [
        None,
        "",
        f"{{{presentment_money}}}",
        compact_json[:-1],
        f"{compact_json} junk",
        f"{compact_json},{{}}",
        f"[{compact_json}]",
    ]
    expected = dict.fromkeys(valid_inputs, "4.90") | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, values.extract_shop_money("text"), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_quantity_parsing(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    expected = {
        None: 0,
        "": 0,
        "3": 3,
        " 3 ": 3,
        "2.9": 2,
        "-2.9": -2,
        "1e1": 10,
        "0.99999999999999999999": 0,
    }
    expected["2147483647.9"] = 2147483647
    expected |= dict.fromkeys(
        [" ", "many", "6 pcs", "2147483648", "-2147483648", "1e30"]
    )
    assert evaluate(spark, values.quantity("text"), expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(re.compile(NUMBER_PATTERN), fullmatch=True),
        min_size=20,
        max_size=60,
    )
)
def test_numeric_parsing_matches_python_decimal(spark, texts):
    decimals = {text: Decimal(text.strip()) for text in texts}
    rounded = {
        text: value.quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(200))
        for text, value in decimals.items()
    }
    expected_amounts = {
        text: value if abs(value) < 10**14 else None for text, value in rounded.items()
    }
    expected_quantities = {
        text: int(value) if abs(value) < 2**31 else None
        for text, value in decimals.items()
    }
    assert evaluate(spark, values.parse_money("text"), texts) == expected_amounts
    assert evaluate(spark, values.quantity("text"), texts) == expected_quantities


def test_parse_timestamp_defaults_to_utc(spark):
    expected = {
        "2025-01-05": datetime(2025, 1, 5),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2025-01-05T18:00:00-05:00 ": datetime(2025, 1, 5, 23),
        "2025-01-05T18:00:00.25Z": datetime(2025, 1, 5, 18, 0, 0, 250000),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2025",
            "2025-1-5",
            "2025-02-30",
            "2025-01-05T24:00:00",
            "2025-01-05Z",
            "now",
        ]
    )
    assert evaluate(spark, values.parse_timestamp("text"), expected) == expected


@pytest.mark.parametrize(
    "zone", ["Europe/Paris", "Asia/Kathmandu", "America/Los_Angeles"]
)
def test_local_time_and_week_start_handle_dst_transitions(spark, zone):
    days = [(3, 9), (3, 30), (10, 26), (11, 2), (12, 29)]
    instants = [
        datetime(2025, month, day, hour, 30, tzinfo=UTC)
        for month, day in days
        for hour in range(24)
    ]
    local_times = {
        instant.isoformat(): instant.astimezone(ZoneInfo(zone)) for instant in instants
    }
    local_time_expr = dates.to_local_time(values.parse_timestamp("text"), f"'{zone}'")
    expected_timestamps = {
        text: f"{local_time:%Y-%m-%d %H:%M:%S}"
        for text, local_time in local_times.items()
    }
    expected_week_starts = {
        text: get_week_start(local_time.date())
        for text, local_time in local_times.items()
    }
    assert (
        evaluate(spark, dates.format_timestamp(local_time_expr), local_times)
        == expected_timestamps
    )
    assert (
        evaluate(spark, dates.truncate_to_date("week", local_time_expr), local_times)
        == expected_week_starts
    )


def test_validates_timezone_names_without_raising(spark):
    expected = dict.fromkeys(
        ["UTC", "Etc/GMT+1", "America/Argentina/Buenos_Aires"], True
    )
    expected |= dict.fromkeys(
        ["Mars/Olympus", "europe/paris", " UTC", "", "PST", "UTC+2"], False
    )
    assert evaluate(spark, dates.is_valid_timezone("text"), expected) == expected


def test_default_period_weeks_and_quarters():
    assert (DEFAULT_PERIOD.first_week, DEFAULT_PERIOD.last_week) == (
        date(2024, 12, 30),
        date(2026, 5, 11),
    )
    assert DEFAULT_PERIOD.quarters == [
        (2025, 1),
        (2025, 2),
        (2025, 3),
        (2025, 4),
        (2026, 1),
        (2026, 2),
    ]


@pytest.mark.parametrize(
    ("start", "zone", "complaint"),
    [
        (datetime(2026, 1, 1), "UTC", "before it starts"),
        (datetime(2025, 1, 1), "Mars/Olympus", "unknown time zone"),
        (datetime(2025, 1, 1, tzinfo=UTC), "UTC", "wall-clock"),
    ],
)
def test_rejects_invalid_periods(start, zone, complaint):
    with pytest.raises(ValueError, match=complaint):
        Period(start, datetime(2025, 6, 1), zone)
