"""Tests for staged field parsing and the text, amount and date functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.functions.dates import (
    CALENDAR,
    time_literal,
    to_utc_timestamp_ntz,
    with_order_period,
)
from martwright.functions.money import derived_amount_columns
from martwright.functions.reading import parse_field, has_parse_error
from martwright.functions.text import row_digest
from martwright.session import settings
from tests.support.spark import create_df, collect_sorted_tuples

VALID_VALUES = {
    "quantityordered": {
        "7": 7,
        " -03 ": -3,
        "+0": 0,
        "2147483647": 2**31 - 1,
        "0" * 50 + "1": 1,
    },
    "price_each": {
        "10": Decimal("10.00"),
        " 47.745 ": Decimal("47.75"),
        "-0.005": Decimal("-0.01"),
        "99999999.994": Decimal("99999999.99"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "0" * 50 + "2.5": Decimal("2.50"),
    },
    "discount_rate": {"12.5": 13, "-2.5": -3, "12.49": 12, "2147483647.4": 2**31 - 1},
    "orderdate": {
        "2024-02-29": date(2024, 2, 29),
        " 1900-01-01 ": date(1900, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    },
}
INVALID_VALUES = {
    "quantityordered": [
        "",
        " ",
        "3.0",
        "two",
        "2147483648",
        "1 2",
        "7\n",
        "\t7",
        "٣",
        "--1",
    ],
    "price_each": [
        "",
        "12,50",
        "$4",
        ".5",
        "5.",
        "1e2",
        "99999999.995",
        "NaN",
        "9" * 60,
    ],
    "discount_rate": ["", "10%", "2147483647.5"],
    "orderdate": [
        "",
        "2025-02-30",
        "2024-1-5",
        "1899-12-31",
        "2024-01-05T00",
        "12024-01-05",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", VALID_VALUES)
def test_parse_field_enforces_strict_format(spark, field, ansi):
    expected = {text: (value, False) for text, value in VALID_VALUES[field].items()}
    expected |= dict.fromkeys(INVALID_VALUES[field], (None, True)) | {
        None: (None, False)
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_df(spark, f"{field} string", [(text,) for text in expected])
        parsed_rows = raw_df.select(
            field, parse_field(field), has_parse_error(field)
        ).collect()
    assert {
        text: (value, has_error) for text, value, has_error in parsed_rows
    } == expected


def test_net_amount_is_rounded_once_half_away_from_zero(spark):
    orders_df = create_df(
        spark,
        "price_each decimal(10,2), quantity int, discount_rate int",
        [
            (Decimal("0.05"), 1, 50),
            (Decimal("0.05"), -1, 50),
            (Decimal("0.01"), 3, 50),
            (Decimal("99999999.99"), 2**31 - 1, -(2**31)),
        ],
    )
    assert collect_sorted_tuples(
        orders_df.withColumns(derived_amount_columns()), "gross_amount", "net_amount"
    ) == [
        (Decimal("-0.05"), Decimal("-0.03")),
        (Decimal("0.03"), Decimal("0.02")),
        (Decimal("0.05"), Decimal("0.03")),
        (
            Decimal("214748364678525163.53"),
            Decimal((21474836467852516353 * (100 + 2**31) + 50) // 100) / 100,
        ),
    ]


def test_timestamps_ignore_session_time_zone(spark):
    berlin_dst_gap_time = datetime(2024, 3, 31, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        instant_df = spark.sql("SELECT TIMESTAMP '2024-03-31 02:30:00Z' AS instant")
        row = instant_df.select(
            time_literal(berlin_dst_gap_time), to_utc_timestamp_ntz("instant")
        ).first()
    assert list(row) == [berlin_dst_gap_time] * 2


def test_calendar_covers_every_day_of_sixteen_quarters(spark):
    days = collect_sorted_tuples(with_order_period(CALENDAR.days(spark)))
    assert (len(days), len({period for _, period in days})) == (1461, 16)
    assert (days[0], days[-1]) == (
        (date(2022, 1, 1), "2022_Q1"),
        (date(2025, 12, 31), "2025_Q4"),
    )


def test_row_digest_distinguishes_field_boundaries_and_nulls(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("null", "x"),
    ]
    digests_df = create_df(spark, "a string, b string", rows * 2).select(
        row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)
