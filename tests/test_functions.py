"""Tests for column expressions against hand-computed values. The malformed inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from faretide.functions import arithmetic, clock, parsing, pricing
from faretide.sources.scratch import inline_table
from tests.support import collect_column, parse_datetime, rows, typed


def evaluate(spark, column_fn, values, data_type="string"):
    df = inline_table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(
            values,
            collect_column(
                df.select(column_fn(col("value")).alias("result")), "result"
            ),
        )
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.plain_decimal,
            {
                "12": 12,
                "0": 0,
                "007.50": 7.5,
                "1.0000005": Decimal("1.000001"),
                "999999999999": 999999999999,
            },
            [
                "-2",
                "+2",
                ".5",
                "5.",
                "1e3",
                " 1",
                "1\n",
                "1,5",
                "１２",
                "NaN",
                "Cr.245.0",
                "1000000000000",
                "9" * 50,
            ],
        ),
        (parsing.positive_decimal, {"0.5": 0.5}, ["0", "0.0", "0.0000004", "-1"]),
        (
            parsing.plain_count,
            {"0": 0, "012": 12, "2147483647": 2147483647},
            ["2147483648", "-1", "1.0", " 1"],
        ),
        (
            parsing.integer_literal,
            {" +7 ": 7, "-2147483648": -2147483648},
            ["2147483648", "1.0", "1e1", "\t1", "- 1"],
        ),
        (
            parsing.number_literal,
            {
                "-3": -3,
                " .5 ": 0.5,
                "5.": 5,
                "+1.5E2": 150,
                "1e-999999999": 0,
                "0e99": 0,
            },
            [
                ".",
                "e3",
                "1e",
                "NaN",
                "Infinity",
                "1d",
                "1e12",
                "1e999999999",
                "12 min",
                "1\n",
            ],
        ),
        (
            parsing.wall_clock,
            {
                text: parse_datetime(text)
                for text in (
                    "2025-03-09 02:30:00",
                    "2024-02-29 23:59:59",
                    "0001-01-01 00:00:00",
                )
            },
            [
                "2025-02-29 10:00:00",
                "2025-03-03 24:00:00",
                "2025-03-03 10:00:60",
                "0000-01-01 00:00:00",
            ]
            + [
                "2025-03-03",
                "2025-3-3 10:00:00",
                "2025-03-03T10:00:00",
                "2025-03-03 10:00:00\n",
            ],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([None, "", " ", *unreadable])}
    assert evaluate(spark, reader, list(expected)) == expected


def test_whitespace_is_not_missing(spark):
    assert evaluate(spark, parsing.is_missing, [None, "", " "]) == {
        None: True,
        "": True,
        " ": False,
    }


def test_hour_numbers_are_consecutive_across_dst_gap(spark):
    timestamps = [
        parse_datetime(f"2025-03-09 0{hour}:59:59.999999") for hour in (1, 2, 3)
    ]
    first_hour = clock.date_to_hour_number(date(2025, 3, 9)) + 1
    assert list(
        evaluate(spark, clock.hour_number, timestamps, "timestamp_ntz").values()
    ) == [first_hour, first_hour + 1, first_hour + 2]


@pytest.mark.parametrize(
    "time", ["2025-03-09 02:30:00", "1969-12-31 23:59:59.5", "9999-12-31 23:59:59"]
)
def test_hour_start_truncates_to_wall_clock_hour(spark, time):
    actual = evaluate(spark, clock.hour_start, [parse_datetime(time)], "timestamp_ntz")
    assert actual == {
        parse_datetime(time): parse_datetime(time).replace(
            minute=0, second=0, microsecond=0
        )
    }


def test_weekends_are_saturday_and_sunday_and_weeks_start_on_monday(spark):
    friday_to_monday = [parse_datetime(f"2024-01-0{day} 12:00") for day in (5, 6, 7, 8)]
    day_types = evaluate(spark, clock.day_type, friday_to_monday, "timestamp_ntz")
    week_starts = evaluate(spark, clock.week_start, friday_to_monday, "timestamp_ntz")
    assert list(day_types.values()) == ["Weekday", "Weekend", "Weekend", "Weekday"]
    assert [monday.day for monday in week_starts.values()] == [1, 1, 1, 8]


@settings(max_examples=10)
@given(
    st.lists(
        st.tuples(st.decimals(-(10**12), 10**12, places=6), st.integers(1, 10**13)),
        min_size=1,
        max_size=50,
    )
)
@example(
    [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("1004999999999.999999"), 10**12),
    ]
)
def test_rounded_ratio_rounds_the_exact_quotient_half_away_from_zero(spark, pairs):
    df = inline_table(spark, pairs, "total decimal(28,6), n bigint")
    actual = collect_column(
        df.select(arithmetic.rounded_ratio(col("total"), col("n"), 2).alias("mean")),
        "mean",
    )
    assert actual == [
        float((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, n in pairs
    ]


def test_surge_band_lower_bounds_are_inclusive(spark):
    rides = typed(
        spark,
        *(
            {"surge_multiplier": value}
            for value in ("0", "1.099999", "1.1", "1.8", "2.2")
        ),
    )
    assert rows(
        rides.select(pricing.FIVE_BANDS.label(), pricing.SIX_BANDS.label())
    ) == [
        ("1.0x", "1.0x"),
        ("1.0x", "1.0x"),
        ("1.1-1.3x", "1.1-1.3x"),
        ("1.8x+", "1.8-2.2x"),
        ("1.8x+", "2.2x+"),
    ]


def test_caps_require_exact_zone_type_match(spark):
    rides = typed(
        spark,
        *({"zone_type": name} for name in ("Tech park", "Airport", "Tech Park", None)),
    )
    caps = rows(
        rides.select(
            pricing.cap_low().cast("double"), pricing.cap_high().cast("double")
        )
    )
    assert caps == [(1.8, 1.8), (2.0, 2.2), (None, None), (None, None)]
