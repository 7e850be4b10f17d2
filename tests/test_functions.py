"""Test column expressions on individual values. The malformed strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from ordermill.functions import numbers, parsing, times

# The test session uses New York time, where DST skips from 02:00 to 03:00 on this date.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)

TEXT_CASES = {
    parsing.null_if_missing: {
        "": None,
        "null": None,
        "NULL": "NULL",
        " ": " ",
        "7": "7",
    },
    parsing.parse_timestamp: {
        "2021-03-14 02:30:00": DST_GAP_TIMESTAMP,
        "2021-02-29 10:00:00": None,
        "2021-03-14 02:30": None,
        "2021-03-14 02:30:00Z": None,
        "0000-01-01 00:00:00": None,
    },
    parsing.parse_kilometres: {
        "4.6km": Decimal("4.60"),
        " 11.255 km ": Decimal("11.26"),
        "-0.005": Decimal("-0.01"),
        "99999999.995": None,
        "1e-999999999": None,
        "7.5KM": None,
        "3,5 km": None,
    },
    parsing.parse_minutes: {
        "105 minutes": 105,
        "9mins": 9,
        "~15": None,
        "2147483648": None,
    },
    parsing.parse_two_character_minutes: {
        "105 minutes": 10,
        "9 mins": 9,
        "9mins": None,
    },
    parsing.parse_cancellation: {
        "A Cancellation": "A Cancellation",
        "Cancellation ": None,
    },
    parsing.split_list: {"9, ": ["9", ""], "7,15": ["7,15"], None: None},
    parsing.parse_id_list: {
        "7, 15, 7": [7, 15, 7],
        "12 , x, 3.0, ": [12],
        "7,15": [],
        None: [],
    },
}


def evaluate(spark, function, types, inputs):
    schema = ", ".join(f"c{index} {data_type}" for index, data_type in enumerate(types))
    df = spark.createDataFrame(list(inputs), schema).coalesce(1)
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("parse", TEXT_CASES)
def test_parser_returns_expected_values(spark, parse):
    cases = TEXT_CASES[parse]
    assert evaluate(spark, parse, ["string"], zip(cases)) == list(cases.values())


def test_long_id_list_is_parsed_without_truncation(spark):
    ids = list(range(20_000))
    text = ", ".join(map(str, ids))
    assert evaluate(spark, parsing.parse_id_list, ["string"], [(text,)]) == [ids]


def test_minutes_truncate_toward_zero_and_ignore_dst(spark):
    early = datetime(2021, 3, 14, 1, 50)
    late = datetime(2021, 3, 14, 3, 5, 54)

    def compute_minutes(start, end):
        minutes = times.whole_minutes_between(start, end)
        return array(minutes, times.minute_component(minutes))

    actual = evaluate(
        spark, compute_minutes, ["timestamp_ntz"] * 2, [(early, late), (late, early)]
    )
    assert actual == [[75, 15], [-75, -15]]


def test_hour_start_handles_dst_gap(spark):
    actual = evaluate(
        spark, times.hour_start, ["timestamp_ntz"], [(DST_GAP_TIMESTAMP,)]
    )
    assert actual == [datetime(2021, 3, 14, 2)]


def test_weeks_are_counted_from_new_year(spark):
    days = [
        date(2021, 1, 1),
        date(2021, 1, 7),
        date(2021, 1, 8),
        date(2020, 12, 30),
        None,
    ]
    actual = evaluate(spark, times.week_from_new_year, ["date"], zip(days))
    assert actual == ["01", "01", "02", "53", None]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("5.70", 20): Decimal("0.29"),
        ("-5.70", 20): Decimal("-0.29"),
        ("5.70", -20): Decimal("-0.29"),
        ("100499999999.99", 10**11): Decimal("1.00"),
        ("1.00", 0): None,
    }
    inputs = [(Decimal(numerator), denominator) for numerator, denominator in cases]
    actual = evaluate(spark, numbers.rounded_ratio, ["decimal(38,2)", "bigint"], inputs)
    assert actual == list(cases.values())


def test_mean_rounds_half_up_despite_floating_point_error(spark):
    speeds = spark.createDataFrame([(0.28499999999999992,)], "speed double")
    assert speeds.agg(numbers.rounded_mean(col("speed"))).first()[0] == Decimal("0.29")
