"""Tests for holidays, timestamp arithmetic and strict string parsing."""

import math
from datetime import date, datetime

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from ridecast.functions.holidays import holiday_dates, is_holiday
from ridecast.functions.inputs import label_index
from ridecast.functions.text import parse_as_type, parse_form_field
from ridecast.functions.times import seconds_between
from tests.support import assert_same_rows, column, make_df, collect_as_map


def holidays_between(spark, first_year: int, last_year: int, years=None) -> list[date]:
    start = date(first_year, 1, 1)
    offsets_df = spark.range((date(last_year + 1, 1, 1) - start).days)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )
    return column(dates_df.where(is_holiday(F.col("day"), years)), "day")


def apply_conversion(spark, texts, convert):
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in texts])
    return df.select("text", convert(F.col("text")).alias("value"))


def test_holidays_match_federal_calendar_plus_dec_24_and_31(spark):
    federal = USFederalHolidayCalendar().holidays("1975-01-01", "2060-12-31").date
    eves = {date(year, 12, day) for year in range(1975, 2061) for day in (24, 31)}
    assert holidays_between(spark, 1975, 2060) == sorted({*federal, *eves})
    assert holiday_dates(1975, 2060) == sorted({*federal, *eves})


def test_holidays_can_be_limited_to_year_range(spark):
    actual = holidays_between(spark, 2017, 2019, years=(2018, 2018))
    assert " ".join(f"{day:%m-%d}" for day in actual) == (
        "01-01 01-15 02-19 05-28 07-04 09-03 10-08 11-12 11-22 12-24 12-25 12-31"
    )
    assert {day.year for day in actual} == {2018}


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        ("2018-03-05 10:00:00.9", "2018-03-05 10:00:01.1", 1),
        ("2018-03-05 10:00:00.1", "2018-03-05 10:00:01.9", 1),
        ("2018-03-05 10:00:01.1", "2018-03-05 10:00:00.9", -1),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.1", 1),
        ("2018-03-11 01:30:00", "2018-03-11 03:30:00", 7200),
        ("2018-11-04 00:30:00", "2018-11-04 02:30:00", 7200),
    ],
)
def test_seconds_between_floors_timestamps_and_ignores_dst(spark, start, end, seconds):
    timestamps = {
        "start": datetime.fromisoformat(start),
        "end": datetime.fromisoformat(end),
    }
    df = make_df(spark, dict.fromkeys(timestamps, "timestamp_ntz"), [timestamps])
    assert (
        df.select(seconds_between(F.col("start"), F.col("end"))).first()[0] == seconds
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {" 5 ": 5, "+5": 5, "05": 5, "2\t": 2, "3\r\n": 3, "-2147483648": -(2**31)},
            [
                "5.0",
                "",
                " ",
                "two",
                "1 2",
                "1_000",
                "2147483648",
                "٣",
                "+",
                "5\x00",
                None,
            ],
        ),
        (
            "double",
            {
                ".5": 0.5,
                "6.": 6.0,
                "1e1": 10.0,
                " -2 ": -2.0,
                "-NAN": math.nan,
                "+Inf": math.inf,
            },
            ["3,5", "", ".", "1e", "1d", "0x1p3", "4 mi", "infinit", None],
        ),
        ("string", {" North ": " North ", "": ""}, [None]),
    ],
)
def test_parse_form_field_returns_typed_value_or_null(
    spark, kind, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    result = apply_conversion(
        spark, expected, lambda text: parse_form_field(text, kind)
    )
    assert_same_rows(result.collect(), expected.items())


def test_only_valid_timestamps_in_exact_format_are_parsed(spark):
    invalid = [
        "2018-03-05",
        "2018-03-05T10:11:12",
        "2018-02-29 10:11:12",
        "2018-03-05 10:11:60",
    ]
    expected = {"2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30)} | dict.fromkeys(
        invalid
    )
    result = apply_conversion(
        spark, expected, lambda text: parse_as_type(text, "timestamp_ntz")
    )
    assert collect_as_map(result, "text", "value") == expected


def test_label_index_maps_unseen_and_null_labels_to_label_count(spark):
    expected = {"b": 0, "a": 1, "A": 2, "a ": 2, "": 2, None: 2}
    result = apply_conversion(
        spark, expected, lambda text: label_index(text, ["b", "a"])
    )
    assert collect_as_map(result, "text", "value") == expected
