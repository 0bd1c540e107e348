"""Tests for feature profiling edge cases where statistics are undefined."""

import math

import pytest

from ridecast.reports.trips import profile_columns
from ridecast.schemas import FEATURES
from tests.support import DEFAULT_INPUTS, make_df


def compute_profile(spark, *row_overrides: dict) -> dict:
    df = make_df(
        spark, FEATURES, [DEFAULT_INPUTS | overrides for overrides in row_overrides]
    )
    return {row.column_name: row for row in profile_columns(df).collect()}


def test_constant_column_has_null_correlation(spark):
    rides = [
        {"trip_distance": miles, "duration": 9.0 - miles} for miles in (1.0, 2.0, 4.0)
    ]
    profile = compute_profile(
        spark, *rides, {"trip_distance": math.inf, "duration": 99.0}
    )
    assert (profile["month"].std_value, profile["month"].corr_duration) == (0, None)
    assert profile["trip_distance"].corr_duration == pytest.approx(-1)


def test_all_correlations_are_null_for_constant_duration(spark):
    rides = [{"trip_distance": miles, "duration": 0.1} for miles in (1.0, 2.0, 7.0)]
    profile = compute_profile(spark, *rides)
    assert {row.corr_duration for row in profile.values()} == {None}


def test_single_row_has_null_stddev(spark):
    assert compute_profile(spark, {"duration": 5.0})["duration"][1:] == (
        1,
        0,
        5.0,
        5.0,
        5.0,
        None,
        None,
    )


def test_all_null_column_reports_only_counts(spark):
    profile = compute_profile(
        spark,
        *({"passenger_count": None, "duration": duration} for duration in (1.0, 2.0))
    )
    assert profile["passenger_count"][1:] == (0, 2, None, None, None, None, None)
