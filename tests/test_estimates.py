"""Tests that approximate and randomized results stay within their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import fmean, pstdev

import pytest

from ridecast.models.forest import Forest
from ridecast.plans import data_reports, model_reports
from ridecast.reports.requests import estimate_distinct_inputs
from ridecast.reports.scrambling import compute_permutation_errors
from ridecast.schemas import FILE_FEATURES, MODEL_INPUTS, MODEL_NODES, REQUESTS
from tests.plain_trees import ReferenceForest, make_random_tree
from tests.support import (
    ZONES,
    make_df,
    get_physical_plan,
    make_request,
    make_trip,
    write_tables,
)


def test_duration_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(7)
    seconds = {
        "South": sorted(rng.randrange(-600, 7200) for _ in range(30_000)),
        "North": [90],
    }
    rides = [(3, secs) for secs in seconds["South"]] + [(2, 90), (2, 7200), (4, 600)]
    rng.shuffle(rides)
    trips = [
        make_trip(i, secs, dolocationid=zone_id)
        for i, (zone_id, secs) in enumerate(rides)
    ]
    data_dir = write_tables(tmp_path, trips=trips, zones=ZONES)

    rows = data_reports.approx_duration_quantiles(spark, data_dir).collect()

    assert {row.doborough: row.trips for row in rows} == {"South": 30_000, "North": 1}
    for row in rows:
        minutes = [secs / 60 for secs in seconds[row.doborough]]
        tolerance = 0.002 * row.trips + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(minutes, value) + 1
            max_rank = bisect_right(minutes, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.trips <= max_rank + tolerance


def test_distinct_count_compares_exact_input_values(spark, tmp_path):
    first_day = [
        {"trip_distance": 0.0},
        {"trip_distance": -0.0},
        {"trip_distance": math.nan},
        {"trip_distance": -math.nan},
        {"puborough": None, "doborough": "North"},
        {"puborough": "North", "doborough": None},
        {"puborough": "North", "doborough": ""},
    ]
    second_day = [
        {"time": "2020-03-07", "trip_distance": miles} for miles in (0.0, 1.0)
    ]
    cases = [*first_day, *second_day, {"time": None}]
    requests = [make_request(i, **case) for i, case in enumerate(cases)]

    result_df = data_reports.approx_distinct_inputs(
        spark, write_tables(tmp_path, ride_requests=requests)
    )

    assert sorted(result_df.collect()) == [
        (date(2020, 3, 5), 7, 5, 5),
        (date(2020, 3, 7), 2, 2, 6),
    ]


def test_approx_distinct_count_is_order_independent_and_within_five_percent(spark):
    requests = [
        make_request(0, f"2020-03-0{day}", trip_distance=float(miles))
        for day in (1, 2)
        for miles in range(day * 10_000, day * 10_000 + 20_000)
    ]
    baseline, with_duplicates = (
        estimate_distinct_inputs(make_df(spark, REQUESTS, rows).coalesce(1))
        .drop("requests")
        .orderBy("ds")
        .collect()
        for rows in (requests, requests[::-7] + requests)
    )
    assert baseline == with_duplicates
    estimates = [estimate for row in baseline for estimate in row[1:]]
    assert estimates == pytest.approx([20_000, 20_000, 20_000, 30_000], rel=0.05)


def test_permutation_errors_approximate_mean_over_all_swaps(spark):
    rng = random.Random(8)
    labels = dict.fromkeys(("puborough", "doborough"), ["A", "B", "C"])
    nodes = [
        node
        for tree_id in range(4)
        for node in make_random_tree(rng, tree_id, 8, labels)
    ]
    reference = ReferenceForest(nodes, labels)
    choices = {
        "string": "AAAABBC",
        "int": [-2, 0, 1, 2, 3, 3],
        "double": [-0.0, 0.5, 0.7, math.inf],
    }
    samples = [
        {name: rng.choice(choices[REQUESTS[name]]) for name in MODEL_INPUTS}
        for _ in range(60)
    ]
    samples = [
        ride | {"duration": reference.predict(ride) + rng.gauss(0, 1)}
        for ride in samples
    ]
    rides = [ride | {"trip_id": i} for i, ride in enumerate(samples * 100)]
    unscorable = [samples[0] | {"month": None}, samples[0] | {"puborough": "D"}]
    forest = Forest(labels, MODEL_INPUTS, make_df(spark, MODEL_NODES, nodes))

    rows = compute_permutation_errors(
        make_df(spark, FILE_FEATURES, rides + unscorable), forest
    ).collect()

    assert [row.input_name for row in rows] == list(MODEL_INPUTS)
    for name, trip_count, base_mae, permuted_mae in rows:
        permuted_errors = [
            abs(reference.predict(ride | {name: other_ride[name]}) - ride["duration"])
            for ride in samples
            for other_ride in samples
        ]
        assert trip_count == len(rides)
        base_errors = (
            abs(reference.predict(ride) - ride["duration"]) for ride in samples
        )
        assert base_mae == pytest.approx(fmean(base_errors))
        tolerance = 5 * pstdev(permuted_errors) / math.sqrt(trip_count)
        assert permuted_mae == pytest.approx(fmean(permuted_errors), abs=tolerance)


def test_trip_distance_has_highest_permutation_importance(spark, sample_dir):
    rows = model_reports.permutation_importance(spark, sample_dir).collect()
    assert max(rows, key=lambda row: row.scrambled_mae).input_name == "trip_distance"


def test_worst_predicted_trips_applies_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(model_reports.worst_predicted_trips(spark, sample_dir))
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 20, Partial"
    )
