"""Test ranking, binning, joins, clipping and shortest paths against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, product
from statistics import fmean, median_low, pstdev

import pytest
from pyspark.sql import functions as F

from ridecast.functions.bins import bin_number, bin_of_integer
from ridecast.operators.binning import compute_split_points
from ridecast.operators.clipping import clip_durations
from ridecast.operators.joins import salted_join
from ridecast.operators.ranks import (
    quantile_rank,
    compute_order_statistics,
    with_running_totals,
    upper_middle,
)
from ridecast.plans import data_reports
from ridecast.session import session_settings
from tests.support import ZONES, assert_same_rows, make_df, make_trip, write_tables

VALUE_COUNTS_SCHEMA = {"key": "string", "value": "double", "rows": "bigint"}


def make_random_value_counts() -> list[dict]:
    rng = random.Random(2)
    edge_values = [-math.inf, -1e300, -1e-300, 0.0, 1.0, 1 + 1e-12, 1 + 2e-12, math.inf]
    groups = {
        "busy": edge_values + [rng.gauss(0, 5) for _ in range(500)],
        None: edge_values,
        "single": [3.0],
    }
    return [
        {"key": key, "value": value, "rows": rng.choice([1, 1, 2, 40])}
        for key, values in groups.items()
        for value in sorted(values)
    ]


def reference_sigma_clip(durations: list[int]) -> tuple:
    remaining, passes = durations, 0
    while True:
        mean, max_deviation = fmean(remaining), 3 * pstdev(remaining) + 0.000001
        inliers = [
            seconds for seconds in remaining if abs(seconds - mean) <= max_deviation
        ]
        if len(inliers) == len(remaining):
            return (
                len(durations),
                len(remaining),
                passes,
                min(remaining),
                max(remaining),
                mean,
            )
        remaining, passes = inliers, passes + 1


def test_running_totals_are_ordered_by_value(spark):
    value_counts = make_random_value_counts()
    expected = []
    for key in {row["key"] for row in value_counts}:
        group = [row for row in value_counts if row["key"] == key]
        running_totals = list(accumulate(row["rows"] for row in group))
        expected += [
            (*row.values(), total, running_totals[-1])
            for row, total in zip(group, running_totals)
        ]
    actual_df = with_running_totals(
        make_df(spark, VALUE_COUNTS_SCHEMA, value_counts), ["key"], "value", ["rows"]
    )
    assert_same_rows(actual_df.collect(), expected)


def test_order_statistics_are_exact(spark):
    value_counts = make_random_value_counts() * 2
    groups = defaultdict(list)
    for row in value_counts:
        groups[row["key"]] += [row["value"]] * row["rows"]
    expected = [
        (key, n, *(values[rank - 1] for rank in (-(-n // 20), n // 2 + 1, n)))
        for key, values in ((key, sorted(values)) for key, values in groups.items())
        for n in [len(values)]
    ]
    ranks = {
        "low": quantile_rank(1, 20),
        "middle": upper_middle,
        "last": quantile_rank(1, 1),
    }
    actual_df = compute_order_statistics(
        make_df(spark, VALUE_COUNTS_SCHEMA, value_counts), ["key"], "value", ranks
    )
    assert_same_rows(actual_df.collect(), expected)


def test_splits_use_midpoints_for_low_cardinality_and_quantiles_for_high(spark):
    counts_by_feature = {
        "constant": {5: 9},
        "few": {0: 1, 1: 2, 4: 1, math.inf: 1},
        "many": {0: 1, 1: 1, 2: 10, 3: 1, 4: 1, 5: 6},
    }
    value_counts = [
        {"input_name": name, "number": value, "rows": count}
        for name, counts in counts_by_feature.items()
        for value, count in counts.items()
    ]
    schema = {
        "input_name": "string",
        "label": "string",
        "number": "double",
        "rows": "bigint",
    }
    assert sorted(
        compute_split_points(make_df(spark, schema, value_counts), max_bins=4).collect()
    ) == [
        ("few", 1, 0.5, 1),
        ("few", 2, 2.5, 3),
        ("few", 3, math.inf, 5),
        ("many", 1, 2.0, 12),
        ("many", 2, 5.0, 20),
    ]


def test_value_equal_to_split_point_falls_in_lower_bin(spark):
    split_points = {
        "usual": [-1.0, 0.0, 2.5],
        "endless": [-math.inf, math.inf],
        "uncut": [],
    }
    values = [-math.inf, -1.0, -0.0, 0.0, 5e-324, 2.5, 2.6, math.inf]
    df = make_df(
        spark,
        dict.fromkeys(split_points, "double"),
        [dict.fromkeys(split_points, value) for value in values],
    )
    assert df.select(
        *map(bin_number, split_points, split_points.values())
    ).collect() == [
        tuple(
            sum(split < value for split in splits) for splits in split_points.values()
        )
        for value in values
    ]


def test_integer_bin_lookup_matches_bin_search(spark):
    values = [-(2**31), *range(-4, 6), 2**31 - 1, None]
    df = make_df(spark, {"n": "int"}, [{"n": value} for value in values])
    for splits in ([], [0], [-2.5, -1.0, 0.2, 0.7, 3.0], [1.5, 1e9], [-math.inf, 2.0]):
        bin_pairs = df.select(
            bin_of_integer("n", splits), bin_number("n", splits)
        ).collect()
        assert all(lookup_bin == search_bin for lookup_bin, search_bin in bin_pairs)


def test_distributed_clipping_matches_local_reference(spark):
    groups = {
        "stays large": [*range(600, 640), 5000, -(10**9)],
        "becomes small": [*range(600, 619), *[610] * 50, 700, 3000, 10**6],
        "large and settled": list(range(30)),
        "small": [5] * 20 + [900],
    }
    rides = [
        {"key": key, "seconds": seconds}
        for key, values in groups.items()
        for seconds in values
    ]
    df = make_df(spark, {"key": "string", "seconds": "bigint"}, rides)
    assert_same_rows(
        clip_durations(df, ["key"], values_per_task=20).collect(),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )


def test_each_borough_pair_is_clipped_until_convergence(spark, tmp_path):
    rng = random.Random(4)
    long_tail = [int(rng.lognormvariate(6.5, 0.8)) for _ in range(800)] + [
        86400,
        -3600,
        0,
    ]
    durations_by_dropoff = {3: long_tail, 2: [300] * 4, 5: [-7], 4: [600], 99: [600]}
    rides = [
        (zone, seconds)
        for zone, values in durations_by_dropoff.items()
        for seconds in [*values, None]
    ]
    trips = [
        make_trip(i, seconds, dolocationid=zone)
        for i, (zone, seconds) in enumerate(rides)
    ]

    data_dir = write_tables(tmp_path, trips=trips, zones=ZONES)
    actual_df = data_reports.clip_duration_outliers(spark, data_dir)

    boroughs = {3: "South", 2: "North", 5: "East"}
    expected = [
        ("North", name, *reference_sigma_clip(durations_by_dropoff[zone]))
        for zone, name in boroughs.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_travel_times_are_shortest_paths_over_median_durations(spark, tmp_path):
    rng, zone_ids = random.Random(6), range(1, 21)
    durations = [-60, 0, 60, 120, 180, 600, 9000]
    durations_by_route = {
        (start, end): [rng.choice(durations) for _ in range(rng.randrange(8))]
        for start, end in product(range(1, 11), repeat=2)
    }
    durations_by_route |= {(zone, zone + 1): [60, 60, 61, 62] for zone in range(10, 19)}
    rides = [
        (*route, seconds)
        for route, values in durations_by_route.items()
        for seconds in values
    ]
    trips = [
        make_trip(i, s, pulocationid=a, dolocationid=b)
        for i, (a, b, s) in enumerate(rides)
    ]
    data_dir = write_tables(
        tmp_path, trips=trips, zones=[{"locationid": zone} for zone in zone_ids]
    )

    valid_durations = {
        route: [s for s in values if 0 < s < 7200]
        for route, values in durations_by_route.items()
    }
    edges = {
        (a, b): median_low(values)
        for (a, b), values in valid_durations.items()
        if a != b and len(values) > 2
    }
    shortest = {route: (seconds, 1) for route, seconds in edges.items()}
    for via, start, end in product(zone_ids, repeat=3):
        if start != end and (start, via) in shortest and (via, end) in shortest:
            candidate = tuple(map(sum, zip(shortest[start, via], shortest[via, end])))
            shortest[start, end] = min(candidate, shortest.get((start, end), candidate))

    assert max(hops for _, hops in shortest.values()) > 9
    assert_same_rows(
        data_reports.zone_travel_times(spark, data_dir).collect(),
        [(*route, *cost, edges.get(route)) for route, cost in shortest.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    skewed_df = spark.range(9_000).selectExpr(
        "array(7, NULL, id)[int(id % 3)] AS key", "id"
    )
    lookup_df = spark.range(2_000).selectExpr("id DIV 2 AS key", "id AS value")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf):
        actual = salted_join(skewed_df, lookup_df, "key", "id", how).select(
            "*", F.spark_partition_id()
        )
        actual = actual.collect()
    assert_same_rows(
        (row[:-1] for row in actual), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3
