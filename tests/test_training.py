"""Tests for random forest training and the related jobs."""

from collections import defaultdict
from dataclasses import replace
from itertools import combinations
from pathlib import Path
from statistics import fmean, pvariance

import numpy as np
import pytest

from ridecast.jobs import training as jobs
from ridecast.jobs.features import rebuild_feature_table
from ridecast.models import growth, training
from ridecast.models.store import ModelStore
from ridecast.models.training import ForestSettings, train_forest
from ridecast.operators.messages import decode_inputs
from ridecast.plans import training as plans
from ridecast.plans.inputs import complete_rows, open_request_topic
from ridecast.plans.sql import load_statement
from ridecast.schemas import FEATURES, MODEL_INPUTS, REQUEST_INPUTS, REQUESTS, TRIPS
from ridecast.sources.layout import Layout
from ridecast.sources.tables import read_table
from tests.odd_rows import VALID_CSV_LINE
from tests.plain_trees import ReferenceForest
from tests.support import (
    DEFAULT_INPUTS,
    assert_same_rows,
    make_df,
    get_physical_plan,
    make_random_rides,
    collect_records,
    make_request,
    get_scorable_ids,
    make_trip,
    write_text_file,
    write_parquet,
)

ONE_SMALL_TREE = ForestSettings(trees=1, max_depth=2)


def brute_force_best_gain(rides: list[dict], min_rows: int) -> float:
    """Return the maximum variance reduction by exhaustively searching all valid splits."""
    best_gain = 0.0
    for feature in MODEL_INPUTS:
        values = sorted({ride[feature] for ride in rides})
        for size in range(1, len(values)):
            for left_values in (
                combinations(values, size) if "borough" in feature else [values[:size]]
            ):
                children = [
                    [
                        ride["duration"]
                        for ride in rides
                        if (ride[feature] in left_values) == is_left
                    ]
                    for is_left in (True, False)
                ]
                if min(map(len, children)) >= min_rows:
                    weighted_variance = sum(
                        len(child) * pvariance(child) for child in children
                    ) / len(rides)
                    best_gain = max(
                        best_gain,
                        pvariance(children[0] + children[1]) - weighted_variance,
                    )
    return best_gain


def assert_beats_baseline(durations, predictions, max_error_ratio: float = 0.5) -> None:
    durations = np.asarray(durations)
    predictions = np.asarray(predictions)
    assert durations.min() <= predictions.min() and predictions.max() <= durations.max()
    baseline_error = np.median(np.abs(durations - durations.mean()))
    assert (
        np.median(np.abs(durations - predictions)) <= max_error_ratio * baseline_error
    )


@pytest.mark.parametrize(
    "per_task", [1000, 40], ids=["in one task", "across the cluster"]
)
def test_tree_trained_on_binned_data_matches_brute_force_on_raw_rides(spark, per_task):
    rides = make_random_rides(400)
    settings = ForestSettings(
        trees=1, bootstrap=False, inputs_per_split=9, cells_per_task=per_task
    )
    forest = train_forest(make_df(spark, FEATURES, rides), settings)

    reference = ReferenceForest(collect_records(forest.nodes), forest.labels)
    rides_by_node = defaultdict(list)
    for ride in rides:
        for node in reference.paths(ride)[0]:
            rides_by_node[node["node_no"]].append(ride)
    assert any(node["left_labels"] for node in reference.trees[0].values())
    for node_no, node in reference.trees[0].items():
        assert node["row_count"] == len(rides_by_node[node_no]) >= 5
        mean_duration = fmean(ride["duration"] for ride in rides_by_node[node_no])
        assert node["mean_duration"] == pytest.approx(mean_duration)
        assert (node["gain"] or 0.0) == pytest.approx(
            brute_force_best_gain(rides_by_node[node_no], 5)
        )


def test_seed_determines_bootstrap_samples(spark):
    features_df = make_df(spark, FEATURES, make_random_rides(400))
    first_df, same_seed_df, other_seed_df = (
        train_forest(features_df, ForestSettings(trees=3, max_depth=2, seed=seed)).nodes
        for seed in (1, 1, 2)
    )
    assert_same_rows(first_df.collect(), same_seed_df.collect())
    roots = first_df.union(other_seed_df).where("node_no = 0").collect()
    assert len({root.mean_duration for root in roots}) == 6
    assert all(320 < root.row_count < 480 for root in roots)


@pytest.mark.parametrize(
    "fields", [FEATURES, {"trip_id": "bigint", **FEATURES}], ids=len
)
def test_forest_is_independent_of_task_size_and_partitioning(
    spark, fields, monkeypatch
):
    # Integer durations and a duplicated feature produce many tied gains.
    rides = [
        ride
        | {
            "trip_id": trip_id,
            "duration": round(ride["duration"]),
            "month": ride["pickup_time"],
        }
        for trip_id, ride in enumerate(
            make_random_rides(600) + make_random_rides(1) * 300
        )
    ]
    features_df = make_df(spark, fields, rides)
    settings = ForestSettings(trees=4, seed=7)
    single_task_nodes = train_forest(features_df.coalesce(1), settings).nodes.collect()

    monkeypatch.setattr(training, "_COPIES_PER_BLOCK", 7)
    distributed_nodes = train_forest(
        features_df.repartition(3), replace(settings, cells_per_task=25)
    ).nodes.collect()

    assert len(single_task_nodes) > 60 and sorted(distributed_nodes) == sorted(
        single_task_nodes
    )


def test_pruning_matches_training_to_same_depth(spark):
    features_df = make_df(spark, FEATURES, make_random_rides(400))
    settings = ForestSettings(inputs_per_split=5)
    deep_forest = train_forest(features_df, settings)
    shallow_nodes = train_forest(
        features_df, replace(settings, max_depth=3)
    ).nodes.collect()
    assert len(shallow_nodes) < deep_forest.nodes.count()
    assert sorted(deep_forest.pruned(3).nodes.collect()) == sorted(shallow_nodes)


def test_tree_levels_avoid_recomputing_joins_and_read_only_large_node_samples(
    spark, monkeypatch
):
    original_best_splits = growth._best_splits
    level_stats = []

    def spy_best_splits(samples_df, nodes_df, *args):
        cell_count = sum(node.cells for node in nodes_df.collect())
        level_stats.append(
            (
                get_physical_plan(samples_df).count("Join"),
                samples_df.count() - cell_count,
            )
        )
        return original_best_splits(samples_df, nodes_df, *args)

    monkeypatch.setattr(growth, "_best_splits", spy_best_splits)
    settings = ForestSettings(trees=1, inputs_per_split=9, cells_per_task=14)
    train_forest(make_df(spark, FEATURES, make_random_rides(400)), settings)
    assert len(level_stats) >= 4 and set(level_stats) == {(0, 0)}


def test_least_frequent_boroughs_share_last_bin(spark):
    rides = [
        DEFAULT_INPUTS | {"puborough": f"borough {i}", "duration": 40.0 - i}
        for i in range(40)
        for _ in range(50 - i)
    ]
    features_df = make_df(spark, FEATURES, rides)
    forest = train_forest(
        features_df, ForestSettings(trees=1, bootstrap=False, inputs_per_split=9)
    )

    scored_rows = forest.score(features_df).collect()
    last_bin_mean = fmean(ride["duration"] for ride in rides if ride["duration"] <= 9)
    assert (
        len(scored_rows) == len(rides)
        and forest.nodes.where("input_no IS NULL").count() == 32
    )
    for row in scored_rows:
        assert row.prediction == pytest.approx(
            row.duration if row.duration > 9 else last_bin_mean
        )


@pytest.mark.parametrize("boroughs", ["A", "ABCD"])
def test_too_few_rows_produce_trees_without_splits(spark, boroughs):
    rides = [
        DEFAULT_INPUTS | {"puborough": borough, "duration": 7.0} for borough in boroughs
    ]
    nodes = train_forest(make_df(spark, FEATURES, rides)).nodes.collect()
    assert [(node.input_no, node.mean_duration) for node in nodes] == [(None, 7.0)] * 10


def test_training_counts_excluded_rows_and_requires_a_valid_row(spark, zones, tmp_path):
    layout = Layout(str(tmp_path))
    invalid_overrides = [
        {"passenger_count": None},
        {"trip_distance": np.nan},
        {"pulocationid": 4},
    ]
    incomplete_trips = [
        make_trip(trip_id, **overrides)
        for trip_id, overrides in enumerate(invalid_overrides)
    ]
    rebuild_feature_table(make_df(spark, TRIPS, incomplete_trips), zones, layout)
    with pytest.raises(ValueError, match="no training rows"):
        jobs.train_model(spark, layout, ONE_SMALL_TREE)

    rebuild_feature_table(
        make_df(spark, TRIPS, [*incomplete_trips, make_trip(4), make_trip(5)]),
        zones,
        layout,
    )
    assert jobs.train_model(spark, layout, ONE_SMALL_TREE) == jobs.TrainingResult(
        1, used=2, left_out=3
    )


def test_training_rejects_partially_written_feature_table(spark, layout):
    write_parquet(f"{layout.features}/part-0.parquet", FEATURES, make_random_rides(20))
    with pytest.raises(FileNotFoundError, match="completely written"):
        jobs.train_model(spark, layout)


def test_daily_workflow_resumes_without_rerunning_completed_stages(spark, tmp_path):
    layout = Layout(str(tmp_path))
    write_text_file(layout.zone_file, ["1,North,,", "3,South,,"])
    write_text_file(f"{layout.trip_files}/a.csv", [VALID_CSV_LINE] * 12)

    def run_workflow(ds: str, **options) -> list[str]:
        return jobs.run_daily_training(
            spark, ds, layout, settings=ONE_SMALL_TREE, **options
        )

    assert run_workflow("2020-01-22", features_only=True) == ["features"]
    feature_files = set(Path(layout.features).iterdir())
    assert [run_workflow("2020-01-22"), run_workflow("2020-01-22")] == [["model"], []]
    assert set(Path(layout.features).iterdir()) == feature_files
    assert run_workflow("2020-01-23") == ["features", "model"]
    assert ModelStore(spark, layout.models).model_ids() == [2]


def test_requests_use_encoding_saved_with_training_matrix(spark, layout):
    rides = [DEFAULT_INPUTS | {"puborough": borough} for borough in ("North", "", "")]
    jobs.build_training_matrix(make_df(spark, FEATURES, rides), layout)

    requests_df = make_df(
        spark,
        REQUESTS,
        [make_request(1), make_request(2, puborough="Elsewhere", month=None)],
    )
    valid_vector, invalid_vector = (
        row.feature_vec
        for row in jobs.apply_saved_encoding(requests_df, layout).collect()
    )

    assert valid_vector == [1, 0, 1, 2, 1, 2, 12, 3, 0]
    assert invalid_vector[0] == 2 and np.isnan(invalid_vector[7])
    assert jobs.build_training_matrix(make_df(spark, FEATURES, []), layout).isEmpty()


def test_saved_forest_fits_training_data(spark, sample_dir):
    features_pdf = (
        complete_rows(spark, sample_dir).select("trip_id", *MODEL_INPUTS).toPandas()
    )
    result = plans.train_duration_model(spark, sample_dir).toPandas()

    assert sorted(result.trip_id) == sorted(features_pdf.trip_id)
    assert_beats_baseline(result.duration, result.prediction)
    assert (
        result.merge(features_pdf)
        .groupby(list(MODEL_INPUTS))
        .prediction.nunique()
        .max()
        == 1
    )


def test_exported_forest_is_complete_and_scores_outside_spark(spark, sample_dir):
    exported_nodes = plans.export_trained_forest(spark, sample_dir).collect()
    nodes = {(node.tree_no, node.node_no): node for node in exported_nodes}
    roots = [node for node in nodes.values() if node.depth == 0]
    split_nodes = [node for node in nodes.values() if node.input_name]

    assert sorted(root.tree_no for root in roots) == list(range(10))
    assert len(nodes) == len(roots) + 2 * len(split_nodes)
    for node in split_nodes:
        children = [
            nodes[node.tree_no, child_no] for child_no in (node.left_no, node.right_no)
        ]
        counts = [child.row_count for child in children]
        assert {child.depth for child in children} == {
            node.depth + 1
        } and node.depth < 25
        assert sum(counts) == node.row_count and min(counts) >= 5
        means = [child.mean_duration for child in children]
        assert node.mean_duration == pytest.approx(fmean(means, counts))
        assert (node.threshold is None) != (node.left_labels is None)
    assert (
        len(
            {
                node.threshold
                for node in split_nodes
                if node.input_name == "trip_distance"
            }
        )
        <= 31
    )

    def predict_tree(node, ride):
        while node.input_name:
            value = ride[node.input_name]
            go_left = (
                value in node.left_labels
                if node.left_labels
                else value <= node.threshold
            )
            node = nodes[node.tree_no, node.left_no if go_left else node.right_no]
        return node.mean_duration

    rides = collect_records(complete_rows(spark, sample_dir))
    predictions = [fmean(predict_tree(root, ride) for root in roots) for ride in rides]
    assert_beats_baseline([ride["duration"] for ride in rides], predictions)


def test_retrained_model_scores_batch_and_stream_consistently(spark, sample_dir):
    result = plans.retrain_and_serve(spark, sample_dir).toPandas()

    requests_by_channel = {
        "batch": read_table(spark, sample_dir, "ride_requests"),
        "stream": decode_inputs(open_request_topic(sample_dir).read(spark)),
    }
    expected_ids = {
        channel: get_scorable_ids(df, sample_dir)
        for channel, df in requests_by_channel.items()
    }
    assert result.groupby("channel").source_id.agg(sorted).to_dict() == expected_ids
    assert result.notna().all(axis=None)
    assert result.groupby(list(REQUEST_INPUTS)).prediction.nunique().max() == 1
    for _, channel_pdf in result.groupby("channel"):
        assert (
            channel_pdf.prediction.rank().corr(channel_pdf.trip_distance.rank()) > 0.7
        )
