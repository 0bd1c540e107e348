"""Tests for forest traversal, pruning, persistence and leaf refitting."""

import math
import random
from dataclasses import replace
from itertools import pairwise
from operator import itemgetter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from ridecast.models import trees as tree_tables
from ridecast.models.forest import Forest
from ridecast.models.node_tables import read_exported_forest
from ridecast.models.refit import refit_leaves
from ridecast.models.store import ModelStore
from ridecast.models.trees import explode_tree_nodes, with_positions
from ridecast.models.walker import BroadcastWalker, ShuffleWalker, TraversalLimits
from ridecast.operators import joins
from ridecast.operators.features import build_features
from ridecast.reports.answers import find_fastest_pickup_hours
from ridecast.reports.errors import evaluate_models
from ridecast.reports.scrambling import compute_permutation_errors
from ridecast.schemas import (
    IMPORTED_MODEL,
    IMPORTED_NODES,
    MODEL_INPUTS,
    MODEL_NODES,
    MODEL_TREES,
    REQUESTS,
    TRIPS,
)
from ridecast.session import session_settings
from ridecast.sources.workspace import materialize
from tests.plain_trees import ReferenceForest, make_random_tree
from tests.support import (
    assert_same_rows,
    make_df,
    collect_as_map,
    get_physical_plan,
    make_request,
    make_small_models,
    make_trip,
    write_tables,
)

LABELS = {"puborough": ["North", "South", "East"], "doborough": ["South", "North"]}
RNG = random.Random(1)
NODES = [
    node
    for tree_id, depth in ((2**40, 25), (7, 0), (-3, 6))
    for node in make_random_tree(RNG, tree_id, depth, LABELS)
]
REFERENCE_FOREST = ReferenceForest(NODES, LABELS)
TIGHT_LIMITS = TraversalLimits(20 * len(NODES), cells_per_task=50)
VALUES_BY_TYPE = {
    "string": ["North", "South", "East", "north", "", None],
    "int": [-2, 0, 1, 2, 3, 9, 2**31 - 1, None],
    "double": [-math.inf, -0.0, 0.5, 1.5, 7.0, math.inf, math.nan, None],
}
RIDES = [
    make_request(
        i, **{name: RNG.choice(VALUES_BY_TYPE[REQUESTS[name]]) for name in MODEL_INPUTS}
    )
    for i in range(300)
] + [make_request(i, **dict.fromkeys(MODEL_INPUTS)) for i in range(300, 450)]


@pytest.fixture(scope="module")
def forest(spark) -> Forest:
    return Forest(LABELS, MODEL_INPUTS, make_df(spark, MODEL_NODES, NODES))


@pytest.fixture(scope="module", params=[BroadcastWalker, ShuffleWalker])
def either_way(request, forest) -> Forest:
    """Return the forest with default limits, or limits that force a shuffle and hot branches."""
    if request.param is ShuffleWalker:
        forest = replace(forest, limits=TIGHT_LIMITS)
    assert isinstance(forest.walker, request.param)
    return forest


@pytest.fixture(scope="module")
def rides(spark):
    return make_df(spark, REQUESTS, RIDES)


def test_predictions_match_reference(either_way, rides):
    assert_same_rows(
        either_way.predict(rides).select("request_id", "prediction").collect(),
        [(ride["request_id"], REFERENCE_FOREST.predict(ride)) for ride in RIDES],
    )


def test_predict_variants_adds_one_column_per_variant(either_way, rides):
    scenarios = {
        "as_asked": {},
        "east": {"puborough": "East"},
        "short": {"trip_distance": 0.1},
    }
    variants = {
        name: {key: F.lit(value) for key, value in overrides.items()}
        for name, overrides in scenarios.items()
    }
    predictions_df = either_way.predict_variants(rides, variants)
    assert predictions_df.columns == [*rides.columns, *variants]
    assert_same_rows(
        predictions_df.select("request_id", *variants).collect(),
        [
            (
                ride["request_id"],
                *(
                    REFERENCE_FOREST.predict(ride | overrides)
                    for overrides in scenarios.values()
                ),
            )
            for ride in RIDES
        ],
    )


def test_empty_input_returns_no_predictions(either_way, rides):
    assert either_way.score(rides.filter("request_id < 0")).collect() == []


def test_reached_leaves_match_reference(either_way, rides):
    assert_same_rows(
        either_way.reached_leaves(rides)
        .select("request_id", "tree_id", "position")
        .collect(),
        [
            (ride["request_id"], path[-1]["tree_id"], path[-1]["position"])
            for ride in RIDES
            for path in REFERENCE_FOREST.paths(ride)
        ],
    )


def test_feature_contributions_match_reference(either_way, rides):
    expected = []
    for ride in RIDES:
        contributions = [0.0] * len(MODEL_INPUTS)
        for node, child in (
            edge for path in REFERENCE_FOREST.paths(ride) for edge in pairwise(path)
        ):
            delta = child["mean_duration"] - node["mean_duration"]
            contributions[node["input_no"]] += delta / len(REFERENCE_FOREST.trees)
        expected.append((ride["request_id"], contributions))
    actual_df = either_way.with_credits(rides).select("request_id", "credits")
    assert_same_rows(actual_df.collect(), expected)


def test_small_forest_scores_in_one_udf_step_without_shuffle(forest, rides):
    plan = get_physical_plan(forest.score(rides))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_large_forest_joins_predictions_once_and_salts_hot_cell(
    forest, rides, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 10)
    shuffle_forest = replace(forest, limits=TIGHT_LIMITS)
    skewed_df = rides.filter("request_id >= 150")
    labeled_df = rides.selectExpr("*", "request_id AS trip_id", "5D AS duration")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(rides.sparkSession, conf):
        for report in (
            find_fastest_pickup_hours(rides, shuffle_forest),
            compute_permutation_errors(labeled_df, shuffle_forest),
        ):
            assert get_physical_plan(report).count("SortMergeJoin") == 1
        request_partitions = (
            shuffle_forest.predict(skewed_df)
            .select("request_id", F.spark_partition_id())
            .collect()
        )
    assert (
        len(
            {
                partition_id
                for request_id, partition_id in request_partitions
                if request_id >= 300
            }
        )
        >= 4
    )


def test_cells_are_batched_per_branch_at_one_byte_per_feature(
    forest, rides, monkeypatch
):
    recorded_visits = []
    walk_branches = ShuffleWalker._walk_branches

    def spy_walk_branches(walker, visits, measure):
        recorded_visits.extend(visits.collect())
        return walk_branches(walker, visits, measure)

    monkeypatch.setattr(ShuffleWalker, "_walk_branches", spy_walk_branches)
    shuffle_forest = replace(
        forest, limits=replace(TIGHT_LIMITS, cells_per_task=10_000)
    )

    predictions = [
        collect_as_map(model.predict(rides), "request_id", "prediction")
        for model in (forest, shuffle_forest)
    ]

    assert predictions[0] == predictions[1]
    assert len(recorded_visits) == len(
        {(visit.tree_id, visit.branch) for visit in recorded_visits}
    )
    distinct_inputs = {itemgetter(*MODEL_INPUTS)(ride) for ride in RIDES}
    bytes_per_tree = sum(len(visit.cells) for visit in recorded_visits) / len(
        REFERENCE_FOREST.trees
    )
    assert 0 < bytes_per_tree <= len(distinct_inputs) * len(MODEL_INPUTS)


def test_broadcast_and_shuffle_scoring_agree_with_many_thresholds(spark):
    # A perfect binary tree that floors the distance to whole miles, with a unique threshold per split.
    depth = 17
    nodes_df = spark.range(2 ** (depth + 1) - 1).selectExpr(
        "0L AS tree_id",
        "int(id) AS position",
        "length(bin(id + 1)) - 1 AS depth",
        f"(2 * (id + 1 - pow(2, depth)) + 1) * pow(2, {depth} - 1 - depth) - 0.5 AS mean_duration",
        f"IF(depth < {depth}, 3, NULL) AS input_no",
        f"IF(depth < {depth}, mean_duration, NULL) AS threshold",
    )
    nodes_df = nodes_df.unionByName(
        make_df(spark, MODEL_NODES, []), allowMissingColumns=True
    )
    miles = [0, 1, 65_535, 65_536, 99_999, 2**depth - 1]
    requests_df = make_df(
        spark,
        REQUESTS,
        [make_request(mile, trip_distance=mile + 0.5) for mile in miles],
    )
    broadcast_forest = Forest(LABELS, MODEL_INPUTS, nodes_df)
    for model in (
        broadcast_forest,
        replace(broadcast_forest, limits=TraversalLimits(broadcast_bytes=0)),
    ):
        assert collect_as_map(
            model.score(requests_df), "request_id", "prediction"
        ) == dict(zip(miles, miles))

    labeled_df = requests_df.selectExpr(
        "*", "request_id AS trip_id", "double(request_id) AS duration"
    )
    errors = collect_as_map(
        compute_permutation_errors(labeled_df, broadcast_forest),
        "input_name",
        "scrambled_mae",
    )
    assert errors.pop("trip_distance") > 30_000 and set(errors.values()) == {0}


def test_read_exported_forest_drops_only_unreachable_nodes(spark):
    def make_node(
        node_no: int, left_no: int | None = None, right_no: int | None = None
    ) -> dict:
        split = {
            "input_no": 5,
            "threshold": 2.0,
            "left_no": left_no,
            "right_no": right_no,
        }
        leaf = {"tree_no": 3, "node_no": node_no, "mean_duration": node_no % 100}
        return leaf | {"split": split} if left_no else leaf

    reachable_nodes = [
        make_node(0, 2**40 * 100 + 7, 9),
        make_node(2**40 * 100 + 7),
        make_node(9, 404, 405),
    ]
    orphans_and_cycle = [
        make_node(20, 21, 22),
        make_node(21),
        make_node(22),
        make_node(30, 31, 32),
        make_node(31, 30, 33),
    ]
    nodes_df = make_df(
        spark,
        IMPORTED_NODES,
        [*orphans_and_cycle, make_node(32), make_node(33), *reachable_nodes],
    )
    metadata = {
        "pu_labels": ["North"],
        "do_labels": ["South"],
        "input_order": MODEL_INPUTS[::-1],
    }

    forest = read_exported_forest(make_df(spark, IMPORTED_MODEL, [metadata]), nodes_df)

    requests_df = make_df(
        spark, REQUESTS, [make_request(1), make_request(2, trip_distance=2.001)]
    )
    assert collect_as_map(forest.score(requests_df), "request_id", "prediction") == {
        1: 7,
        2: 9,
    }
    assert forest.nodes.count() == 3


def test_every_node_gets_its_depth_and_position(spark, forest):
    trees = [
        {"tree_id": tree_id, "nodes": [tree[node_no] for node_no in sorted(tree)]}
        for tree_id, tree in REFERENCE_FOREST.trees.items()
    ]
    exploded_df = explode_tree_nodes(make_df(spark, MODEL_TREES, trees))
    columns = ("tree_id", "node_no", "depth", "position")
    for nodes_df in (
        with_positions(forest.nodes.drop("depth", "position")),
        exploded_df,
    ):
        assert_same_rows(
            nodes_df.select(*columns).collect(), map(itemgetter(*columns), NODES)
        )


def test_with_positions_materializes_each_node_once_for_deep_trees(forest, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(tree_tables, "materialize", spy_materialize)

    with_positions(forest.nodes.drop("depth", "position"))

    assert sum(len(df.collect()) for df in materialized_dfs) == len(NODES)


@pytest.mark.parametrize("depth", [0, 3])
def test_pruned_forest_stops_at_max_depth(forest, rides, depth):
    def predict_reference(ride: dict) -> float:
        return fmean(
            path[: depth + 1][-1]["mean_duration"]
            for path in REFERENCE_FOREST.paths(ride)
        )

    assert_same_rows(
        forest.pruned(depth)
        .predict(rides)
        .select("request_id", "prediction")
        .collect(),
        [(ride["request_id"], predict_reference(ride)) for ride in RIDES],
    )


def test_load_returns_latest_forest_with_same_predictions(
    spark, forest, rides, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    assert [store.save(model) for model in (forest.pruned(0), forest)] == [1, 2]

    loaded = store.load()

    assert (loaded.model_id, loaded.labels) == (2, LABELS)
    before, after = (
        collect_as_map(model.predict(rides), "request_id", "prediction")
        for model in (forest, loaded)
    )
    assert after == before


@pytest.mark.parametrize(
    "missing", ["saved_models", "model_trees", "trees", "pu_labels", "input_order"]
)
def test_load_raises_on_incomplete_model(spark, tmp_path, missing):
    tables = make_small_models()
    tables["saved_models"][-1].pop(missing, None)
    if missing == "trees":
        tables["model_trees"].pop()
    tables.pop(missing, None)
    with pytest.raises(LookupError):
        ModelStore(spark, write_tables(tmp_path, **tables)).load().prepared()


def test_models_are_evaluated_in_batches(spark, lookup, layout):
    features_df = build_features(
        make_df(spark, TRIPS, [make_trip(1), make_trip(2, pulocationid=5)]), lookup
    )
    saved_models = ModelStore(spark, layout.models).load_all()
    forests = [replace(model, model_id=i) for i, model in enumerate(saved_models * 2)]

    metrics_df = evaluate_models(features_df, forests)

    assert get_physical_plan(metrics_df).count("ArrowEvalPython") == 2
    assert sorted(metrics_df.select("model_id", "scored", "mae").collect()) == [
        (0, 1, 0.0),
        (1, 2, 10.0),
        (2, 1, 0.0),
        (3, 2, 10.0),
    ]


def test_refitted_forest_can_be_saved_and_served(spark, lookup, layout, tmp_path):
    trips = [make_trip(i, 60 * i) for i in range(5)]
    trips += [make_trip(i, trip_distance=9.0) for i in range(5, 9)]
    features_df = build_features(make_df(spark, TRIPS, trips), lookup)
    refitted, _ = refit_leaves(ModelStore(spark, layout.models).load(), features_df)
    store = ModelStore(spark, f"{tmp_path}/refreshed")

    assert store.save(refitted) == 3

    requests_df = make_df(
        spark, REQUESTS, [make_request(1), make_request(2, trip_distance=9.0)]
    )
    assert collect_as_map(
        store.load().score(requests_df), "request_id", "prediction"
    ) == {1: 2.0, 2: 40.0}
