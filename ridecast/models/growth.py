"""Distributed training of deep regression trees, stored as a node table on the executors.

Spark ML holds the forest in driver memory during training and sends all of it to the executors on
every pass. At depth 25 the forest grows with the data, so the driver becomes the bottleneck long
before the cluster is saturated. Here, large nodes are split by a distributed aggregation, and each
small node is shuffled to one task that builds its subtree (PLANET; Panda et al., VLDB 2009).

Both paths sample the same features, compute the same gains and break ties on the first feature and
threshold, so the resulting forest does not depend on which path splits a node.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.models.grid import Grid
from ridecast.models.subtrees import GrowthParams, grow_subtree, input_sampling_key
from ridecast.models.trees import MAX_DEPTH, NODE_KEY
from ridecast.operators.joins import broadcast_if_small
from ridecast.schemas import BOROUGH_INPUTS, MODEL_INPUTS
from ridecast.sources.workspace import materialize, new_work_folder, write_table

UNORDERED_INPUTS = [MODEL_INPUTS.index(name) for name in BOROUGH_INPUTS]

# Subtrees are hash-partitioned, so extra partitions reduce the chance of two sharing a task.
_TASKS_PER_LARGE_NODE = 4
_TOTAL_COLUMNS = ("cells", "rows", "seconds")
_GROWN_NODE_SCHEMA = (
    "tree_id int, position int, depth int, rows bigint, seconds double,"
    " gain double, input_no int, left_bins array<int>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Training is deterministic for a given seed and dataset.

    Each task receives at most ``cells_per_task`` cells and needs about 150 bytes per cell.
    """

    trees: int = 10
    max_depth: int = 25
    max_bins: int = 32
    min_leaf_rows: int = 5
    inputs_per_split: int = 3
    bootstrap: bool = True
    seed: int = 0
    cells_per_task: int = 500_000

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 0 to {MAX_DEPTH}")
        if (
            min(
                self.trees, self.min_leaf_rows, self.inputs_per_split, self.max_bins - 1
            )
            < 1
        ):
            raise ValueError(
                "a forest needs a tree, a row per leaf, an input and two bins"
            )


def grow_trees(
    cells: DataFrame, num_rides: int, grid: Grid, settings: ForestSettings
) -> DataFrame:
    """Grow all trees and return their nodes, each with its sample's ``rows`` and total ``seconds``.

    ``cells`` aggregates ``num_rides`` rides by ``cell``, with ``rows_t, seconds_t`` per tree t.
    """
    max_cells = num_rides
    if num_rides > settings.cells_per_task:
        cells = materialize(cells)
        max_cells = cells.count()
    stack_args = ", ".join(
        f"{tree}, rows_{tree}, seconds_{tree}" for tree in range(settings.trees)
    )
    samples = cells.selectExpr(
        f"stack({settings.trees}, {stack_args}) AS (tree_id, rows, seconds)",
        "0 AS position",
        "0 AS depth",
        "cell",
    ).filter("rows > 0")
    if max_cells <= settings.cells_per_task:
        return _grow_subtrees(
            samples.repartitionById(settings.trees, "tree_id"), grid, settings
        )

    nodes = materialize(samples.groupBy(*NODE_KEY, "depth").agg(*_total_aggregates()))
    levels, small_node_dfs, num_partitions = [], [], 1
    while num_nodes := nodes.count():
        level = materialize(_best_splits(samples, nodes, grid, settings))
        # Write out each level so the next iteration reads only the cells of large nodes.
        routed = _route_to_children(samples, level, grid, settings.cells_per_task)
        routed = write_table(
            routed, new_work_folder(cells.sparkSession, "level"), "is_large"
        )
        levels.append(level)
        small_node_dfs.append(routed.filter("NOT is_large").drop("is_large"))
        samples = routed.filter("is_large").drop("is_large")
        nodes = _build_child_nodes(level).filter(
            F.col("cells") > settings.cells_per_task
        )
        num_partitions += _TASKS_PER_LARGE_NODE * num_nodes
    subtree_samples = reduce(DataFrame.union, small_node_dfs).repartition(
        num_partitions, *NODE_KEY
    )
    subtrees = _grow_subtrees(subtree_samples, grid, settings)
    return reduce(
        DataFrame.union, (level.select(subtrees.columns) for level in levels), subtrees
    )


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("cells"),
        *(F.sum(name).alias(name) for name in ("rows", "seconds")),
    ]


def _build_child_nodes(level: DataFrame) -> DataFrame:
    """Build the children of split nodes, deriving their totals without rescanning the cells."""
    left = ", ".join(f"left_{name}" for name in _TOTAL_COLUMNS)
    right = ", ".join(f"{name} - left_{name}" for name in _TOTAL_COLUMNS)
    children = F.expr(f"stack(2, 2 * position + 1, {left}, 2 * position + 2, {right})")
    return level.filter("input_no IS NOT NULL").select(
        "tree_id",
        (F.col("depth") + 1).alias("depth"),
        children.alias("position", *_TOTAL_COLUMNS),
    )


def _best_splits(
    samples: DataFrame, nodes: DataFrame, grid: Grid, settings: ForestSettings
) -> DataFrame:
    """Add each node's best split by variance reduction, if any, from a random feature subset.

    The optimal categorical split is found by sorting the categories by mean duration and
    evaluating each split point in that order.
    """
    key_cols = [F.col(name).cast("bigint") for name in NODE_KEY]
    feature_order = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.lit(len(grid.bin_counts) - 1)),
            lambda i: F.struct(
                input_sampling_key(settings.seed, *key_cols, i), i.alias("no")
            ),
        )
    )
    sampled_features = nodes.filter(F.col("depth") < settings.max_depth).select(
        *NODE_KEY,
        F.explode(F.slice(feature_order["no"], 1, settings.inputs_per_split)).alias(
            "input_no"
        ),
    )
    feature_idx = F.col("input_no")
    histograms = (
        samples.join(broadcast_if_small(sampled_features), NODE_KEY)
        .groupBy(
            *NODE_KEY, feature_idx, grid.bin(F.col("cell"), feature_idx).alias("bin")
        )
        .agg(*_total_aggregates())
    )
    category_mean = F.when(
        feature_idx.isin(UNORDERED_INPUTS), F.col("seconds") / F.col("rows")
    )
    cumulative_window = Window.partitionBy(*NODE_KEY, feature_idx).orderBy(
        category_mean, "bin"
    )
    candidate_splits = histograms.select(
        *NODE_KEY,
        feature_idx,
        F.sort_array(F.collect_list("bin").over(cumulative_window)).alias("left_bins"),
        *(
            F.sum(name).over(cumulative_window).alias(f"left_{name}")
            for name in _TOTAL_COLUMNS
        ),
    )
    split = F.struct(
        "gain", "input_no", "left_bins", *(f"left_{name}" for name in _TOTAL_COLUMNS)
    )
    mean_diff = F.expr(
        "left_seconds / left_rows - try_divide(seconds - left_seconds, rows - left_rows)"
    )
    balance = F.expr("double(left_rows) * (rows - left_rows) / (double(rows) * rows)")
    ranking_key = F.struct("gain", -feature_idx, -F.col("left_rows"))
    best_splits = (
        candidate_splits.join(nodes, NODE_KEY)
        .filter(F.expr("least(left_rows, rows - left_rows)") >= settings.min_leaf_rows)
        .withColumn("gain", mean_diff * mean_diff * balance)
        .filter("gain > 0")
        .groupBy(*NODE_KEY)
        .agg(F.max_by(split, ranking_key).alias("split"))
    )
    return nodes.join(best_splits.select(*NODE_KEY, "split.*"), NODE_KEY, "left")


def _route_to_children(
    samples: DataFrame, level: DataFrame, grid: Grid, cells_per_task: int
) -> DataFrame:
    """Assign cells to child nodes with an ``is_large`` flag. Cells in leaf nodes are dropped."""
    splits = level.filter("input_no IS NOT NULL")
    rules = splits.select(*NODE_KEY, "input_no", "left_bins", "cells", "left_cells")
    goes_left = F.array_contains(
        "left_bins", grid.bin(F.col("cell"), F.col("input_no"))
    )
    child_size = F.when(goes_left, F.col("left_cells")).otherwise(
        F.expr("cells - left_cells")
    )
    child_cols = {
        "position": 2 * F.col("position") + 2 - goes_left.cast("int"),
        "depth": F.col("depth") + 1,
        "is_large": child_size > cells_per_task,
    }
    routed = samples.join(broadcast_if_small(rules), NODE_KEY).withColumns(child_cols)
    return routed.select(*samples.columns, "is_large")


def _grow_subtrees(
    samples: DataFrame, grid: Grid, settings: ForestSettings
) -> DataFrame:
    hyperparams = (
        settings.max_depth,
        settings.min_leaf_rows,
        settings.inputs_per_split,
        settings.seed,
    )
    growth_params = GrowthParams(grid.bin_counts, UNORDERED_INPUTS, *hyperparams)

    def build_subtree(cells: pa.Table) -> pa.Table:
        return grow_subtree(cells, growth_params)

    return samples.groupBy(*NODE_KEY).applyInArrow(build_subtree, _GROWN_NODE_SCHEMA)
