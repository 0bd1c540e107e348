"""Grow the subtree below a node whose cells fit in a single task."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRIME = 2**31 - 1


class GrowthParams(NamedTuple):
    """Bin metadata and forest hyperparameters that a task needs to grow a subtree."""

    bin_counts: Sequence[int]
    unordered: Sequence[int]
    max_depth: int
    min_leaf_rows: int
    inputs_per_split: int
    seed: int


class LevelCells(NamedTuple):
    """Node index, bin offset, row count and total seconds for each cell in a tree level."""

    node: np.ndarray
    first_bin: np.ndarray
    rows: np.ndarray
    seconds: np.ndarray


class LevelSplits(NamedTuple):
    """Variance reduction (0 for a leaf) and split rule for each node in a tree level."""

    gain: np.ndarray
    input_no: np.ndarray
    goes_left: np.ndarray


def input_sampling_key(seed: int, tree_id, position, input_no):
    """Return the pseudorandom key used to sample a node's candidate inputs.

    The inputs with the lowest keys are selected, with ties broken by input order. The arithmetic
    stays within 63 bits, so Spark columns and NumPy arrays produce the same keys.
    """
    key = seed % _PRIME
    for part in (tree_id, position, input_no):
        key = (key + part) * 1_103_515_245 % _PRIME
        key = (key * (key + 12_345) + 1_013_904_223) % _PRIME
    return key


def grow_subtree(table: pa.Table, params: GrowthParams) -> pa.Table:
    """Grow the subtree rooted at the node containing these cells, one level at a time."""
    tree_id, root, depth = (
        table[name][0].as_py() for name in ("tree_id", "position", "depth")
    )
    num_inputs = len(params.bin_counts)
    bins = np.empty(
        (len(table), num_inputs), np.min_scalar_type(max(params.bin_counts))
    )
    bins.T[:] = np.unravel_index(table["cell"].to_numpy(), params.bin_counts)
    sums = (np.asarray(table[name], float) for name in ("rows", "seconds"))
    cells = LevelCells(
        np.zeros(len(table), np.intp), np.arange(len(table)) * num_inputs, *sums
    )

    positions, levels = np.array([root]), []
    while len(positions):
        rows = np.bincount(cells.node, cells.rows)
        seconds = np.bincount(cells.node, cells.seconds)
        keys = input_sampling_key(
            params.seed, tree_id, positions, np.arange(num_inputs)[:, None]
        )
        candidates = keys.argsort(axis=0, kind="stable")[: params.inputs_per_split]
        can_split = (rows >= 2 * params.min_leaf_rows) & (depth < params.max_depth)
        splits = _best_splits(cells, bins, candidates, can_split, params)
        nodes = {
            "tree_id": np.full(len(rows), tree_id, np.int32),
            "position": positions.astype(np.int32),
            "depth": np.full(len(rows), depth, np.int32),
            "rows": rows.astype(np.int64),
            "seconds": seconds,
        }
        levels.append(pa.table(nodes | _splits_to_columns(splits)))
        cells = _route_to_children(cells, bins, splits)
        positions = (2 * positions[splits.gain > 0, None] + [1, 2]).ravel()
        depth = depth + 1
    return pa.concat_tables(levels)


def _route_to_children(
    cells: LevelCells, bins: np.ndarray, splits: LevelSplits
) -> LevelCells:
    """Assign cells to their child nodes, dropping cells that have reached a leaf."""
    is_split = splits.gain > 0
    if not is_split.all():
        active_indices = np.flatnonzero(is_split.take(cells.node))
        cells = LevelCells(*(field.take(active_indices) for field in cells))
    child_by_bin = (2 * is_split.cumsum() - 1)[:, None] - splits.goes_left
    cell_bin = bins.take(cells.first_bin + splits.input_no.take(cells.node))
    return cells._replace(
        node=child_by_bin.take(cells.node * child_by_bin.shape[1] + cell_bin)
    )


def _splits_to_columns(splits: LevelSplits) -> dict[str, pa.Array]:
    is_leaf = splits.gain == 0
    offsets = np.append(0, splits.goes_left.sum(axis=1).cumsum())
    _, left_bins = splits.goes_left.nonzero()
    return {
        "gain": pa.array(splits.gain, mask=is_leaf),
        "input_no": pa.array(splits.input_no.astype(np.int32), mask=is_leaf),
        "left_bins": pa.ListArray.from_arrays(offsets, left_bins.astype(np.int32)),
    }


def _best_splits(
    cells: LevelCells,
    bins: np.ndarray,
    candidates: np.ndarray,
    can_split: np.ndarray,
    params: GrowthParams,
) -> LevelSplits:
    """Return each node's best split among its candidate inputs."""
    num_nodes = len(can_split)
    wanted = np.zeros((len(params.bin_counts), num_nodes), bool)
    wanted[candidates, np.arange(num_nodes)] = can_split
    goes_left = np.zeros((num_nodes, max(params.bin_counts)), bool)
    best = LevelSplits(np.zeros(num_nodes), np.zeros(num_nodes, np.intp), goes_left)
    for i, (rows, seconds) in enumerate(
        _build_histograms(cells, bins, candidates, wanted, params.bin_counts)
    ):
        gains, left_mask = _find_best_splits(
            rows, seconds, i in params.unordered, params.min_leaf_rows
        )
        is_better = gains > best.gain[wanted[i]]
        nodes = np.flatnonzero(wanted[i])[is_better]
        best.gain[nodes], best.input_no[nodes], goes_left[nodes] = (
            gains[is_better],
            i,
            False,
        )
        goes_left[nodes, : left_mask.shape[1]] = left_mask[is_better]
    return best


def _build_histograms(
    cells: LevelCells,
    bins: np.ndarray,
    candidates: np.ndarray,
    wanted: np.ndarray,
    bin_counts: Sequence[int],
) -> list[np.ndarray]:
    """Sum rows and seconds by input, node and bin for the (input, node) pairs set in ``wanted``.

    All histograms share one array, so each candidate input costs one pass over the cells. Cells of
    nodes that cannot split accumulate in unused padding after the last histogram.
    """
    sizes = wanted * np.array(bin_counts)[:, None]
    ends = sizes.cumsum().reshape(sizes.shape)
    starts = np.where(wanted, ends - sizes, ends.max())
    sums = np.zeros((2, ends.max() + max(bin_counts)))
    for input_no, start in zip(
        candidates, np.take_along_axis(starts, candidates, axis=0)
    ):
        indices = start.take(cells.node) + bins.take(
            cells.first_bin + input_no.take(cells.node)
        )
        np.add.at(sums[0], indices, cells.rows)
        np.add.at(sums[1], indices, cells.seconds)
    histograms = np.split(sums, ends[:, -1], axis=1)
    return [
        hist.reshape(2, -1, num_bins) for hist, num_bins in zip(histograms, bin_counts)
    ]


def _find_best_splits(
    rows: np.ndarray, seconds: np.ndarray, is_categorical: bool, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best variance reduction and its left-child bin mask for one input."""
    with np.errstate(divide="ignore", invalid="ignore"):
        rank = np.arange(rows.shape[1])
        if is_categorical:
            order = (seconds / rows).argsort(axis=1, kind="stable")
            rank = order.argsort(axis=1)
            rows, seconds = (
                np.take_along_axis(hist, order, axis=1) for hist in (rows, seconds)
            )
        left_rows = rows.cumsum(axis=1)
        left_seconds = seconds.cumsum(axis=1)
        total_rows = left_rows[:, -1:]
        right_rows = total_rows - left_rows
        right_seconds = left_seconds[:, -1:] - left_seconds
        mean_diff = left_seconds / left_rows - right_seconds / right_rows
        gains = mean_diff**2 * (left_rows * right_rows / total_rows**2)
    gains[np.minimum(left_rows, right_rows) < min_leaf_rows] = 0
    return gains.max(axis=1), rank <= gains.argmax(axis=1, keepdims=True)
