"""Array-based tree representation and vectorized traversal of Arrow batches.

As nested CASE expressions, a forest of even a few thousand nodes exceeds JVM compilation limits.

Features are binned first: by label index if categorical, or by the number of thresholds below the
value if numeric. Every split then uses the same lookup, and rides with identical bins can be
deduplicated before traversal.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

FIELDS = (
    "tree_id",
    "position",
    "input_no",
    "threshold",
    "left_labels",
    "mean_duration",
)
# A packed node takes 24 bytes, but packing also holds its Arrow row, a sorted copy and indexes.
BYTES_PER_NODE = 160

# Ascending bin edges per feature, in model input order, or None if there are too many to list.
Cuts = Mapping[str, np.ndarray | None]

_LEVELS_PER_PASS = 4
_RIDE_CACHE_SIZE = 999_983

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_trees(
    nodes: pa.Table, label_counts: Mapping[str, int | None]
) -> SimpleNamespace:
    """Pack full trees or one subtree into arrays. ``label_counts`` maps numeric features to None.

    Sorting by position makes siblings adjacent, so the next node is
    ``left + goes_right[rule_offset + bin]``, and a leaf points to itself. Each node's traversal
    fields share one row for cache locality, since memory access dominates in a large forest.
    """

    def get_column(name: str, default: int = 0) -> np.ndarray:
        return nodes[name].fill_null(default).to_numpy()

    nodes = nodes.sort_by([("tree_id", "ascending"), ("position", "ascending")])
    tree_ids, roots, tree_idx = np.unique(
        get_column("tree_id"), return_index=True, return_inverse=True
    )
    feature_idx = get_column("input_no", -1)
    threshold = get_column("threshold")
    is_split = feature_idx >= 0

    rule_offset = np.zeros(len(nodes), np.intp)
    bin_edges = []
    goes_right = []
    for i, num_labels in enumerate(label_counts.values()):
        splits = np.flatnonzero(feature_idx == i)
        start = sum(map(len, goes_right))
        if num_labels is None:
            # Splits on a numeric feature share one left-then-right mask, each at its own offset.
            values, rank = np.unique(threshold[splits], return_inverse=True)
            mask = np.arange(2 * len(values)) >= len(values)
            rule_offset[splits] = start + len(values) - 1 - rank
        else:
            values = np.arange(num_labels)
            left_labels = nodes["left_labels"].take(splits).combine_chunks()
            mask = np.ones((len(splits), num_labels + 1), bool)
            mask[
                pc.list_parent_indices(left_labels).to_numpy(),
                left_labels.flatten().to_numpy(),
            ] = False
            rule_offset[splits] = start + np.arange(len(splits)) * (num_labels + 1)
        bin_edges.append(values.astype(float))
        goes_right.append(mask.ravel())
    rule_offset[~is_split] = sum(map(len, goes_right))
    goes_right.append(np.zeros(len(bin_edges[0]) + 1, bool))

    left = np.where(
        is_split, 2 * is_split.cumsum() - 1 + tree_idx, np.arange(len(nodes))
    )
    return SimpleNamespace(
        tree_ids=tree_ids,
        roots=roots,
        cuts=bin_edges,
        goes_right=np.concatenate(goes_right),
        nodes=np.stack(
            [feature_idx.clip(0), rule_offset, left, get_column("position")],
            axis=1,
            dtype=np.int32,
        ),
        mean_duration=get_column("mean_duration"),
        remembered=None,
    )


def predictions(trees: SimpleNamespace, inputs: Sequence[pa.Array]) -> pa.Array:
    """Return each ride's mean leaf value across all trees."""
    return pa.array(_average_leaf_values(trees, _bin_inputs(trees, inputs)))


def remembered_predictions(
    trees: SimpleNamespace, inputs: Sequence[pa.Array]
) -> pa.Array:
    """Predict with a cache of recent results, for trees reused by a worker. Most rides recur."""
    bins = _bin_inputs(trees, inputs)
    shape = [len(edges) + 1 for edges in trees.cuts]
    if math.prod(shape) >= 2**63:
        return predictions(trees, inputs)
    if trees.remembered is None:
        trees.remembered = np.zeros(
            _RIDE_CACHE_SIZE, [("ride", np.int64), ("minutes", float)]
        )
    cache_keys = np.ravel_multi_index(bins, shape) + 1
    slots = cache_keys % _RIDE_CACHE_SIZE
    entries = trees.remembered.take(slots)
    if len(misses := np.flatnonzero(entries["ride"] != cache_keys)):
        entries["ride"] = cache_keys
        entries["minutes"][misses] = _average_leaf_values(
            trees, [col.take(misses) for col in bins]
        )
        trees.remembered.put(slots.take(misses), entries.take(misses))
    return pa.array(entries["minutes"])


def leaves(trees: SimpleNamespace, inputs: Sequence[pa.Array]) -> pa.Array:
    """Return each ride's leaf position in every tree."""
    bins, inverse_idx = _deduplicate_binned_rows(_bin_inputs(trees, inputs))
    leaf_idx = np.column_stack(
        [_traverse_tree(trees, root, bins) for root in trees.roots]
    )
    *_, position = trees.nodes.T
    return _to_list_array(position[leaf_idx][inverse_idx])


def credits(trees: SimpleNamespace, inputs: Sequence[pa.Array]) -> pa.Array:
    """Return each ride's feature contributions in minutes, averaged over the trees."""
    bins, inverse_idx = _deduplicate_binned_rows(_bin_inputs(trees, inputs))
    contribs = np.zeros(bins.size)
    for root in trees.roots:
        _traverse_tree(trees, root, bins, contribs)
    return _to_list_array(
        (contribs.reshape(bins.shape) / len(trees.roots))[inverse_idx]
    )


def cells(bin_edges: Cuts, inputs: Sequence[pa.Array]) -> pa.Array:
    """Encode each ride as a binary cell key. Rides with the same key follow the same tree paths.

    A key holds each feature's bin index, or its raw value if no bin edges are given. Keys are
    fixed-width and can be concatenated into a block.
    """
    records = np.empty(len(inputs[0]), cell_dtype(bin_edges))
    for (name, edges), column in zip(bin_edges.items(), inputs):
        values = column.to_numpy(zero_copy_only=False)
        records[name] = values if edges is None else np.searchsorted(edges, values)
    return _to_binary_blocks(records, np.arange(len(records)))


def cell_dtype(bin_edges: Cuts) -> np.dtype:
    """Return a cell's structured dtype, using the smallest type that fits each feature's bins."""
    dtypes = (
        float if edges is None else np.min_scalar_type(len(edges))
        for edges in bin_edges.values()
    )
    return np.dtype(list(zip(bin_edges, dtypes)))


def decode_cell_inputs(bin_edges: Cuts, block: bytes) -> list[pa.Array]:
    """Decode cells to representative feature values: the upper bin edge, or NaN in the last bin."""
    records = np.frombuffer(block, cell_dtype(bin_edges))
    return [
        pa.array(
            records[name].copy()
            if edges is None
            else np.append(edges, np.nan)[records[name]]
        )
        for name, edges in bin_edges.items()
    ]


def split_block(
    top_levels: SimpleNamespace, bin_edges: Cuts, block: bytes
) -> Iterator[pa.RecordBatch]:
    """Partition a block by subtree, yielding each tree's reached ``branch, cells`` rows."""
    records = np.frombuffer(block, cell_dtype(bin_edges))
    for tree_id, positions in zip(
        top_levels.tree_ids, _find_branch_positions(top_levels, bin_edges, block)
    ):
        order = positions.argsort(kind="stable")
        branches, starts = np.unique(positions[order], return_index=True)
        keys = {"tree_id": np.full(len(branches), tree_id), "branch": branches}
        yield pa.record_batch(
            keys | {"cells": _to_binary_blocks(records[order], starts)}
        )


def merge_block(
    top_levels: SimpleNamespace,
    bin_edges: Cuts,
    block: bytes,
    partials: pa.Table,
    output_type: str,
) -> pa.Table:
    """Merge the ``values`` computed for ``split_block`` rows into one ``answer`` per ``cell``."""
    order = _find_branch_positions(top_levels, bin_edges, block).argsort(kind="stable")
    partials = partials.sort_by([("tree_id", "ascending"), ("branch", "ascending")])
    flat = pc.list_flatten(partials["values"])
    flat = flat if output_type == "prediction" else pc.list_flatten(flat)
    by_branch = flat.to_numpy().reshape(*order.shape, -1)
    by_cell = np.empty_like(by_branch)
    np.put_along_axis(by_cell, order[:, :, None], by_branch, axis=1)

    if output_type == "leaves":
        result = _to_list_array(np.hstack(by_cell))
    elif output_type == "prediction":
        result = (sum(by_cell) / len(by_cell)).ravel()
    else:
        top_contribs = credits(
            top_levels, decode_cell_inputs(bin_edges, block)
        ).values.to_numpy()
        result = _to_list_array(
            top_contribs.reshape(by_cell[0].shape) + sum(by_cell) / len(by_cell)
        )
    records = np.frombuffer(block, cell_dtype(bin_edges))
    return pa.table(
        {"cell": _to_binary_blocks(records, np.arange(len(records))), "answer": result}
    )


def _find_branch_positions(
    top_levels: SimpleNamespace, bin_edges: Cuts, block: bytes
) -> np.ndarray:
    """Return the root position of the subtree each cell enters, indexed by tree and cell."""
    return (
        leaves(top_levels, decode_cell_inputs(bin_edges, block))
        .values.to_numpy()
        .reshape(-1, len(top_levels.roots))
        .T
    )


def _average_leaf_values(trees: SimpleNamespace, bins: list[np.ndarray]) -> np.ndarray:
    """Average the leaf values, summing in tree order so results are identical across batches."""
    unique_bins, inverse_idx = _deduplicate_binned_rows(bins)
    total = sum(
        trees.mean_duration.take(_traverse_tree(trees, root, unique_bins))
        for root in trees.roots
    )
    return (total / len(trees.roots)).take(inverse_idx)


def _bin_inputs(trees: SimpleNamespace, inputs: Sequence[pa.Array]) -> list[np.ndarray]:
    """Return the bin indices for each feature. Null and NaN map to the last bin."""
    values = (column.to_numpy(zero_copy_only=False) for column in inputs)
    return list(map(np.searchsorted, trees.cuts, values))


def _deduplicate_binned_rows(bins: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique binned rows and the inverse indices that map each ride to its row."""
    rows = np.stack(bins, axis=1, dtype=np.int32)
    keys = pa.Array.from_buffers(
        pa.binary(4 * len(bins)), len(rows), [None, pa.py_buffer(rows)]
    )
    encoded = keys.dictionary_encode()
    size = len(encoded.dictionary) * len(bins)
    unique_bins = np.frombuffer(encoded.dictionary.buffers()[1], np.int32, size)
    return (
        unique_bins.astype(np.intp).reshape(-1, len(bins)),
        encoded.indices.to_numpy(),
    )


def _traverse_tree(
    trees: SimpleNamespace,
    root: int,
    bins: np.ndarray,
    contribs: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's leaf index, accumulating feature contributions in ``contribs`` if given."""
    row_idx = np.arange(len(bins))
    node = np.full(len(bins), root)
    leaf_idx = np.full(len(bins), root)
    while len(row_idx):
        row_offset = row_idx * bins.shape[1]
        for _ in range(_LEVELS_PER_PASS):
            feature_idx, rule_offset, left = trees.nodes.take(node, axis=0).T[:3]
            parent, flat_idx = node, row_offset + feature_idx
            node = np.add(
                left,
                trees.goes_right.take(rule_offset + bins.take(flat_idx)),
                dtype=np.intp,
            )
            if contribs is not None:
                contribs[flat_idx] += trees.mean_duration.take(
                    node
                ) - trees.mean_duration.take(parent)
        leaf_idx[row_idx] = node
        active = np.flatnonzero(node != parent)
        row_idx = row_idx.take(active)
        node = node.take(active)
    return leaf_idx


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _to_binary_blocks(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
