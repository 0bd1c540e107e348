"""Sending rides through the trees of a forest, whether or not it is small enough to broadcast."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from ridecast.models import packed
from ridecast.models.trees import (
    ancestor_position_at,
    prune_to_depth,
    collect_low_cardinality_thresholds,
)
from ridecast.operators.joins import lookup_join
from ridecast.sources.workspace import broadcast, materialize, materialize_result

# Per input in the model's order, the number of its labels, or None for a number.
LabelCounts = Mapping[str, int | None]
# The encoded inputs of one or more rides per row, by the name of the column that gets the answer.
RideInputColumns = Mapping[str, Sequence[Column]]

# What a walk can yield for a ride: the function that computes it, and its type.
MEASURES = {
    "prediction": (packed.predictions, DoubleType()),
    "leaves": (packed.leaves, ArrayType(IntegerType())),
    "credits": (packed.credits, ArrayType(DoubleType())),
}

_BRANCH_KEYS = ["tree_id", "branch"]
# Blocks are dealt out by hash, which is even only if a task gets several.
_MIN_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TraversalLimits:
    """The most memory that packing a forest for a broadcast may take.

    For a larger forest: the most cells in a task, and the most thresholds of one input that are
    broadcast to merge rides into cells. None of these changes a prediction.
    """

    broadcast_bytes: int = 512 * 2**20
    cells_per_task: int = 1_000_000
    thresholds: int = 2**16


class BroadcastWalker:
    """Every task holds all the trees, so rides stay where they are."""

    def __init__(self, nodes: DataFrame, label_counts: LabelCounts):
        trees = packed.pack_trees(nodes.select(*packed.FIELDS).toArrow(), label_counts)
        self.tree_ids = trees.tree_ids.tolist()
        self.trees = broadcast(nodes.sparkSession, trees)

    def walk(self, rows: DataFrame, rides: RideInputColumns, measure: str) -> DataFrame:
        """Add the measure for each of the rides."""
        (compute, kind), trees = MEASURES[measure], self.trees
        if measure == "prediction":
            compute = packed.remembered_predictions

        @F.arrow_udf(kind)
        def walk_trees(*inputs: pa.Array) -> pa.Array:
            return compute(trees.value, inputs)

        return rows.withColumns(
            {name: walk_trees(*inputs) for name, inputs in rides.items()}
        )


class ShuffleWalker:
    """Only the crown, the top third of the levels, is broadcast. The rest is cut into branches.

    The crown tells which branch of each tree a cell enters, and one shuffle brings each branch
    together with its cells. Depth alone bounds the sizes: at depth 25 a tree's crown has fewer than
    2**9 nodes and a branch fewer than 2**18. Cells are walked in place of rides, so the only work
    that grows with the rides is finding their cells and joining the answers back.

    Every cell visits every tree, so visits are kept small: cells travel in blocks, a few bytes
    each, and only their values come back, in the same order.
    """

    def __init__(
        self, nodes: DataFrame, label_counts: LabelCounts, limits: TraversalLimits
    ):
        crown_depth = nodes.agg(F.max("depth")).first()[0] // 3
        self._crown = BroadcastWalker(prune_to_depth(nodes, crown_depth), label_counts)
        self._branches = nodes.filter(
            f"depth >= {crown_depth} OR input_no IS NULL"
        ).select(*packed.FIELDS, ancestor_position_at(crown_depth).alias("branch"))
        listed = collect_low_cardinality_thresholds(
            nodes, list(label_counts), limits.thresholds
        )
        listed |= {
            name: range(count)
            for name, count in label_counts.items()
            if count is not None
        }
        self._cuts = {
            name: np.array(listed[name], float) if name in listed else None
            for name in label_counts
        }
        self._label_counts = label_counts
        self._cells_per_task = limits.cells_per_task
        self.tree_ids = self._crown.tree_ids

    def walk(self, rows: DataFrame, rides: RideInputColumns, measure: str) -> DataFrame:
        """Add the measure for each of the rides. The rows are computed once and are no stream.

        However many rides a row has, they meet their answers in one join, which spreads busy cells.
        """
        cuts = self._cuts

        @F.arrow_udf("binary")
        def cell_of(*inputs: pa.Array) -> pa.Array:
            return packed.cells(cuts, inputs)

        cells = F.array(*(cell_of(*inputs) for inputs in rides.values()))
        located = rows.select(F.struct("*").alias("row"), cells.alias("cells"))
        stored = materialize(
            located.withColumn("row_no", F.monotonically_increasing_id())
        )
        asked = stored.select(
            "row_no", "row", F.posexplode("cells").alias("ride_no", "cell")
        )
        asked = asked.withColumn("row", F.when(F.col("ride_no") == 0, F.col("row")))

        different = asked.select("cell").distinct()
        answers = materialize_result(
            rows.sparkSession, lambda: self._answers(different, measure)
        )
        answered = lookup_join(asked, answers, "cell", spread_by="row_no")
        if len(rides) == 1:
            return answered.select("row.*", F.col("answer").alias(*rides))
        side_by_side = (
            F.max(F.when(F.col("ride_no") == no, F.col("answer"))).alias(name)
            for no, name in enumerate(rides)
        )
        whole_row = F.first("row", ignorenulls=True).alias("row")
        return (
            answered.groupBy("row_no")
            .agg(whole_row, *side_by_side)
            .select("row.*", *rides)
        )

    def _answers(self, cells: DataFrame, measure: str) -> DataFrame:
        """Each ``cell`` with its ``answer``, put together from the trees in their order."""
        (_, kind), crown, cuts = MEASURES[measure], self._crown.trees, self._cuts

        def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                for visits in packed.split_block(crown.value, cuts, row["cells"]):
                    yield visits.append_column(
                        "block", pa.repeat(row["block"], len(visits))
                    )

        def merge(block: pa.Table, found: pa.Table) -> pa.Table:
            return packed.merge_block(
                crown.value, cuts, block["cells"][0].as_py(), found, measure
            )

        blocks = self._blocks(cells)
        visits = blocks.mapInArrow(
            split, "tree_id bigint, branch int, cells binary, block bigint"
        )
        found = self._walk_branches(visits, measure)
        paired = blocks.groupBy("block").cogroup(found.groupBy("block"))
        return paired.applyInArrow(merge, f"cell binary, answer {kind.simpleString()}")

    def _blocks(self, cells: DataFrame) -> DataFrame:
        """A row per ``block`` of ``cells``. Similar ones lie together, as they share branches."""
        most = max(self._cells_per_task // _MIN_BLOCKS_PER_TASK, 1)

        def join_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                runs = batched(batch["cell"].to_numpy(zero_copy_only=False), most)
                yield pa.record_batch(
                    {"cells": pa.array(map(b"".join, runs), pa.binary())}
                )

        blocks = cells.sortWithinPartitions("cell").mapInArrow(join_up, "cells binary")
        return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))

    def _walk_branches(self, visits: DataFrame, measure: str) -> DataFrame:
        """Each visit's ``values``. A busy branch is copied to several tasks, which share it."""
        cuts = self._cuts
        cell_bytes = packed.cell_dtype(self._cuts).itemsize
        parts_needed = F.ceil(
            F.sum(F.length("cells")) / (cell_bytes * self._cells_per_task)
        )
        # At most one row per leaf of the crown.
        parts = F.broadcast(
            materialize(visits.groupBy(*_BRANCH_KEYS).agg(parts_needed.alias("parts")))
        )
        shares = visits.join(parts, _BRANCH_KEYS).selectExpr(
            *_BRANCH_KEYS, "pmod(xxhash64(block), parts) AS part", "block", "cells"
        )
        copies = self._branches.join(parts, _BRANCH_KEYS).selectExpr(
            *self._branches.columns, "explode(sequence(0L, parts - 1)) AS part"
        )
        (compute, kind), label_counts = MEASURES[measure], self._label_counts

        def walk_branch(share: pa.Table, branch: pa.Table) -> pa.Table:
            blocks = share["cells"].to_pylist()
            rides = packed.decode_cell_inputs(cuts, b"".join(blocks))
            offsets = np.cumsum([0, *map(len, blocks)]) // cell_bytes
            values = compute(packed.pack_trees(branch, label_counts), rides)
            per_visit = pa.ListArray.from_arrays(offsets, values)
            return share.select([*_BRANCH_KEYS, "block"]).append_column(
                "values", per_visit
            )

        paired = shares.groupBy(*_BRANCH_KEYS, "part").cogroup(
            copies.groupBy(*_BRANCH_KEYS, "part")
        )
        schema = f"tree_id bigint, branch int, block bigint, values array<{kind.simpleString()}>"
        return paired.applyInArrow(walk_branch, schema)


Walker = BroadcastWalker | ShuffleWalker


def choose_walker(
    nodes: DataFrame, label_counts: LabelCounts, limits: TraversalLimits
) -> Walker:
    """Measure the forest and choose the way to walk it."""
    bytes_per_label_set = 1 + max(count or 0 for count in label_counts.values())
    (size,) = nodes.selectExpr(
        f"count(*) * {packed.BYTES_PER_NODE} + count(left_labels) * {bytes_per_label_set}"
    ).first()
    if not size:
        raise LookupError("the model has no trees")
    if size <= limits.broadcast_bytes:
        return BroadcastWalker(nodes, label_counts)
    return ShuffleWalker(nodes, label_counts, limits)


def explode_by_tree(tree_ids: Sequence[int], values: str, name: str) -> Column:
    """A row with ``tree_id`` and ``name`` for each element of an array with a value per tree."""
    ids = F.lit(list(tree_ids)).cast("array<bigint>")
    return F.inline(F.arrays_zip(ids, values)).alias("tree_id", name)
