"""Train the duration forest in two passes over the rides, regardless of tree depth.

Rides that share the same bin for every input are indistinguishable to a tree. They are aggregated
into cells, each with a bootstrap count and total duration per tree, and the trees are grown on
those cells. A split's variance reduction is the same as on the individual rides, but the number
of cells stays bounded as the data grows.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.bins import bin_number, number_list
from ridecast.functions.inputs import Labels, label_index
from ridecast.models.forest import Forest
from ridecast.models.grid import Grid
from ridecast.models.growth import UNORDERED_INPUTS, ForestSettings, grow_trees
from ridecast.operators.binning import fit_encoding
from ridecast.schemas import MODEL_INPUTS, MODEL_NODES
from ridecast.sources.workspace import (
    materialize,
    new_work_folder,
    scratch_space,
    write_table,
)

DEFAULT_SETTINGS = ForestSettings()

# Round to recover exact whole seconds, so sums do not depend on row order.
_DURATION_SECONDS_SQL = f"rint(duration * {60 * 2**20}) / {2**20}"
# A row's bootstrap weight is Poisson(1), sampled by binning its hash with these thresholds.
_POISSON_THRESHOLDS = [
    (cdf - 0.5) * 2**32
    for cdf in accumulate(1 / math.e / math.factorial(n) for n in range(9))
]
# Above this row count, the probability of an empty bootstrap sample is less than 1e-17.
_SMALL_SAMPLE_ROWS = 40
_COPIES_PER_BLOCK = 100_000


def train_forest(
    rows: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> Forest:
    """Fit a ``duration`` model on rows with all nine inputs, writing its nodes to a work folder."""
    folder = new_work_folder(rows.sparkSession, "forest")
    with scratch_space(rows.sparkSession):
        labels, split_points, ride_count = fit_encoding(rows, settings.max_bins)
        if not ride_count:
            raise ValueError("there are no training rows")
        grid = Grid({name: split_points[name] for name in MODEL_INPUTS})
        cells = bootstrap_cells(rows, labels, grid, settings)
        if ride_count <= _SMALL_SAMPLE_ROWS:
            cells = _fill_empty_samples(cells, settings)
        nodes = _to_model_nodes(
            grow_trees(cells, ride_count, grid, settings), grid, labels
        )
        return Forest(labels, MODEL_INPUTS, write_table(nodes, folder))


def bootstrap_cells(
    rows: DataFrame, labels: Labels, grid: Grid, settings: ForestSettings
) -> DataFrame:
    """Aggregate ``rows`` and ``seconds`` by non-empty cell, overall and for each tree's sample."""
    indexes = {
        name: label_index(F.col(name), values) for name, values in labels.items()
    }
    derived_cols = {"cell": grid.cell(), "seconds": F.expr(_DURATION_SECONDS_SQL)}
    rides = _with_sampling_hash(
        rows.withColumns(indexes).withColumns(derived_cols), settings.seed
    )
    aggs = [F.count("*").alias("rows"), F.sum("seconds").alias("seconds")]
    for tree in range(settings.trees):
        weight = (
            bin_number(f"hash(ticket, {tree})", _POISSON_THRESHOLDS)
            if settings.bootstrap
            else F.lit(1)
        )
        aggs.append(F.sum(weight).alias(f"rows_{tree}"))
        aggs.append(F.sum(weight * F.col("seconds")).alias(f"seconds_{tree}"))
    return rides.groupBy("cell").agg(*aggs)


def _with_sampling_hash(rides: DataFrame, seed: int) -> DataFrame:
    """Add a per-ride sampling hash, ``ticket``, independent of file layout and partitioning.

    Without a ``trip_id`` column, rides are identified by their values and a sequence number for
    each duplicate, which requires shuffling the distinct values.
    """
    if "trip_id" in rides.columns:
        return rides.withColumn("ticket", F.xxhash64("trip_id", F.lit(seed)))
    counts = rides.groupBy("cell", "seconds").count()
    blocks = counts.selectExpr(
        "*", f"explode(sequence(1L, count, {_COPIES_PER_BLOCK})) AS first"
    )
    copy_no = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_BLOCK - 1}, count)))"
    )
    exploded = blocks.hint("rebalance", "cell", "first").withColumn("copy", copy_no)
    return exploded.withColumn(
        "ticket", F.xxhash64("cell", "seconds", "copy", F.lit(seed))
    )


def _fill_empty_samples(cells: DataFrame, settings: ForestSettings) -> DataFrame:
    """Fall back to the full training set for trees whose bootstrap sample is empty."""
    cells = materialize(cells)
    sample_sizes = cells.agg(
        *(F.sum(f"rows_{tree}") for tree in range(settings.trees))
    ).first()
    empty_trees = [tree for tree, size in enumerate(sample_sizes) if not size]
    return cells.withColumns(
        {
            f"{name}_{tree}": F.col(name)
            for tree in empty_trees
            for name in ("rows", "seconds")
        }
    )


def _to_model_nodes(nodes: DataFrame, grid: Grid, labels: Labels) -> DataFrame:
    """Convert nodes to the model schema, mapping bins to thresholds and seconds to minutes."""
    input_no = F.col("input_no")
    is_split = input_no.isNotNull()
    is_categorical = input_no.isin(UNORDERED_INPUTS)
    split_points = F.array(*map(number_list, grid.cuts.values()))
    last_bin = F.lit(grid.bin_counts)[input_no] - 1
    last_label = F.lit([len(labels.get(name, ())) for name in grid.cuts])[input_no] - 1
    left_labels = F.when(
        F.array_contains("left_bins", last_bin),
        F.array_union("left_bins", F.sequence(last_bin, last_label)),
    ).otherwise(F.col("left_bins"))
    fields = {
        "node_no": F.col("position"),
        "threshold": F.when(
            ~is_categorical, split_points[input_no][F.array_max("left_bins")]
        ),
        "left_labels": F.when(is_categorical, left_labels),
        "left_no": F.when(is_split, F.expr("2 * position + 1")),
        "right_no": F.when(is_split, F.expr("2 * position + 2")),
        "mean_duration": F.expr("seconds / rows / 60"),
        "row_count": F.col("rows"),
        "gain": F.col("gain") / 60**2,
    }
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in MODEL_NODES.items()
    )
    return nodes.withColumns(fields).selectExpr(*cast_exprs)
