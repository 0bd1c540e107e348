"""Operations on a table of tree nodes, for forests of any size.

Each node has a binary heap index, ``position``, independent of its ``node_no``: the root is 0 and
the children of p are 2p + 1 and 2p + 2. Ancestors and descendants can be computed without joins.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.sources.workspace import cache_in_scope, materialize

MAX_DEPTH = 30
NODE_KEY = ["tree_id", "position"]
SPLIT_FIELDS = ("input_no", "threshold", "left_labels", "left_no", "right_no", "gain")

_NODES_PER_TASK = 500_000


def explode_tree_nodes(trees: DataFrame) -> DataFrame:
    """Explode each tree's ``nodes`` into one row per node, with ``depth`` and ``position``."""
    next_level_sql = """flatten(transform(
        filter(element_at(levels, -1), parent -> nodes[parent.no].left_no IS NOT NULL),
        parent -> transform(
            array(nodes[parent.no].left_no, nodes[parent.no].right_no),
            (no, side) -> struct(no AS no, depth AS depth, 2 * parent.at + 1 + side AS at)
        )
    ))"""
    positions_sql = f"""array_sort(flatten(aggregate(
        sequence(1, {MAX_DEPTH}),
        array(array(struct(0 AS no, 0 AS depth, 0 AS at))),
        (levels, depth) -> array_append(levels, {next_level_sql})
    )))"""
    zipped_sql = (
        f"zip_with(nodes, {positions_sql}, (node, place) -> struct(node, place))"
    )
    exploded = trees.selectExpr("tree_id", f"inline({zipped_sql}) AS (node, place)")
    return exploded.selectExpr(
        "tree_id", "place.at AS position", "place.depth", "node.*"
    )


def with_positions(nodes: DataFrame) -> DataFrame:
    """Add ``depth`` and ``position`` to nodes that reference their children only by number.

    Nodes are partitioned once by tree and node number. A breadth-first traversal then propagates
    positions to the children, so each edge is shuffled once regardless of tree depth. Nodes
    unreachable from a root within ``MAX_DEPTH`` steps are dropped, and a node whose children are
    missing becomes a leaf.
    """
    keys = ["tree_id", "node_no"]
    # Use at least two partitions: Spark would reshuffle a single partition for every join.
    nodes = cache_in_scope(
        nodes.repartition(2 + nodes.count() // _NODES_PER_TASK, *keys)
    )
    children_sql = "IF(input_no IS NULL, NULL, array(left_no, right_no)) AS children"
    adjacency = nodes.selectExpr(*keys, children_sql)
    roots = adjacency.filter("node_no = 0").selectExpr(
        *keys, "node_no AS parent", "0 AS depth", "0 AS position", "children"
    )
    levels = [materialize(roots)]
    while (
        len(levels) <= MAX_DEPTH and levels[-1].filter("children IS NOT NULL").count()
    ):
        edges = levels[-1].selectExpr("*", "posexplode(children) AS (side, child)")
        child_positions = edges.selectExpr(
            "tree_id",
            "child AS node_no",
            "node_no AS parent",
            "depth + 1 AS depth",
            "2 * position + 1 + side AS position",
        )
        levels.append(
            materialize(child_positions.hint("shuffle_hash").join(adjacency, keys))
        )

    reachable = reduce(DataFrame.unionByName, levels)
    positions = reachable.select(*keys, "depth", "position").hint("shuffle_hash")
    parents = reachable.filter("position % 2 = 1").selectExpr(
        "tree_id", "parent AS node_no", "true AS has_children"
    )
    joined = nodes.join(positions, keys).join(
        parents.hint("shuffle_hash"), keys, "left"
    )
    fields = [name for name in SPLIT_FIELDS if name in nodes.columns]
    split_cols = {name: F.when(F.col("has_children"), F.col(name)) for name in fields}
    return joined.withColumns(split_cols).drop("has_children")


def ancestor_position_at(depth: int) -> Column:
    """Return the position of a node's ancestor at ``depth``, or its own if it is no deeper."""
    return F.expr(f"shiftright(position + 1, greatest(depth - {depth}, 0)) - 1")


def prune_to_depth(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Turn the nodes at ``max_depth`` into leaves and drop their descendants."""
    can_split = F.col("depth") < max_depth
    return nodes.filter(F.col("depth") <= max_depth).withColumns(
        {name: F.when(can_split, F.col(name)) for name in SPLIT_FIELDS}
    )


def collect_low_cardinality_thresholds(
    nodes: DataFrame, inputs: Sequence[str], limit: int
) -> dict[str, list[float]]:
    """Return sorted thresholds for each input with at most ``limit`` distinct thresholds."""
    distinct = (
        nodes.filter("threshold IS NOT NULL").select("input_no", "threshold").distinct()
    )
    excluded = [
        i
        for i, count in distinct.groupBy("input_no").count().collect()
        if count > limit
    ]
    thresholds = sorted(distinct.filter(~F.col("input_no").isin(excluded)).collect())
    return {
        name: [threshold for input_no, threshold in thresholds if input_no == i]
        for i, name in enumerate(inputs)
        if i not in excluded
    }
