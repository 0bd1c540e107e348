"""All-pairs shortest paths between connected zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators.joins import broadcast_if_small
from ridecast.sources.workspace import materialize

# Path cost is packed as seconds * radix + legs, so it sorts by time and then by leg count.
_LEGS_RADIX = 2**24
_STEPS_PER_PASS = 5
_ZONE_PAIR_KEYS = ["from_zone", "to_zone"]


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the minimum travel time between distinct zones, breaking ties by fewest legs.

    ``edges_df`` is materialized, with one row per ``from_zone, to_zone`` and positive ``seconds``.
    Each step extends only the paths improved by the previous step, until convergence. Paths are
    partitioned by source zone, so steps within a pass need no shuffle if the edges are broadcast.
    """
    best_df = edges_df.selectExpr(
        *_ZONE_PAIR_KEYS, f"seconds * {_LEGS_RADIX} + 1 AS cost", "true AS improved"
    )
    out_edges_df = best_df.selectExpr(
        "from_zone AS via", "to_zone", "cost AS more", "improved"
    )
    self_loops_df = best_df.selectExpr(
        "to_zone AS via",
        "to_zone",
        "0L AS more",
        "explode(array(true, false)) AS improved",
    )
    transitions_df = broadcast_if_small(
        materialize(out_edges_df.union(self_loops_df.distinct()))
    )

    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism
    while not best_df.filter("improved").isEmpty():
        paths_df = best_df.repartition(num_partitions, "from_zone")
        for _ in range(_STEPS_PER_PASS):
            paths_df = _relax_edges(paths_df, transitions_df)
        best_df = materialize(paths_df)
    return best_df.selectExpr(
        *_ZONE_PAIR_KEYS,
        f"cost DIV {_LEGS_RADIX} AS best_seconds",
        f"int(cost % {_LEGS_RADIX}) AS legs",
    )


def _relax_edges(paths_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Extend newly improved paths by one edge and keep the lowest cost so far per zone pair."""
    return (
        paths_df.withColumnRenamed("to_zone", "via")
        .join(transitions_df, ["via", "improved"])
        .filter("from_zone != to_zone")
        .groupBy(*_ZONE_PAIR_KEYS)
        .agg(
            F.expr("min(cost + more) AS cost"),
            F.expr(
                "min(cost + more) IS DISTINCT FROM min(IF(more = 0, cost, NULL)) AS improved"
            ),
        )
    )
