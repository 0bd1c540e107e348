"""Refit a forest's leaf values without retraining its splits."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.models.forest import Forest
from ridecast.models.trees import NODE_KEY
from ridecast.sources.workspace import materialize


def refit_leaves(
    forest: Forest, features: DataFrame, min_trips: int = 5
) -> tuple[Forest, DataFrame]:
    """Set each leaf value to the mean duration of its assigned rides, keeping the splits fixed.

    Leaves with fewer than ``min_trips`` rides keep their current value. Returns the updated forest
    and a DataFrame of ``trips``, ``old_duration`` and ``new_duration`` per leaf.
    """
    leaf_assignments = forest.reached_leaves(features.filter(forest.can_score()))
    leaf_stats = leaf_assignments.groupBy(*NODE_KEY).agg(
        F.count("*").alias("trips"), F.avg("duration").alias("observed")
    )
    leaves = materialize(
        forest.nodes.filter("input_no IS NULL")
        .join(leaf_stats, NODE_KEY, "left")
        .selectExpr(
            *NODE_KEY,
            "node_no",
            "coalesce(trips, 0) AS trips",
            "mean_duration AS old_duration",
            f"IF(trips >= {min_trips}, observed, mean_duration) AS new_duration",
        )
    )
    nodes = (
        forest.nodes.join(leaves.select(*NODE_KEY, "new_duration"), NODE_KEY, "left")
        .withColumn("mean_duration", F.coalesce("new_duration", "mean_duration"))
        .drop("new_duration")
    )
    return replace(forest, nodes=nodes), leaves.drop("position")
