"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step adds edges, and both need only each node's minimum neighbour, so even a node with a
third of all edges is aggregated map-side and then distributed by a salted join. The number of steps
is logarithmic in component size, even for a chain. Each step is materialized to truncate lineage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators.joins import salted_join
from ridecast.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and nulls are ignored.
    """
    pairs = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    oriented_edges = pairs.select(
        F.greatest("one", "other").cast("long").alias("node"),
        F.least("one", "other").cast("long").alias("root"),
    )
    current = _contract_and_materialize(oriented_edges)
    while not _is_star_forest(current):
        current = _contract_and_materialize(
            _small_star(materialize(_large_star(current)))
        )
    return current


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbours, "root", spread_by="node", how="left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_neighbours, "node", spread_by="root")
    return joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def _contract_and_materialize(edges: DataFrame) -> DataFrame:
    # Sort so that a retried task gets the same batches and its output matches the first attempt.
    ordered = edges.sortWithinPartitions("root", "node")
    return materialize(
        ordered.mapInArrow(_contract_edge_batches, "node long, root long").distinct()
    )


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars with the same connectivity to save iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [col.to_numpy() for col in batch.columns], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while np.any(endpoints[0] != endpoints[1]):
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while np.any(roots != roots[roots]):
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )
