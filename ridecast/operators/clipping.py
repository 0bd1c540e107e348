"""Iterative three-sigma clipping of whole-second durations within each group."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators.joins import broadcast_if_small
from ridecast.sources.workspace import materialize

SIGMAS = 3
TOLERANCE_SECONDS = 0.000001
VALUES_PER_TASK = 2_000_000

_RESULT_SCHEMA = "kept bigint, rounds int, min_seconds bigint, max_seconds bigint, mean_seconds double"


def clip_durations(
    rides: DataFrame, keys: Sequence[str], values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Remove duration outliers until each group converges, and return per-group statistics.

    Clipping operates on counts per distinct value of ``seconds``. A group with more than
    ``values_per_task`` distinct values is clipped across the cluster, one iteration at a time; once
    it fits that limit, a single task runs its remaining iterations. The keys must not be null.
    """
    keys = list(keys)
    counts = materialize(
        rides.groupBy(*keys, "seconds").agg(F.count("*").alias("rides"))
    )
    trip_totals = counts.groupBy(*keys).agg(F.sum("rides").alias("trips"))
    results, iterations = [], 0
    while not (
        oversized := _summarise(counts, keys).filter(F.col("values") > values_per_task)
    ).isEmpty():
        oversized = broadcast_if_small(materialize(oversized))
        results.append(
            _clip_with_arrow(
                counts.join(oversized, keys, "left_anti"), keys, iterations
            )
        )
        counts = materialize(_clip_once(counts, oversized, keys))
        converged = materialize(
            oversized.join(_summarise(counts, keys), [*keys, "kept"], "left_semi")
        )
        results.append(converged.drop("values").withColumn("rounds", F.lit(iterations)))
        counts = counts.join(converged, keys, "left_anti")
        iterations += 1
    results.insert(0, _clip_with_arrow(counts, keys, iterations))
    return trip_totals.join(reduce(DataFrame.unionByName, results), keys)


def _summarise(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.count("*").alias("values"),
        F.sum("rides").alias("kept"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.expr("sum(double(seconds) * rides) / sum(rides) AS mean_seconds"),
    )


def _clip_once(counts: DataFrame, summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Run one clipping iteration on the groups in ``summaries`` and return the remaining values."""
    centred = counts.join(summaries, keys).withColumn(
        "away", F.expr("abs(seconds - mean_seconds)")
    )
    stddevs = centred.groupBy(*keys).agg(
        F.expr("sqrt(sum(away * away * rides) / sum(rides)) AS spread")
    )
    joined = centred.join(broadcast_if_small(materialize(stddevs)), keys)
    return joined.filter(
        F.col("away") <= SIGMAS * F.col("spread") + TOLERANCE_SECONDS
    ).select(*counts.columns)


def _clip_with_arrow(
    counts: DataFrame, keys: list[str], completed_iterations: int
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("seconds")
        seconds = group["seconds"].to_numpy()
        weights = group["rides"].to_numpy()
        iterations = completed_iterations
        while True:
            mean = np.average(seconds, weights=weights)
            abs_dev = np.abs(seconds - mean)
            is_inlier = (
                abs_dev
                <= SIGMAS * np.sqrt(np.average(abs_dev**2, weights=weights))
                + TOLERANCE_SECONDS
            )
            if is_inlier.all():
                break
            seconds = seconds[is_inlier]
            weights = weights[is_inlier]
            iterations = iterations + 1
        stats = {
            "kept": [weights.sum()],
            "rounds": [np.int32(iterations)],
            "min_seconds": seconds[:1],
            "max_seconds": seconds[-1:],
            "mean_seconds": [mean],
        }
        return pa.table({key: group[key][:1] for key in keys} | stats)

    schema = f"{counts.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    return counts.groupBy(*keys).applyInArrow(clip_group, schema)
