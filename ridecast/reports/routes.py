"""Trip counts and duration statistics for routes between boroughs and between zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.operators.clipping import clip_durations
from ridecast.operators.features import ZoneLookup, with_duration
from ridecast.operators.joins import broadcast_if_small
from ridecast.operators.paths import compute_shortest_paths
from ridecast.operators.ranks import (
    lower_median_rank,
    compute_order_statistics,
    upper_middle,
)
from ridecast.schemas import BOROUGH_INPUTS, DROPOFF, PICKUP, ZONE_IDS
from ridecast.sources.workspace import materialize

ROUTE_AND_HOUR = (*BOROUGH_INPUTS, "pickup_time")

# Aggregation levels for baseline estimates and their join keys, most granular first.
BASELINE_LEVELS = {"route_hour": ROUTE_AND_HOUR, "route": BOROUGH_INPUTS, "all": ()}


def compute_duration_quantiles(features: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p50, p90 and p99 by route and hour, with relative rank error ``1 / accuracy``."""
    groups = features.dropna(subset=BOROUGH_INPUTS).groupBy(*ROUTE_AND_HOUR)
    return groups.agg(
        F.count("*").alias("trips"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("at"),
    ).selectExpr(
        *ROUTE_AND_HOUR, "trips", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def find_frequent_routes(features: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the zone-to-zone routes that account for at least ``1 / inverse_support`` of trips.

    The number of zones bounds route cardinality, so exact counts cost no more than a sketch would.
    """
    route_counts = materialize(
        features.groupBy(*ZONE_IDS, *BOROUGH_INPUTS).agg(
            F.count("*").alias("estimated_trips")
        )
    )
    total_trips = route_counts.agg(F.sum("estimated_trips")).scalar()
    return route_counts.filter(
        F.col("estimated_trips") * inverse_support >= total_trips
    )


def compute_baseline_estimates(
    requests: DataFrame, history: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Look up each request's historical median duration at the finest level with enough trips."""
    duration_counts = materialize(
        history.groupBy(*ROUTE_AND_HOUR, "seconds").agg(F.count("*").alias("rows"))
    )
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            *(
                F.when(F.lit(name in join_keys), F.col(name)).alias(name)
                for name in ROUTE_AND_HOUR
            ),
        )
        for level, join_keys in BASELINE_LEVELS.items()
    ]
    median_bounds = compute_order_statistics(
        duration_counts.select(F.inline(F.array(*grouping_sets)), "seconds", "rows"),
        ["level", *ROUTE_AND_HOUR],
        "seconds",
        {"lower": lower_median_rank, "upper": upper_middle},
    )
    estimate_expr = (
        "struct(level, rows AS support, (lower + upper) / 120 AS estimate) AS answer"
    )
    medians = broadcast_if_small(
        materialize(median_bounds.selectExpr(*ROUTE_AND_HOUR, estimate_expr))
    )

    estimates = []
    for level, join_keys in BASELINE_LEVELS.items():
        level_medians = medians.filter(F.col("answer.level") == level)
        if join_keys:
            eligible_medians = level_medians.filter(
                F.col("answer.support") >= min_trips
            )
            lookup = eligible_medians.selectExpr(*join_keys, f"answer AS {level}")
            requests = requests.join(lookup, list(join_keys), "left")
            estimates.append(F.col(level))
        else:
            estimates.append(level_medians.select("answer").scalar())
    fallback = F.expr("struct('all' AS level, 0L AS support, double(NULL) AS estimate)")
    with_estimate = requests.select(
        "request_id", F.coalesce(*estimates, fallback).alias("answer")
    )
    return with_estimate.select("request_id", "answer.*")


def compute_duration_bounds(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Compute duration bounds per borough pair using outlier clipping instead of a fixed cutoff."""
    valid_trips = lookup.join(trips).dropna(subset=[PICKUP, DROPOFF, *BOROUGH_INPUTS])
    return clip_durations(with_duration(valid_trips), BOROUGH_INPUTS)


def compute_travel_times(features: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest paths between zones, weighting each edge by its lower median duration."""
    route_keys = ["from_zone", "to_zone"]
    trips = features.selectExpr(
        "pulocationid AS from_zone", "dolocationid AS to_zone", "seconds"
    )
    duration_counts = (
        trips.filter("seconds > 0 AND from_zone != to_zone")
        .groupBy(*route_keys, "seconds")
        .agg(F.count("*").alias("rides"))
    )
    # Partitions stay small: the outlier cutoff limits a route to a few thousand distinct durations.
    route_window = Window.partitionBy(*route_keys)
    running_total, total = (
        F.sum("rides").over(window)
        for window in (route_window.orderBy("seconds"), route_window)
    )
    edges = materialize(
        duration_counts.withColumn(
            "past_middle", (2 * running_total >= total) & (total >= min_trips)
        )
        .filter("past_middle")
        .groupBy(*route_keys)
        .agg(F.min("seconds").alias("seconds"))
    )
    direct_times = edges.withColumnRenamed("seconds", "direct_seconds")
    return compute_shortest_paths(edges).join(direct_times, route_keys, "left")
