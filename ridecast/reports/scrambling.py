"""Permutation importance: the increase in model error when an input is permuted across trips.

Taking a random trip's value is equivalent to sampling from the input's distribution, and for a
numeric input only the bin between split thresholds matters. One pass therefore counts trips per
label and bin, and a second samples from those counts. This avoids a shuffle unless an input has too
many thresholds to count by, in which case trips are ordered randomly and take the next row's value.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ridecast.functions.bins import bin_number, number_list
from ridecast.models.forest import Forest
from ridecast.operators.binning import count_input_values
from ridecast.schemas import BOROUGH_INPUTS, MODEL_INPUTS

MAX_COUNTED_THRESHOLDS = 256
RIDES_PER_PERMUTATION_GROUP = 10_000


def compute_permutation_errors(
    features: DataFrame, forest: Forest, seed: int = 0
) -> DataFrame:
    """Compute the mean absolute error before and after permuting each input."""
    trips = features.filter(forest.can_score()).select(
        "trip_id", "duration", *MODEL_INPUTS
    )
    bin_upper_bounds = {
        name: number_list([*thresholds, math.inf])[bin_number(name, thresholds)]
        for name, thresholds in forest.thresholds(MAX_COUNTED_THRESHOLDS).items()
    }
    counted_inputs = [*BOROUGH_INPUTS, *bin_upper_bounds]
    # Safe to collect: at most one row per model label and per counted threshold.
    value_counts = sorted(
        count_input_values(
            trips.withColumns(bin_upper_bounds), counted_inputs
        ).collect(),
        key=str,
    )
    uniform_draws = {
        f"lot_{name}": F.expr(
            f"pmod(xxhash64({seed}, '{name}', trip_id), {2**53}) / {2**53}"
        )
        for name in counted_inputs
    }
    trip_count = sum(row.rows for row in value_counts) // len(counted_inputs)
    sampled_values = {
        f"drawn_{name}": (
            _sample_from_counts(name, f"lot_{name}", value_counts)
            if name in counted_inputs
            else _permute_within_groups(name, trip_count, seed)
        )
        for name in MODEL_INPUTS
    }
    variants = {"prediction": {}} | {
        f"with_{name}": {name: F.col(f"drawn_{name}")} for name in MODEL_INPUTS
    }
    predicted = forest.predict_variants(
        trips.withColumns(uniform_draws).withColumns(sampled_values), variants
    )

    input_metrics = (
        F.struct(
            F.lit(name).alias("input_name"),
            F.expr("count(*) AS trips"),
            F.expr("avg(abs(prediction - duration)) AS base_mae"),
            F.expr(f"avg(abs(with_{name} - duration)) AS scrambled_mae"),
        )
        for name in MODEL_INPUTS
    )
    return predicted.agg(F.array(*input_metrics).alias("inputs")).select(
        F.inline("inputs")
    )


def _sample_from_counts(
    name: str, uniform_col: str, value_counts: Sequence[Row]
) -> Column:
    """Sample an input value in proportion to its count, using a uniform draw in [0, 1)."""
    input_counts = [row for row in value_counts if row.input_name == name]
    total = sum(row.rows for row in input_counts)
    cumulative_shares = list(accumulate(row.rows / total for row in input_counts[:-1]))
    if name in BOROUGH_INPUTS:
        values = F.lit([row.label for row in input_counts]).cast("array<string>")
    else:
        values = number_list([row.number for row in input_counts])
    return F.get(values, bin_number(uniform_col, cumulative_shares))


def _permute_within_groups(name: str, trip_count: int, seed: int) -> Column:
    """Hash trips into groups of bounded size and cyclically shift the input's values in each."""
    trip_hash = F.xxhash64(F.lit(seed), "trip_id")
    window = Window.partitionBy(
        F.pmod(trip_hash, F.lit(trip_count // RIDES_PER_PERMUTATION_GROUP + 1))
    ).orderBy(trip_hash)
    return F.coalesce(F.lead(name).over(window), F.first(name).over(window))
