"""Exact running totals and order statistics that never sort a whole group in one task.

Values are bucketed into narrow log-scale blocks. Only a group's block totals go to a single task,
and the number of blocks is bounded by the range of a double regardless of row count. The input is
scanned twice, so it should be materialized or cheap to recompute.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.operators.joins import broadcast_if_small
from ridecast.sources.workspace import materialize

RankFunction = Callable[[Column], Column]

_BLOCKS_PER_LOG_UNIT = 1024
_BLOCK_KEYS = ["_group", "_block"]


def quantile_rank(numerator: int, denominator: int) -> RankFunction:
    """Return a function mapping group size to the rank ``ceil(size * numerator / denominator)``."""
    return lambda size: F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def upper_middle(size: Column) -> Column:
    """Return the rank of the median, using the upper median for even-sized groups."""
    return quantile_rank(1, 2)(size + 1)


lower_median_rank = quantile_rank(1, 2)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum ``<col>_so_far`` and group total ``<col>_total`` per sum column.

    ``df`` must have one row per group and value. Running sums are ordered by ``value_col``, which
    must be numeric and neither null nor NaN.
    """
    bucketed_df = _with_blocks(df, keys, value_col)
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(value_col)
    return bucketed_df.join(
        _compute_block_totals(bucketed_df, sum_cols), _BLOCK_KEYS
    ).select(
        *df.columns,
        *(
            (F.col(f"{name}_before") + F.sum(name).over(block_window)).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        ),
        *(f"{name}_total" for name in sum_cols),
    )


def compute_order_statistics(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, RankFunction],
) -> DataFrame:
    """Return each group's size (``rows``) and its values at the named 1-based ranks.

    The ``rows`` column of ``counts_df`` is a frequency weight, and a value may appear in several
    rows. Only the few blocks that contain a target rank are shuffled and sorted.
    """
    bucketed_df = _with_blocks(counts_df, keys, value_col)
    target_ranks = {
        name: rank_fn(F.col("rows_total")) for name, rank_fn in rank_fns.items()
    }
    contains_target = reduce(
        operator.or_,
        (
            rank.between(F.col("rows_before") + 1, F.col("rows_after"))
            for rank in target_ranks.values()
        ),
    )
    blocks_df = materialize(
        _compute_block_totals(bucketed_df, ["rows"]).filter(contains_target)
    )
    candidates_df = (
        bucketed_df.join(broadcast_if_small(blocks_df), _BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS, "rows_before", "rows_total", value_col)
        .agg(F.sum("rows").alias("rows"))
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(value_col)
    ranked_df = candidates_df.withColumn(
        "last_place", F.col("rows_before") + F.sum("rows").over(block_window)
    )
    stats_df = ranked_df.groupBy("_group").agg(
        F.max("rows_total").alias("rows"),
        *(
            F.min(F.when(F.col("last_place") >= rank, F.col(value_col))).alias(name)
            for name, rank in target_ranks.items()
        ),
    )
    return stats_df.select(*(f"_group.{key}" for key in keys), "rows", *rank_fns)


def _with_blocks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the log-scale ``_block`` and a ``_group`` struct of the keys for null-safe joins."""
    block = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT
    )
    return df.withColumns({"_group": F.struct(*keys or [F.lit(0)]), "_block": block})


def _compute_block_totals(bucketed_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute each block's exclusive and inclusive running sums, plus its group's total."""
    block_sums_df = bucketed_df.groupBy(*_BLOCK_KEYS).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy("_group")
    totals = {}
    for name in sum_cols:
        running_sum = F.sum(name).over(group_window.orderBy("_block"))
        totals[f"{name}_before"] = running_sum - F.col(name)
        totals[f"{name}_after"] = running_sum
        totals[f"{name}_total"] = F.sum(name).over(group_window)
    return block_sums_df.withColumns(totals).drop(*sum_cols)
