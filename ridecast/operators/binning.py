"""Fit the feature encoding: label indexes for boroughs and bins for numeric inputs."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ridecast.operators.ranks import with_running_totals
from ridecast.schemas import BOROUGH_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS
from ridecast.session import run_concurrently
from ridecast.sources.workspace import materialize


class FeatureEncoding(NamedTuple):
    """Label lists, split points per input, and the number of rides they were fitted on."""

    labels: dict[str, list[str]]
    cuts: dict[str, Sequence[float]]
    rides: int


def fit_encoding(df: DataFrame, max_bins: int) -> FeatureEncoding:
    """Fit the encoding in a single pass over rows that have all nine inputs.

    Each label gets its own bin. With more than ``max_bins`` labels, the rarest share the last bin.
    """
    counts = materialize(count_input_values(df))
    indexes, points = run_concurrently(
        df.sparkSession,
        index_labels(counts).collect,
        compute_split_points(counts, max_bins).collect,
    )
    labels = collect_labels(indexes)
    split_points = {
        name: range(min(len(values), max_bins) - 1) for name, values in labels.items()
    }
    for name in NUMERIC_INPUTS:
        split_points[name] = sorted(
            point.cut_value for point in points if point.input_name == name
        )
    return FeatureEncoding(
        labels, split_points, sum(row.trips for row in indexes) // len(labels)
    )


def count_input_values(
    df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per ``label`` (borough inputs) or ``number`` (all other inputs).

    One pass covers all inputs, and partial aggregation means each task shuffles a value only once.
    """
    stack_args = ", ".join(
        (
            f"{i}, {name}, double(NULL)"
            if name in BOROUGH_INPUTS
            else f"{i}, NULL, double({name})"
        )
        for i, name in enumerate(input_cols)
    )
    return (
        df.selectExpr(
            *by, f"stack({len(input_cols)}, {stack_args}) AS (input_no, label, number)"
        )
        .groupBy(
            *by, "input_no", F.col("label").cast("string").alias("label"), "number"
        )
        .agg(F.count("*").alias("rows"))
        .withColumn("input_name", F.lit(list(input_cols))[F.col("input_no")])
        .select(*by, "input_name", "label", "number", "rows")
    )


def index_labels(counts: DataFrame) -> DataFrame:
    """Index each input's labels from 0 by descending frequency, breaking ties by label."""
    by_frequency = Window.partitionBy("input_name").orderBy(F.desc("rows"), "label")
    return counts.filter("label IS NOT NULL").select(
        "input_name",
        "label",
        (F.row_number().over(by_frequency) - 1).alias("label_index"),
        F.col("rows").alias("trips"),
    )


def collect_labels(indexes: Iterable[Row]) -> dict[str, list[str]]:
    """Return each borough input's labels in index order. The zone lookup bounds their count."""
    rows = sorted(indexes, key=lambda row: row.label_index)
    return {
        name: [row.label for row in rows if row.input_name == name]
        for name in BOROUGH_INPUTS
    }


def compute_split_points(counts: DataFrame, max_bins: int) -> DataFrame:
    """Compute the split points that divide each numeric input into at most ``max_bins`` bins.

    Low-cardinality inputs are split midway between adjacent values, and others at their quantiles.
    ``rows_at_most`` counts the rows whose value does not exceed the split point.
    """
    numeric_counts = counts.filter("number IS NOT NULL").selectExpr(
        "input_name", "number", "rows", "1 AS numbers"
    )
    cumulative = with_running_totals(
        numeric_counts, ["input_name"], "number", ["rows", "numbers"]
    )
    is_low_cardinality = F.col("numbers_total") <= max_bins
    is_quantile = F.expr(
        f"least(rows_so_far * {max_bins} DIV rows_total, {max_bins - 1})"
        f" > (rows_so_far - rows) * {max_bins} DIV rows_total"
    )
    by_value = Window.partitionBy("input_name").orderBy("number")
    candidates = cumulative.filter(is_low_cardinality | is_quantile).withColumns(
        {
            "cut_no": F.row_number().over(by_value),
            "next_number": F.lead("number").over(by_value),
            "next_rows_so_far": F.lead("rows_so_far").over(by_value),
        }
    )
    midpoint = F.expr("nanvl(number / 2 + next_number / 2, number)")
    return (
        candidates.withColumn(
            "cut_value", F.when(is_low_cardinality, midpoint).otherwise(F.col("number"))
        )
        .filter("cut_value IS NOT NULL")
        .selectExpr(
            "input_name",
            "cut_no",
            "cut_value",
            "IF(cut_value >= next_number, next_rows_so_far, rows_so_far) AS rows_at_most",
        )
    )
