"""Prediction errors of saved models on the feature rows, overall and by segment."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.models.forest import Forest
from ridecast.schemas import BOROUGH_INPUTS
from ridecast.session import run_concurrently

MODELS_PER_PASS = 3
SEGMENT_INPUTS = ("pickup_time", "day_of_week", "month", "is_holiday")
TIE_TOLERANCE_MINUTES = 0.000001


def build_error_metrics(prediction_col: str = "prediction") -> list[Column]:
    """Build ``rmse, mae, bias, r2`` aggregates over the rows with a non-null prediction."""
    error = F.col(prediction_col) - F.col("duration")
    duration = F.when(F.isnotnull(prediction_col), F.col("duration"))
    mse = F.avg(error * error)
    return [
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(F.min(duration) < F.max(duration), 1 - mse / F.var_pop(duration)).alias(
            "r2"
        ),
    ]


def evaluate_models(features: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Return one row per model with its coverage and error metrics.

    Each pass over the trips evaluates a small batch, so no task has to hold every saved model.
    """
    results = (
        _evaluate_model_batch(features, batch)
        for batch in batched(forests, MODELS_PER_PASS)
    )
    return reduce(DataFrame.unionByName, results)


def _evaluate_model_batch(features: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    model_metrics = []
    for forest in run_concurrently(
        features.sparkSession, *(model.prepared for model in forests)
    ):
        prediction_col = f"by_model_{len(model_metrics)}"
        features = forest.predict_or_null(features, prediction_col)
        model_metrics.append(
            F.struct(
                F.lit(forest.model_id).cast("bigint").alias("model_id"),
                F.count(prediction_col).alias("scored"),
                F.count_if(F.isnull(prediction_col)).alias("skipped"),
                *build_error_metrics(prediction_col),
            )
        )
    return features.agg(F.array(*model_metrics).alias("models")).select(
        F.inline("models")
    )


def evaluate_by_segment(features: DataFrame, forest: Forest) -> DataFrame:
    """Compute error metrics by route, hour, weekday, month and holiday, and over all trips."""
    error = F.col("prediction") - F.col("duration")
    error_sums = (
        forest.score(features)
        .groupBy(*BOROUGH_INPUTS, *SEGMENT_INPUTS)
        .agg(
            F.count("*").alias("trips"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )
    segments = [
        F.concat_ws(" > ", *BOROUGH_INPUTS).alias("route"),
        *(F.col(name).cast("string").alias(name) for name in SEGMENT_INPUTS),
        F.lit("all").alias("all"),
    ]
    return (
        error_sums.unpivot(
            ["trips", "signed", "absolute", "squared"], segments, "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(
            F.sum("trips").alias("trips"),
            F.expr("sum(absolute) / sum(trips) AS mae"),
            F.expr("sqrt(sum(squared) / sum(trips)) AS rmse"),
            F.expr("sum(signed) / sum(trips) AS bias"),
        )
    )


def find_largest_errors(
    features: DataFrame, forest: Forest, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` trips with the largest absolute error in each pickup borough.

    Spark applies the limit in every task before the shuffle, so borough skew is not a problem.
    """
    scored = forest.score(features).withColumn(
        "abs_error", F.expr("abs(prediction - duration)")
    )
    error_millionths = F.rint(F.col("abs_error") * 1e6)
    rank_window = Window.partitionBy("puborough").orderBy(
        error_millionths.desc(), "trip_id"
    )
    ranked = scored.select(
        "puborough",
        F.row_number().over(rank_window).alias("place"),
        "trip_id",
        "doborough",
        "trip_distance",
        "duration",
        "prediction",
        "abs_error",
    )
    return ranked.filter(F.col("place") <= top_n)


def compare_models(
    features: DataFrame, old_model: Forest, new_model: Forest
) -> DataFrame:
    """Compare two models on the same trips by route, and count the trips only one can score."""
    run_concurrently(features.sparkSession, old_model.prepared, new_model.prepared)
    scorable = features.filter(old_model.can_score() | new_model.can_score())
    predicted = new_model.predict_or_null(
        old_model.predict_or_null(scorable, "old"), "new"
    )
    scored_by_both = F.isnotnull("old") & F.isnotnull("new")
    old_error, new_error = (
        F.when(scored_by_both, F.abs(F.col(model) - F.col("duration")))
        for model in ("old", "new")
    )
    return predicted.groupBy(*BOROUGH_INPUTS).agg(
        F.count_if(F.isnull("new")).alias("only_old"),
        F.count_if(F.isnull("old")).alias("only_new"),
        F.count_if(scored_by_both).alias("paired"),
        F.avg(old_error).alias("old_mae"),
        F.avg(new_error).alias("new_mae"),
        F.avg(F.abs(F.col("new") - F.col("old"))).alias("mean_shift"),
        F.count_if(old_error - new_error > TIE_TOLERANCE_MINUTES).alias("new_wins"),
    )
