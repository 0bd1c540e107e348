"""Interpretable ridge regressions: a linear duration model and per-zone offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.inputs import is_finite
from ridecast.operators.joins import broadcast_if_small
from ridecast.sources.workspace import materialize

SLOPE_INPUTS = ("passenger_count", "trip_distance", "change_borough", "is_holiday")
CATEGORY_INPUTS = ("puborough", "doborough", "day_of_week", "pickup_time", "month")
ZONE_SIDES = {"pulocationid": "pickup", "dolocationid": "dropoff"}

MAX_ITERATIONS = 10_000
MAX_IMBALANCE = 1e-5


def fit_linear_model(rows: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Return the ``term, coefficient`` pairs that minimise mean squared error plus ridge penalty.

    Rides that differ only in distance are aggregated into two weighted points with the same count,
    means and (co)variance. This leaves the solution unchanged and scans the rides only once.
    """
    valid_df = rows.filter(is_finite(F.col("trip_distance")))
    group_cols = [
        name for name in SLOPE_INPUTS + CATEGORY_INPUTS if name != "trip_distance"
    ]
    moments = valid_df.groupBy(*group_cols).agg(
        F.count("*").alias("rides"),
        F.avg("trip_distance").alias("miles"),
        F.avg("duration").alias("minutes"),
        F.stddev_pop("trip_distance").alias("spread"),
        F.covar_pop("trip_distance", "duration").alias("covariance"),
    )
    exploded = moments.selectExpr(
        "*", "explode(IF(spread > 0, array(-1, 1), array(0))) AS sign"
    )
    train_df = materialize(
        exploded.selectExpr(
            *group_cols,
            "1 AS intercept",
            "miles + sign * spread AS trip_distance",
            "minutes + IF(sign = 0, 0, sign * covariance / spread) AS label",
            "rides / (1 + abs(sign)) AS weight",
        )
    )
    num_rides = train_df.agg(F.sum("weight")).first()[0] or 0
    coef_df = fit_ridge(
        train_df, penalty * num_rides, CATEGORY_INPUTS, SLOPE_INPUTS, ["intercept"]
    )
    return coef_df.select(
        F.concat_ws("=", "name", "level").alias("term"), "coefficient"
    )


def fit_zone_offsets(
    scored: DataFrame, penalty: float = 10.0, scale_expr: str = "1"
) -> DataFrame:
    """Jointly fit pickup and dropoff zone offsets, in minutes, to a model's residuals.

    Each ride's offsets are multiplied by ``scale_expr``, a SQL expression that must be positive.
    """
    routes = materialize(
        scored.groupBy(*ZONE_SIDES).agg(
            F.count("*").alias("trips"),
            F.expr(f"sum({scale_expr}) AS weight"),
            F.expr(f"sum(duration - prediction) / sum({scale_expr}) AS label"),
        )
    )
    offsets = fit_ridge(routes, penalty, list(ZONE_SIDES)).selectExpr(
        "name AS side", "bigint(level) AS locationid", "coefficient AS offset_minutes"
    )
    endpoints = routes.unpivot("trips", list(ZONE_SIDES), "side", "locationid")
    trip_counts = endpoints.groupBy("side", "locationid").agg(
        F.sum("trips").alias("trips")
    )
    return trip_counts.join(offsets, ["side", "locationid"]).replace(
        ZONE_SIDES, subset="side"
    )


def add_zone_offsets(
    scored: DataFrame, offsets: DataFrame, scale_expr: str = "1"
) -> DataFrame:
    """Add the scaled zone offsets to ``prediction``. Missing offsets default to zero."""
    offsets = broadcast_if_small(offsets)
    for zone_col, side in ZONE_SIDES.items():
        side_df = offsets.filter(F.col("side") == side)
        lookup_df = side_df.selectExpr(
            f"locationid AS {zone_col}", f"offset_minutes AS at_{side}"
        )
        scored = scored.join(lookup_df, zone_col, "left")
    correction = F.expr(
        f"({scale_expr}) * (coalesce(at_pickup, 0) + coalesce(at_dropoff, 0))"
    )
    corrected = scored.withColumn("prediction", F.col("prediction") + correction)
    return corrected.drop("at_pickup", "at_dropoff")


def fit_ridge(
    df: DataFrame,
    penalty: float,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    unpenalised_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a ridge regression on ``label``, minimising the sum of squared errors times ``weight``.

    Returns ``name, level, coefficient``: one row per categorical level, and one with a null level
    per numeric column. ``unpenalised_cols`` are excluded from the penalty, which is applied as one
    pseudo-observation per term so that it does not depend on the solver's feature scaling.
    """
    spark = df.sparkSession
    schema = "name string, level string, coefficient double"
    if df.isEmpty():
        return spark.createDataFrame([], schema)

    # Empty strings cannot be indexed, so prefix every level with "=".
    df = df.withColumns({name: F.expr(f"'=' || {name}") for name in categorical_cols})
    index_cols, ohe_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "flags")
    )
    encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols, dropLast=True),
            VectorAssembler(
                inputCols=[*unpenalised_cols, *numeric_cols, *ohe_cols],
                outputCol="features",
            ),
        ]
    ).fit(df)
    levels = zip(categorical_cols, encoder.stages[0].labelsArray)
    terms = [(name, None) for name in (*unpenalised_cols, *numeric_cols)]
    terms += [(name, prefixed[1:]) for name, values in levels for prefixed in values]

    train_df = encoder.transform(df).selectExpr(
        "features", "label", "double(weight) AS weight"
    )
    unit_vector = F.expr(
        f"transform(sequence(0, {len(terms) - 1}), no -> double(no = id))"
    )
    penalty_df = spark.range(len(unpenalised_cols), len(terms)).select(
        array_to_vector(unit_vector), F.lit(0.0), F.lit(float(penalty))
    )
    solver = LinearRegression(
        weightCol="weight", fitIntercept=False, tol=1e-12, maxIter=MAX_ITERATIONS
    )
    model = solver.fit(train_df.union(penalty_df))
    check_normal_equations(model.transform(train_df.union(penalty_df)))
    coefficients = model.coefficients.toArray()
    columns = [*map(list, zip(*terms)), coefficients]
    return spark.createDataFrame(
        pa.table(columns, ["name", "level", "coefficient"]), schema
    )


def check_normal_equations(predictions: DataFrame) -> None:
    """Raise unless the weighted residuals are orthogonal to every feature, as at the optimum.

    With many features, Spark ML uses an iterative solver and does not report non-convergence.
    """
    residual = F.col("prediction") - F.col("label")
    # Summarizer needs positive weights, so shift the residuals and subtract the shift afterwards.
    shift = F.abs(residual) + F.abs("label") + 1
    features = F.col("features")
    weight = F.col("weight")
    sums = predictions.select(
        Summarizer.sum(features, weight * (shift + residual)),
        Summarizer.sum(features, weight * shift),
        Summarizer.normL1(features, weight * shift),
    )
    shifted_sum, baseline_sum, l1_norm = (vector.toArray() for vector in sums.first())
    if np.any(np.abs(shifted_sum - baseline_sum) > MAX_IMBALANCE * l1_norm):
        raise ArithmeticError("the ridge regression did not converge")
