"""Model validation. Rides are split by date so duplicate records cannot leak across splits."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.times import midnight
from ridecast.models.training import DEFAULT_SETTINGS, ForestSettings, train_forest
from ridecast.schemas import DROPOFF, MODEL_INPUTS, PICKUP, ZONE_IDS
from ridecast.session import run_concurrently
from ridecast.sources.workspace import materialize


class TrainTestSplit:
    """Training and test sets. Test rows include the mean training duration as ``baseline``."""

    def __init__(self, rows: DataFrame, is_train: Column, is_test: Column):
        self.train = rows.filter(is_train)
        self.train_rows, baseline = self.train.agg(
            F.count("*"), F.avg("duration")
        ).first()
        self.test = rows.filter(is_test).withColumn(
            "baseline", F.lit(baseline).cast("double")
        )


def split_train_test_by_day(rows: DataFrame, day_interval: int = 5) -> TrainTestSplit:
    """Hold out rides whose pickup day of the month is a multiple of ``day_interval``."""
    is_test = F.dayofmonth(PICKUP) % day_interval == 0
    return TrainTestSplit(_materialize_training_columns(rows), ~is_test, is_test)


def backtest(
    rows: DataFrame,
    boundaries: Sequence[date],
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Simulate scheduled retraining: train at each boundary and predict rides up to the next.

    Each period's forest is trained only on rides that ended before the period began. Periods
    with no training data produce no rows.
    """
    rows = _materialize_training_columns(rows)

    def predict_period(period: tuple[date, date]) -> DataFrame:
        start, end = map(midnight, period)
        pickup = F.col(PICKUP)
        split = TrainTestSplit(
            rows,
            (pickup < start) & (F.col(DROPOFF) < start),
            (pickup >= start) & (pickup < end),
        )
        if split.train_rows:
            predictions = train_forest(split.train, settings).predict(split.test)
        else:
            predictions = split.test.filter(F.lit(False)).withColumn(
                "prediction", F.col("baseline")
            )
        return predictions.select(
            "trip_id",
            F.lit(period[0]).alias("period_start"),
            F.lit(split.train_rows).cast("bigint").alias("train_rows"),
            "duration",
            "baseline",
            "prediction",
        )

    period_jobs = (partial(predict_period, period) for period in pairwise(boundaries))
    return reduce(
        DataFrame.unionByName, run_concurrently(rows.sparkSession, *period_jobs)
    )


def cross_validate_depths(
    rows: DataFrame,
    depths: Sequence[int],
    folds: int = 3,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the RMSE per depth and fold; ``chosen`` marks the depth with the lowest mean RMSE.

    Trees grow top-down, so pruning the deepest forest yields every shallower one. Each fold
    therefore trains once, regardless of how many depths are compared.
    """
    rows = _materialize_training_columns(rows)

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.dayofmonth(PICKUP) % folds == fold
        split = TrainTestSplit(rows, ~in_fold, in_fold)
        full_forest = train_forest(
            split.train, replace(settings, max_depth=max(depths))
        )
        predictions = split.test
        for depth in depths:
            forest = full_forest if depth == max(depths) else full_forest.pruned(depth)
            predictions = forest.predict(predictions, f"at_{depth}")
        depth_metrics = (
            F.struct(
                F.lit(depth).alias("max_depth"),
                F.lit(fold).alias("fold"),
                F.lit(split.train_rows).cast("bigint").alias("train_rows"),
                F.count("*").alias("test_rows"),
                _rmse("baseline").alias("baseline_rmse"),
                _rmse(f"at_{depth}").alias("rmse"),
            )
            for depth in depths
        )
        return predictions.agg(F.array(*depth_metrics).alias("depths")).select(
            F.inline("depths")
        )

    results = run_concurrently(
        rows.sparkSession, *(partial(score_fold, i) for i in range(folds))
    )
    metrics = materialize(reduce(DataFrame.unionByName, results))
    rmse_by_depth = metrics.groupBy("max_depth").agg(F.avg("rmse").alias("rmse"))
    best = rmse_by_depth.orderBy("rmse", "max_depth").first()
    return metrics.withColumn("chosen", F.col("max_depth") == best.max_depth)


def _materialize_training_columns(rows: DataFrame) -> DataFrame:
    """Materialize the columns reused in training and testing to avoid recomputing them."""
    required_cols = ("trip_id", PICKUP, DROPOFF, *ZONE_IDS, *MODEL_INPUTS, "duration")
    return materialize(rows.select(*required_cols))


def _rmse(prediction_col: str) -> Column:
    return F.expr(f"sqrt(avg(pow({prediction_col} - duration, 2)))")
