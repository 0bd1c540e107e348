"""Evaluation and feature importance reports for the saved models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridecast.models.store import ModelStore
from ridecast.plans.inputs import load_feature_rows, load_served_model
from ridecast.reports import errors
from ridecast.reports.forests import input_importance
from ridecast.reports.scrambling import compute_permutation_errors


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on all actual trip durations: RMSE, MAE, bias and R squared."""
    forests = ModelStore(spark, data_dir).load_all()
    return errors.evaluate_models(load_feature_rows(spark, data_dir), forests)


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the served model's error by route, hour, weekday, month and holiday."""
    return errors.evaluate_by_segment(
        load_feature_rows(spark, data_dir), load_served_model(spark, data_dir)
    )


def worst_predicted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 trips per pickup borough where the served model's error is largest."""
    return errors.find_largest_errors(
        load_feature_rows(spark, data_dir), load_served_model(spark, data_dir)
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the oldest and latest models on the same trips before promoting a replacement."""
    forests = ModelStore(spark, data_dir).load_all()
    return errors.compare_models(
        load_feature_rows(spark, data_dir), forests[0], forests[-1]
    )


def forest_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved forest's feature importance by variance reduction and split depth."""
    forests = ModelStore(spark, data_dir).load_all()
    return reduce(DataFrame.unionByName, map(input_importance, forests))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the served model's error when each input is permuted."""
    return compute_permutation_errors(
        load_feature_rows(spark, data_dir), load_served_model(spark, data_dir)
    )
