"""Tests for holdout evaluation, backtesting and cross-validation."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ridecast.models import validation
from ridecast.models.training import ForestSettings
from ridecast.plans import training as plans
from ridecast.plans.inputs import complete_rows
from ridecast.schemas import DROPOFF, MODEL_INPUTS, PICKUP, ZONE_IDS
from ridecast.sources.layout import Layout
from tests.support import ZONES, make_trip, write_tables

UNSEEN_BOROUGH, OVER_MIDNIGHT, SLOW_ZONE, QUICK_ZONE = range(9001, 9005)


@pytest.fixture(scope="module")
def city_dir(spark, tmp_path_factory) -> str:
    """Write synthetic trips at 3 min/mile; zone 2 adds 8 min over zone 1 in the same borough."""
    rng, trips = random.Random(3), []
    for trip_id in range(900):
        pickup = datetime(2018, 1, 1) + timedelta(hours=rng.randrange(365 * 24))
        miles = rng.randrange(1, 200) / 10
        zone = rng.choice([1, 2, 3])
        minutes = 3 * miles + 8 * (zone == 2) + rng.gauss(0, 1)
        trips.append(
            make_trip(
                trip_id,
                int(60 * minutes),
                pickup,
                trip_distance=miles,
                pulocationid=zone,
            )
        )
    holdout_pickup = datetime(2018, 12, 20, 9)
    trips += [
        make_trip(UNSEEN_BOROUGH, -(10**7), holdout_pickup, pulocationid=5),
        make_trip(OVER_MIDNIGHT, 600, datetime(2018, 3, 31, 23, 55)),
        make_trip(SLOW_ZONE, 840, holdout_pickup, pulocationid=2),
        make_trip(QUICK_ZONE, 360, holdout_pickup, pulocationid=1),
        make_trip(9005, 360, holdout_pickup, trip_distance=np.inf),
        make_trip(9006, passenger_count=None),
        trips[0] | {"trip_id": 9007},
    ]
    return write_tables(tmp_path_factory.mktemp("city"), trips=trips, zones=ZONES)


@pytest.fixture(scope="module")
def rides(spark, city_dir) -> pd.DataFrame:
    return complete_rows(spark, city_dir).toPandas().set_index("trip_id")


def assert_holdout_beats_baseline(
    result: pd.DataFrame,
    train: pd.DataFrame,
    test: pd.DataFrame,
    max_error_ratio: float,
):
    """Assert that predictions cover all test rows and beat the training-mean baseline."""
    assert sorted(result.index) == sorted(test.index)
    assert np.allclose(result.baseline, train.duration.mean())
    assert np.isfinite(result.prediction).all()
    model_error, baseline_error = (
        (result[col_name] - result.duration).abs().median()
        for col_name in ("prediction", "baseline")
    )
    assert model_error <= max_error_ratio * baseline_error


@pytest.mark.parametrize(
    ("query", "knows_zones"),
    [
        (plans.holdout_forest_predictions, False),
        (plans.train_boosted_model, False),
        (plans.train_zone_level_model, True),
    ],
)
def test_predicts_holdout_days_without_leakage(
    spark, city_dir, rides, query, knows_zones
):
    result = query(spark, city_dir).toPandas().set_index("trip_id")

    is_holdout = rides[PICKUP].dt.day % 5 == 0
    assert_holdout_beats_baseline(result, rides[~is_holdout], rides[is_holdout], 0.6)
    assert (
        result.prediction.min() > -10
    ), "the absurd held-out duration has leaked into the model"
    feature_cols = [*MODEL_INPUTS, *(ZONE_IDS if knows_zones else ())]
    assert (
        rides.join(result.prediction).groupby(feature_cols).prediction.nunique().max()
        == 1
    )
    zone_effect = result.prediction[SLOW_ZONE] - result.prediction[QUICK_ZONE]
    assert zone_effect > 2 if knows_zones else zone_effect == 0


def test_backtest_trains_on_rides_completed_before_each_quarter(spark, city_dir, rides):
    result = (
        plans.walk_forward_backtest(spark, city_dir).toPandas().set_index("trip_id")
    )

    assert result.quarter_start.nunique() == 3
    for start, quarter_pdf in result.groupby(pd.to_datetime(result.quarter_start)):
        train = rides[(rides[PICKUP] < start) & (rides[DROPOFF] < start)]
        test = rides[
            rides[PICKUP].between(start, start + pd.DateOffset(months=3), "left")
        ]
        assert_holdout_beats_baseline(quarter_pdf, train, test, 0.75)
        assert set(quarter_pdf.train_rows) == {len(train)}
        assert quarter_pdf.prediction.between(
            train.duration.min(), train.duration.max()
        ).all()


def test_backtest_period_without_training_data_returns_no_rows(spark, city_dir):
    period_boundaries = [date(2018, 1, 1), date(2019, 1, 1)]
    features_df = complete_rows(spark, city_dir)
    result = validation.backtest(
        features_df, period_boundaries, ForestSettings(trees=1)
    )
    assert result.isEmpty()


def test_cross_validation_selects_depth_with_lowest_rmse(spark, sample_dir):
    rides = complete_rows(spark, sample_dir).toPandas()
    result = plans.tune_forest_settings(spark, sample_dir).toPandas()

    assert sorted(zip(result.max_depth, result.fold)) == list(
        product((5, 10, 25), range(3))
    )
    for row in result.itertuples():
        in_fold = rides[PICKUP].dt.day % 3 == row.fold
        train = rides.duration[~in_fold]
        test = rides.duration[in_fold]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.baseline_rmse == pytest.approx(
            np.sqrt(((test - train.mean()) ** 2).mean())
        )
        assert 0 < row.rmse < 0.9 * row.baseline_rmse
    best_depth = result.groupby("max_depth").rmse.mean().idxmin()
    assert list(result.chosen) == list(result.max_depth == best_depth)


def test_saved_holdout_metrics_match_predictions(spark, city_dir, tmp_path):
    layout = Layout(str(tmp_path))
    result = plans.holdout_forest_predictions(spark, city_dir, layout).toPandas()

    (metrics,) = spark.read.parquet(layout.holdout_errors).collect()

    errors = result.prediction - result.duration
    assert metrics.rmse == pytest.approx(errors.pow(2).mean() ** 0.5)
    assert metrics.mae == pytest.approx(errors.abs().mean())
