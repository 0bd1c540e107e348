"""Test the ridge regressions against exact solutions computed on the full dataset."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from ridecast.models import linear
from ridecast.plans import training as plans
from ridecast.plans.inputs import complete_rows, load_feature_rows, load_served_model
from ridecast.schemas import FEATURES
from tests.support import DEFAULT_INPUTS, make_df, collect_as_map


def solve_ridge(
    design: pd.DataFrame, target: pd.Series, penalty: float
) -> dict[str, float]:
    penalty_matrix = np.diag(np.sqrt(penalty) * (design.columns != "intercept"))
    augmented = np.vstack([design.to_numpy(float), penalty_matrix])
    scale = np.linalg.norm(augmented, axis=0)
    solution = np.linalg.lstsq(
        augmented / scale, np.append(target, np.zeros(len(penalty_matrix)))
    )[0]
    return dict(zip(design.columns, solution / scale))


def one_hot_encode(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    return pd.get_dummies(pdf[list(columns)].astype(str), prefix_sep="=")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_linear_model_matches_exact_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rides = complete_rows(spark, data_dir).toPandas()
    rides = rides[np.isfinite(rides.trip_distance)]
    design = rides[list(linear.SLOPE_INPUTS)].join(
        one_hot_encode(rides, linear.CATEGORY_INPUTS)
    )
    expected = solve_ridge(
        design.assign(intercept=1), rides.duration, 0.001 * len(rides)
    )

    actual = collect_as_map(
        plans.train_linear_model(spark, data_dir), "term", "coefficient"
    )

    assert actual == pytest.approx(expected, rel=1e-7, abs=1e-8)


def test_constant_data_fits_intercept_only(spark):
    rides_df = make_df(spark, FEATURES, [DEFAULT_INPUTS | {"duration": 7.0}] * 3)
    actual = collect_as_map(linear.fit_linear_model(rides_df), "term", "coefficient")
    assert actual == pytest.approx(
        dict.fromkeys(actual, 0.0) | {"intercept": 7.0}, abs=1e-9
    )
    assert linear.fit_linear_model(rides_df.limit(0)).isEmpty()


def test_zone_offsets_match_exact_joint_solution(spark, odd_dir):
    rides = (
        load_served_model(spark, odd_dir)
        .score(load_feature_rows(spark, odd_dir))
        .toPandas()
    )
    design = one_hot_encode(
        rides.rename(columns=linear.ZONE_SIDES), linear.ZONE_SIDES.values()
    )
    expected = solve_ridge(design, rides.duration - rides.prediction, 10)

    rows = plans.zone_error_offsets(spark, odd_dir).collect()
    rows_by_term = {f"{row.side}={row.locationid}": row for row in rows}

    assert {
        term: row.trips for term, row in rows_by_term.items()
    } == design.sum().to_dict()
    offsets = {term: row.offset_minutes for term, row in rows_by_term.items()}
    assert offsets == pytest.approx(expected, rel=1e-7, abs=1e-8)


def test_single_route_splits_residual_between_pickup_and_dropoff(spark):
    ride = {"pulocationid": 1, "dolocationid": 1, "duration": 16.0, "prediction": 10.0}
    schema = dict(zip(ride, ["bigint", "bigint", "double", "double"]))
    offsets_df = linear.fit_zone_offsets(make_df(spark, schema, [ride] * 10))
    assert collect_as_map(offsets_df, "side", "offset_minutes") == pytest.approx(
        {"pickup": 2, "dropoff": 2}
    )


def test_training_raises_when_solver_does_not_converge(spark, sample_dir, monkeypatch):
    lbfgs_regression = partial(linear.LinearRegression, solver="l-bfgs")
    monkeypatch.setattr(linear, "LinearRegression", lbfgs_regression)
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        plans.train_linear_model(spark, sample_dir)
