"""Tests for importing Spark ML forests and for prediction parity with Spark ML."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from ridecast.jobs.training import import_model
from ridecast.models.store import ModelStore
from ridecast.plans.training import serve_spark_ml_forest
from ridecast.schemas import FEATURES, NUMERIC_INPUTS, REQUEST_INPUTS
from ridecast.sources.layout import Layout
from ridecast.sources.tables import read_table
from tests.support import make_df, make_random_rides, get_scorable_ids


@pytest.fixture(scope="module")
def rides(spark):
    return make_df(spark, FEATURES, make_random_rides(400)).coalesce(2)


def assert_same_predictions(predictions_df) -> None:
    actual, expected = zip(*predictions_df.select("ours", "prediction").collect())
    assert len(set(actual)) > 20
    assert actual == pytest.approx(expected)


def test_importing_individually_saved_stages_preserves_predictions(
    spark, rides, tmp_path
):
    column_mapping = {"puborough": "PUBorough", "doborough": "DOBorough"}
    stages = [
        StringIndexer(inputCol="PUBorough", outputCol="from"),
        StringIndexer(inputCol="DOBorough", outputCol="to"),
        VectorAssembler(
            inputCols=["to", *NUMERIC_INPUTS, "from"], outputCol="features"
        ),
        RandomForestRegressor(labelCol="duration", numTrees=3, maxDepth=7, seed=1),
    ]
    stages[-1].setFeatureSubsetStrategy("all")
    pipeline = Pipeline(stages=stages).fit(rides.withColumnsRenamed(column_mapping))
    for i, stage in enumerate(pipeline.stages):
        stage.save(f"{tmp_path}/saved/stage-{i}")
    layout = Layout(f"{tmp_path}/base")

    assert import_model(spark, f"{tmp_path}/saved", layout) == 1

    predictions_df = ModelStore(spark, layout.models).load().predict(rides, "ours")
    assert_same_predictions(
        pipeline.transform(predictions_df.withColumnsRenamed(column_mapping))
    )


def test_imported_pipeline_scores_requests(spark, sample_dir):
    result = serve_spark_ml_forest(spark, sample_dir).toPandas()

    requests_df = read_table(spark, sample_dir, "ride_requests")
    assert sorted(result.request_id) == get_scorable_ids(requests_df, sample_dir)
    assert result.prediction.notna().all()
    assert result.groupby(list(REQUEST_INPUTS)).prediction.nunique().max() == 1
    assert result.prediction.rank().corr(result.trip_distance.rank()) > 0.7
