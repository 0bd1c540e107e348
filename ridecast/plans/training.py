"""Plans for training models and evaluating them on held-out trips."""

from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ridecast.jobs import training
from ridecast.jobs.features import rebuild_feature_table, read_features
from ridecast.jobs.scoring import score_backlog
from ridecast.models import challengers, linear, spark_ml, validation
from ridecast.models.refit import refit_leaves
from ridecast.models.store import ModelStore
from ridecast.models.training import DEFAULT_SETTINGS, train_forest
from ridecast.operators.binning import compute_split_points, count_input_values
from ridecast.operators.features import filter_training_rows
from ridecast.plans.inputs import (
    complete_rows,
    stage_trip_files,
    stage_zone_file,
    load_feature_rows,
    create_layout,
    load_served_model,
    open_request_topic,
)
from ridecast.reports.errors import build_error_metrics
from ridecast.reports.forests import list_nodes, summarise_model_store
from ridecast.schemas import NUMERIC_INPUTS, REQUEST_INPUTS
from ridecast.sources.layout import Layout
from ridecast.sources.tables import read_table
from ridecast.sources.workspace import materialize, write_table
from ridecast.streaming.scoring import start_scoring

BACKTEST_QUARTERS = (
    date(2018, 4, 1),
    date(2018, 7, 1),
    date(2018, 10, 1),
    date(2019, 1, 1),
)
CANDIDATE_DEPTHS = (5, 10, 25)

_HELD_OUT_COLUMNS = ("trip_id", "duration", "baseline", "prediction")


def fit_borough_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return pickup and dropoff borough indexes, ordered by training frequency."""
    return training.save_borough_indexes(
        complete_rows(spark, data_dir), create_layout(spark)
    )


def assemble_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's duration and feature vector (nine inputs, in model order)."""
    matrix = training.build_training_matrix(
        complete_rows(spark, data_dir), create_layout(spark)
    )
    return matrix.select("trip_id", "duration", "feature_vec")


def approx_split_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate split points for each numeric input, with the row count up to each."""
    value_counts = materialize(
        count_input_values(complete_rows(spark, data_dir), NUMERIC_INPUTS)
    )
    return compute_split_points(value_counts, DEFAULT_SETTINGS.max_bins)


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then reload it and score the training rows."""
    predicted = _predict_training_rows(spark, _train_in_new_layout(spark, data_dir))
    return predicted.select("trip_id", "duration", "prediction")


def daily_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-model workflow, stopping after the feature stage and then resuming."""
    layout, today = create_layout(spark), date.today()
    stage_trip_files(spark, data_dir, layout)
    stage_zone_file(spark, data_dir, layout)
    training.run_daily_training(spark, today, layout, features_only=True)
    training.run_daily_training(spark, today, layout)
    return _predict_training_rows(spark, layout)


def export_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then list the saved nodes for auditing or external scoring."""
    return list_nodes(
        ModelStore(spark, _train_in_new_layout(spark, data_dir).models).load()
    )


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest, then score requests with it in both the batch and streaming jobs."""
    layout = _train_in_new_layout(spark, data_dir)
    batch = score_backlog(read_table(spark, data_dir, "ride_requests"), layout)
    start_scoring(spark, layout, open_request_topic(data_dir)).awaitTermination()
    stream = layout.stream_results.read(spark)
    shared_cols = [*REQUEST_INPUTS, "prediction"]
    return batch.selectExpr(
        "'batch' AS channel", "request_id AS source_id", *shared_cols
    ).union(
        stream.selectExpr(
            "'stream' AS channel", "message_id AS source_id", *shared_cols
        )
    )


def serve_spark_ml_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Spark ML pipeline at full depth, import its saved files, and score all requests."""
    layout = create_layout(spark)
    model_dir = f"{layout.challengers}/spark_ml"
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    spark_ml.fit_pipeline(
        filter_training_rows(rebuild_feature_table(trips, zones, layout))
    ).save(model_dir)
    training.import_model(spark, model_dir, layout)
    return score_backlog(read_table(spark, data_dir, "ride_requests"), layout)


def serve_imported_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a forest of any size from its exported nodes, save it, and score all requests."""
    layout = create_layout(spark)
    training.import_model(spark, data_dir, layout)
    results = score_backlog(read_table(spark, data_dir, "ride_requests"), layout)
    return results.select("request_id", "prediction")


def replace_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot a single-version model store while the newest model replaces the oldest.

    Stages: (1) the oldest is saved; (2) a save of the newest is interrupted; (3) the newest is
    saved while a scoring run still uses the oldest; (4) that run ends and the oldest is retired.
    """
    saved_models = ModelStore(spark, data_dir).load_all()
    oldest, newest = saved_models[0], saved_models[-1]
    store = ModelStore(spark, create_layout(spark).models)
    snapshots = []

    def record_snapshot() -> None:
        summary = summarise_model_store(
            store, read_table(spark, data_dir, "ride_requests")
        )
        snapshots.append(
            materialize(summary.selectExpr(f"{len(snapshots) + 1} AS stage", "*"))
        )

    store.save(oldest, model_id=oldest.model_id)
    record_snapshot()
    store.write_trees(newest)
    record_snapshot()
    with store.serving("unfinished scoring run"):
        store.save(newest, model_id=newest.model_id)
        record_snapshot()
    store.retire()
    record_snapshot()
    return reduce(DataFrame.union, snapshots)


def refit_forest_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the served forest's leaves from all current trips and save it as a new model."""
    forest, leaves = refit_leaves(
        load_served_model(spark, data_dir), load_feature_rows(spark, data_dir)
    )
    ModelStore(spark, create_layout(spark).models).save(forest)
    return leaves


def holdout_forest_predictions(
    spark: SparkSession, data_dir: str, layout: Layout | None = None
) -> DataFrame:
    """Train the forest with every fifth day held out, score those days, and write error metrics."""
    split = validation.split_train_test_by_day(complete_rows(spark, data_dir))
    forest = train_forest(split.train)
    predicted = materialize(forest.predict(split.test).select(*_HELD_OUT_COLUMNS))
    write_table(
        predicted.agg(*build_error_metrics()),
        (layout or create_layout(spark)).holdout_errors,
    )
    return predicted


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter with a model trained on the trips completed before it starts."""
    predicted = validation.backtest(complete_rows(spark, data_dir), BACKTEST_QUARTERS)
    return predicted.withColumnRenamed("period_start", "quarter_start")


def tune_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over tree depths to check whether 25 justifies its cost."""
    return validation.cross_validate_depths(
        complete_rows(spark, data_dir), CANDIDATE_DEPTHS
    )


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted-tree challenger model, then reload it and score held-out days."""
    split = validation.split_train_test_by_day(complete_rows(spark, data_dir))
    model_dir = f"{create_layout(spark).challengers}/boosted"
    challengers.train_boosted_trees(split.train).save(model_dir)
    return (
        PipelineModel.load(model_dir).transform(split.test).select(*_HELD_OUT_COLUMNS)
    )


def train_zone_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that also uses both zones, then reload it and score held-out days."""
    split = validation.split_train_test_by_day(complete_rows(spark, data_dir))
    model_dir = f"{create_layout(spark).challengers}/zone_level"
    challengers.ZoneLevelModel.train(split.train).save(model_dir)
    model = challengers.ZoneLevelModel.load(spark, model_dir)
    return model.predict(split.test).select(*_HELD_OUT_COLUMNS)


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable model: minutes per mile plus borough, hour, day and month effects."""
    return linear.fit_linear_model(complete_rows(spark, data_dir))


def zone_error_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an offset in minutes per pickup and dropoff zone, since the model only uses boroughs."""
    scored = load_served_model(spark, data_dir).score(
        load_feature_rows(spark, data_dir)
    )
    return linear.fit_zone_offsets(scored)


def _train_in_new_layout(spark: SparkSession, data_dir: str) -> Layout:
    layout = create_layout(spark)
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    rebuild_feature_table(trips, zones, layout)
    training.train_model(spark, layout)
    return layout


def _predict_training_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    forest = ModelStore(spark, layout.models).load()
    return forest.predict(filter_training_rows(read_features(spark, layout)))
