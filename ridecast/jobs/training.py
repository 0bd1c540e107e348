"""The training job and the daily pipeline from raw files to a saved model."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.inputs import has_all_inputs
from ridecast.jobs.features import (
    features_by_header,
    features_from_files,
    read_features,
)
from ridecast.jobs.progress import ProgressTracker, as_date
from ridecast.models.node_tables import read_exported_forest
from ridecast.models.spark_ml import read_saved_forest
from ridecast.models.store import ModelStore
from ridecast.models.training import DEFAULT_SETTINGS, ForestSettings, train_forest
from ridecast.operators.binning import index_labels, collect_labels, count_input_values
from ridecast.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    filter_training_rows,
)
from ridecast.schemas import BOROUGH_INPUTS, MODEL_INPUTS
from ridecast.session import run_concurrently
from ridecast.sources import folders
from ridecast.sources.layout import Layout
from ridecast.sources.tables import read_table, table_path
from ridecast.sources.workspace import scratch_space, write_table

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """The saved model's ID, with counts of rows used and rows excluded for null or NaN inputs."""

    model_id: int
    used: int
    left_out: int


def save_borough_indexes(df: DataFrame, layout: Layout) -> DataFrame:
    """Fit a label index for each borough column, overwrite the saved table, and read it back."""
    return write_table(
        index_labels(count_input_values(df, BOROUGH_INPUTS)), layout.borough_indexes
    )


def build_training_matrix(df: DataFrame, layout: Layout) -> DataFrame:
    """Encode the nine model inputs as a numeric ``feature_vec`` column for other estimators.

    The label indexes and input order are saved so that requests can be encoded consistently.
    """
    labels = collect_labels(save_borough_indexes(df, layout).collect())
    indexes = {name: f"{name}_index" for name in BOROUGH_INPUTS}
    stages = [
        *(
            StringIndexerModel.from_labels(labels[name], name, indexes[name])
            for name in indexes
        ),
        VectorAssembler(
            inputCols=[indexes.get(name, name) for name in MODEL_INPUTS],
            outputCol="feature_vec",
        ),
    ]
    encoder = PipelineModel([stage.setHandleInvalid("keep") for stage in stages])
    encoder.write().overwrite().save(layout.assembler)
    return apply_saved_encoding(df, layout)


def apply_saved_encoding(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``feature_vec`` to rides or requests using the saved label indexes and input order.

    An unseen borough gets the index after the last known label, and a missing number becomes NaN.
    """
    encoded = PipelineModel.load(layout.assembler).transform(df)
    return encoded.select(
        *df.columns, vector_to_array(F.col("feature_vec")).alias("feature_vec")
    )


def train_model(
    spark: SparkSession,
    layout: Layout,
    settings: ForestSettings = DEFAULT_SETTINGS,
    keep: int = 1,
) -> TrainingResult:
    """Train a forest on the feature table and save it for serving, retaining ``keep`` versions."""
    return train_model_on_features(read_features(spark, layout), layout, settings, keep)


def train_model_on_features(
    features: DataFrame,
    layout: Layout,
    settings: ForestSettings = DEFAULT_SETTINGS,
    keep: int = 1,
) -> TrainingResult:
    """Train and save a forest on any stored features, e.g. from incremental loads or a stream."""
    spark = features.sparkSession
    (total, used), forest = run_concurrently(
        spark,
        features.agg(F.count("*"), F.count_if(has_all_inputs())).first,
        lambda: train_forest(filter_training_rows(features), settings),
    )
    result = TrainingResult(
        ModelStore(spark, layout.models).save(forest, keep=keep), used, total - used
    )
    log.info("saved model %d, trained on %d rows with %d left out", *result)
    return result


def import_model(
    spark: SparkSession, model_dir: str, layout: Layout, keep: int = 1
) -> int:
    """Import an externally trained forest for serving and return its new model ID.

    ``model_dir`` holds the ``imported_model`` and ``imported_nodes`` tables, or a Spark ML model.
    """
    tables = ("imported_model", "imported_nodes")
    with scratch_space(spark):
        if all(folders.exists(spark, table_path(model_dir, name)) for name in tables):
            forest = read_exported_forest(
                *(read_table(spark, model_dir, name) for name in tables)
            )
        else:
            forest = read_saved_forest(spark, model_dir)
        return ModelStore(spark, layout.models).save(forest, keep=keep)


def run_daily_training(
    spark: SparkSession,
    ds: date | str,
    layout: Layout,
    rules: FeatureRules = DEFAULT_RULES,
    settings: ForestSettings = DEFAULT_SETTINGS,
    *,
    features_only: bool = False,
    by_header: bool = False,
    keep: int = 1,
) -> list[str]:
    """Rebuild the feature table and retrain the model, skipping stages completed for this date.

    Returns the stages that ran.
    """
    rebuild_features = features_by_header if by_header else features_from_files
    stages = {"features": lambda: rebuild_features(spark, layout, rules)}
    if not features_only:
        stages["model"] = lambda: train_model(spark, layout, settings, keep)

    days = [as_date(ds)]
    progress = ProgressTracker(spark, layout.progress)
    pending_stages = [stage for stage in stages if progress.unfinished(stage, days)]
    for stage in pending_stages:
        stages[stage]()
        progress.record(stage, days)
    return pending_stages
