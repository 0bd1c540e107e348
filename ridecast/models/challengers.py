"""Challengers to the production forest: gradient-boosted trees and a forest with zone offsets."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.models.forest import Forest
from ridecast.models.linear import add_zone_offsets, fit_zone_offsets
from ridecast.models.store import ModelStore
from ridecast.models.training import ForestSettings, train_forest
from ridecast.schemas import BOROUGH_INPUTS, MODEL_INPUTS
from ridecast.sources.workspace import materialize

CELLS_PER_TASK = 30_000

# A deeper forest would overfit the zone effects and leave no residual for the offsets to fit.
COARSE_FOREST = ForestSettings(max_depth=14, min_leaf_rows=20, inputs_per_split=6)
# A slow zone delays long rides more than short ones, so offsets scale with predicted duration.
# The penalty is also in minutes and is roughly equivalent to the weight of ten rides.
OFFSET_SCALE = "greatest(prediction, 1)"
OFFSET_PENALTY = 150.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared error loss."""

    trees: int = 8
    max_depth: int = 6
    max_bins: int = 64
    step_size: float = 0.3
    seed: int = 0


DEFAULT_SETTINGS = BoostingSettings()


def train_boosted_trees(
    df: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Train a GBT model of ``duration`` on the nine features. The model handles unseen boroughs.

    Rides with identical encoded features are aggregated into one weighted example. This yields
    the same trees under squared error and avoids scanning all rides on each boosting iteration.
    """
    if df.isEmpty():
        raise ValueError("there are no training rows")
    encoded_cols = {name: f"{name}_code" for name in (*BOROUGH_INPUTS, "trip_distance")}
    feature_cols = [encoded_cols.get(name, name) for name in MODEL_INPUTS]
    encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(BOROUGH_INPUTS),
                outputCols=[encoded_cols[name] for name in BOROUGH_INPUTS],
            ),
            QuantileDiscretizer(
                inputCol="trip_distance",
                outputCol=encoded_cols["trip_distance"],
                numBuckets=settings.max_bins,
            ),
        ]
    ).fit(df)
    indexer = encoder.stages[0]
    cells = materialize(
        encoder.transform(df)
        .groupBy(*feature_cols)
        .agg(F.count("*").alias("weight"), F.avg("duration").alias("label"))
    )
    gbt = GBTRegressor(
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=max(settings.max_bins, *map(len, indexer.labelsArray)),
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    # Clear the discretizer's categorical metadata so the trees treat distance bins as ordered.
    train_df = cells.withMetadata(encoded_cols["trip_distance"], {})
    model = Pipeline(
        stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"), gbt]
    ).fit(train_df.coalesce(math.ceil(cells.count() / CELLS_PER_TASK)))
    indexer.setHandleInvalid("keep")
    return PipelineModel([*encoder.stages, *model.stages])


@dataclass(frozen=True)
class ZoneLevelModel:
    """A forest on the nine features, adjusted by pickup and dropoff zone offsets.

    Hundreds of zones exceed a tree's bin limit, so zone effects are fitted to the residuals.
    """

    forest: Forest
    offsets: DataFrame

    @classmethod
    def train(
        cls, df: DataFrame, settings: ForestSettings = COARSE_FOREST
    ) -> "ZoneLevelModel":
        """Train on a DataFrame containing the nine features and both zone IDs."""
        forest = train_forest(df, settings)
        return cls(
            forest, fit_zone_offsets(forest.predict(df), OFFSET_PENALTY, OFFSET_SCALE)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ZoneLevelModel":
        """Load the most recently saved model. Fails if that save was incomplete."""
        forest = ModelStore(spark, model_dir).load()
        return cls(forest, spark.read.parquet(f"{model_dir}/offsets/{forest.model_id}"))

    def save(self, model_dir: str) -> None:
        """Save the forest and its zone offsets."""
        model_id = ModelStore(self.offsets.sparkSession, model_dir).save(self.forest)
        self.offsets.write.parquet(f"{model_dir}/offsets/{model_id}")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is finite even for unseen zones and boroughs."""
        return add_zone_offsets(self.forest.predict(df), self.offsets, OFFSET_SCALE)
