"""Streaming jobs that monitor the served model.

There is no watermark, so late data always counts towards its event-time hour or day. The only state
is a few totals per hour or day, so it grows with the time range rather than with the data volume.

Totals are updated per micro-batch instead of with a streaming aggregation, because a forest that is
too large to broadcast can only score a batch DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridecast.models.forest import Forest
from ridecast.models.store import ModelStore
from ridecast.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    ZoneLookup,
    build_features,
)
from ridecast.operators.messages import decode_inputs
from ridecast.schemas import DROPOFF, FEATURES, TRIPS
from ridecast.sources.layout import Layout
from ridecast.sources.tables import stream_table
from ridecast.sources.topics import Topic
from ridecast.sources.workspace import materialize, write_table
from ridecast.streaming.runner import MicroBatch, start_topic_stream, start_stream

WINDOW_DAYS = 7


def start_request_health(
    spark: SparkSession, layout: Layout, topic: Topic, *, period: float | None = None
) -> StreamingQuery:
    """Maintain an hourly table of message volume, unscorable messages and prediction statistics."""
    checkpoint = layout.checkpoint(f"health-{topic.name}")
    forest = _load_and_pin_model(spark, layout, checkpoint)

    def update_metrics(batch: MicroBatch) -> None:
        amounts = forest.predict_or_null(batch.rows).selectExpr(
            "window(timestamp, '1 hour').start AS hour_start",
            "1L AS messages",
            "bigint(prediction IS NOT NULL) AS scored",
            "prediction AS minutes",
            "prediction AS max_prediction",
        )
        hourly_metrics = _update_running_totals(
            amounts, _sum_by_hour, checkpoint, batch.number
        ).selectExpr(
            "*",
            "messages - scored AS unscorable",
            "try_divide(minutes, scored) AS mean_prediction",
        )
        layout.hourly_health.replace(hourly_metrics)

    def decode_requests(messages: DataFrame) -> DataFrame:
        return decode_inputs(messages).drop("topic", "value")

    return start_topic_stream(
        spark, topic, decode_requests, update_metrics, checkpoint, period
    )


def start_model_error(
    zones: DataFrame,
    layout: Layout,
    *,
    period: float | None = None,
    rules: FeatureRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a table of the model's error on finished rides over sliding seven-day windows.

    Rides are pre-aggregated by dropoff date and the windows are built from the daily totals,
    which avoids exploding every ride into seven rows.
    """
    spark = zones.sparkSession
    checkpoint = layout.checkpoint("model-error")
    forest = _load_and_pin_model(spark, layout, checkpoint)

    def update_metrics(batch: MicroBatch) -> None:
        amounts = forest.score(batch.rows).selectExpr(
            f"date({DROPOFF}) AS day",
            "1L AS trips",
            "abs(prediction - duration) AS absolute",
            "pow(prediction - duration, 2) AS squared",
        )
        daily_totals = _update_running_totals(
            amounts, _sum_by_day, checkpoint, batch.number
        )
        layout.weekly_errors.replace(_aggregate_sliding_windows(daily_totals))

    rides = stream_table(spark, layout.finished_rides, TRIPS)
    features = build_features(rides, ZoneLookup(materialize(zones)), rules)
    return start_stream(
        features.select(DROPOFF, *FEATURES), update_metrics, checkpoint, period
    )


def _load_and_pin_model(spark: SparkSession, layout: Layout, checkpoint: str) -> Forest:
    """Load the latest model and pin it so that the store retains it until this stream restarts."""
    model_store = ModelStore(spark, layout.models)
    forest = model_store.load()
    model_store.hold(checkpoint, [forest.model_id])
    return forest.prepared()


def _update_running_totals(
    amounts: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    batch_id: int,
) -> DataFrame:
    """Merge a batch's amounts into the previous batch's totals and save the result.

    Batches alternate between two folders, so a retried batch starts from the same totals.
    """
    previous_path, current_path = (
        f"{checkpoint}/totals/{i % 2}" for i in (batch_id - 1, batch_id)
    )
    if batch_id:
        amounts = amounts.union(
            amounts.sparkSession.read.schema(amounts.schema).parquet(previous_path)
        )
    return write_table(aggregate(amounts), current_path)


def _sum_by_hour(amounts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("messages", "scored", "minutes"))
    return amounts.groupBy("hour_start").agg(
        *sums, F.max("max_prediction").alias("max_prediction")
    )


def _sum_by_day(amounts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("trips", "absolute", "squared"))
    return amounts.groupBy("day").agg(*sums)


def _aggregate_sliding_windows(daily_totals: DataFrame) -> DataFrame:
    exploded_df = daily_totals.selectExpr(
        "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS days_in"
    )
    return exploded_df.groupBy(
        F.date_sub("day", F.col("days_in")).alias("window_start")
    ).agg(
        F.sum("trips").alias("trips"),
        F.expr("sum(absolute) / sum(trips) AS mae"),
        F.expr("sqrt(sum(squared) / sum(trips)) AS rmse"),
    )
