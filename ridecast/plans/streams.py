"""Queries that replay stored tables through the streaming jobs until every row is processed."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.times import midnight, timestamp_literal
from ridecast.models.store import ModelStore
from ridecast.plans.inputs import stage_zone_file, create_layout, open_request_topic
from ridecast.plans.scoring import FIRST_SCORING_DAY, RETRAINING_DAY
from ridecast.schemas import REQUEST_INPUTS, RIDE_FIELDS
from ridecast.sources.layout import Layout
from ridecast.sources.tables import read_table
from ridecast.sources.topics import EARLIEST, FolderTopic
from ridecast.sources.workspace import materialize
from ridecast.streaming import intake, monitors
from ridecast.streaming.replay import DELIVERIES, Replay
from ridecast.streaming.scoring import (
    compact_outcomes,
    read_message_outcomes,
    start_scoring,
)

# A zero trigger interval starts a micro-batch as soon as new rows are available.
IMMEDIATE_TRIGGER_SECONDS = 0


def decode_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's binary JSON into typed columns, one row per message even if malformed."""
    layout = create_layout(spark)
    intake.start_decoding(
        spark, layout, open_request_topic(data_dir)
    ).awaitTermination()
    return layout.decoded_messages.read(spark)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream with a restart partway through and return its results."""
    layout = create_layout(spark, models=data_dir)
    messages_df = read_table(spark, data_dir, "request_messages")
    Replay.in_order(messages_df, "message_id", layout.messages).run_with_restart(
        partial(
            start_scoring,
            spark,
            layout,
            _open_topic_from_earliest(layout),
            period=IMMEDIATE_TRIGGER_SECONDS,
        )
    )
    return layout.stream_results.read(spark).drop("model_id")


def live_topic_scoring(
    spark: SparkSession,
    data_dir: str,
    period: float = 0.5,
    first_start: date = FIRST_SCORING_DAY,
    restart: date = date(2020, 3, 1),
) -> DataFrame:
    """Score only messages that arrive after the service first starts, skipping the topic backlog.

    Messages before ``first_start`` form the backlog. The service stops before any more arrive,
    catches up without data loss at ``restart``, then scores new messages on each trigger.
    The ``stream-scoring`` command runs the same job indefinitely and also supports a broker.
    """
    layout = create_layout(spark, models=data_dir)
    message_id = F.col("message_id")
    timestamp = F.col("timestamp")
    recent_df = (
        open_request_topic(data_dir)
        .read(spark)
        .filter(timestamp >= midnight(first_start))
    )
    (first_id,) = recent_df.agg(F.min(message_id)).first()
    delivery_index = F.when(
        message_id >= first_id, 1 + (timestamp >= midnight(restart)).cast("int")
    )
    messages_df = read_table(spark, data_dir, "request_messages")
    replay = Replay.of_rows(
        messages_df, delivery_index.otherwise(0), 3, layout.messages
    )
    start_query = partial(
        start_scoring, spark, layout, FolderTopic(layout.messages), period=period
    )
    replay.deliver()
    replay.run(start_query, deliveries=0)
    replay.deliver()
    replay.run(start_query)
    return layout.stream_results.read(spark)


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a stream that starts at the latest offset and restarts once."""
    results_df = live_topic_scoring(spark, data_dir, period=IMMEDIATE_TRIGGER_SECONDS)
    return results_df.select("message_id", "timestamp", "prediction")


def compact_result_store(
    spark: SparkSession,
    data_dir: str,
    first_compaction: datetime = datetime(2020, 3, 5, 12),
) -> DataFrame:
    """Compact the stream's results by date twice, retrying a compacted batch in between."""
    layout = create_layout(spark, models=data_dir)
    results_table = layout.stream_results
    is_early = F.col("timestamp") < timestamp_literal(first_compaction)
    delivery_index = F.when(
        is_early, F.pmod("message_id", F.lit(DELIVERIES))
    ).otherwise(DELIVERIES)
    messages_df = read_table(spark, data_dir, "request_messages")
    replay = Replay.of_rows(
        messages_df, delivery_index, DELIVERIES + 1, layout.messages
    )
    start_query = partial(
        start_scoring,
        spark,
        layout,
        _open_topic_from_earliest(layout),
        period=IMMEDIATE_TRIGGER_SECONDS,
    )

    replay.run(start_query, deliveries=DELIVERIES)
    last_batches = results_table.unmerged_batches(spark)[-1:]
    retry_batches = {
        name: materialize(results_table.read_batch(spark, name))
        for name in last_batches
    }
    compact_outcomes(spark, layout)
    for name, batch_df in retry_batches.items():
        results_table.append(batch_df, name)
    replay.run(start_query)
    compact_outcomes(spark, layout)
    return (
        results_table.read(spark)
        .selectExpr("date(timestamp) AS ds", "*")
        .drop("model_id")
    )


def stream_restart_new_model(
    spark: SparkSession, data_dir: str, switch: date = RETRAINING_DAY
) -> DataFrame:
    """Run the scoring stream with the oldest model, resume with the latest, and return the results.

    A final restart adds no rows because there are no new messages.
    """
    layout = create_layout(spark, models=data_dir)
    messages_df = read_table(spark, data_dir, "request_messages")
    replay = Replay.of_rows(
        messages_df, F.col("timestamp") >= midnight(switch), 2, layout.messages
    )
    start_query = partial(
        start_scoring,
        spark,
        layout,
        _open_topic_from_earliest(layout),
        period=IMMEDIATE_TRIGGER_SECONDS,
    )
    replay.run(
        partial(start_query, model_id=ModelStore(spark, data_dir).oldest_id()),
        deliveries=1,
    )
    replay.deliver()
    replay.run(start_query)
    replay.run(start_query)
    results_df = layout.stream_results.read(spark)
    return results_df.select("message_id", "timestamp", "model_id", "prediction")


def stream_score_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one prediction or rejection reason per message, deduplicating redeliveries."""
    layout = create_layout(spark, models=data_dir)
    topic = _open_topic_from_earliest(layout)
    messages_df = read_table(spark, data_dir, "request_messages")
    Replay.in_any_order(messages_df, layout.messages).run_with_restart(
        partial(
            start_scoring,
            spark,
            layout,
            topic,
            period=IMMEDIATE_TRIGGER_SECONDS,
            drop_repeats=True,
        )
    )
    return read_message_outcomes(spark, layout).select(
        "message_id", "timestamp", "status", "prediction"
    )


def stream_route_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each form post to the request store or the scoring topic and return its outcome."""
    layout = create_layout(spark, models=data_dir)
    topic = _open_topic_from_earliest(layout)
    posts_df = read_table(spark, data_dir, "form_posts")
    Replay.in_order(posts_df, "post_id", layout.form_posts).run_with_restart(
        partial(
            intake.start_post_routing,
            spark,
            layout,
            topic,
            period=IMMEDIATE_TRIGGER_SECONDS,
        ),
        partial(start_scoring, spark, layout, topic, period=IMMEDIATE_TRIGGER_SECONDS),
    )
    common_cols = ["timestamp", *REQUEST_INPUTS]
    stored_df = layout.request_store.read(spark).selectExpr(
        "request_id AS post_id", "'store' AS destination", *common_cols
    )
    live_df = read_message_outcomes(spark, layout).selectExpr(
        "message_id AS post_id", "'topic' AS destination", *common_cols, "prediction"
    )
    return stored_df.unionByName(live_df, allowMissingColumns=True)


def stream_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table as trip CSV files arrive, reading each once across a restart."""
    layout = create_layout(spark)
    stage_zone_file(spark, data_dir, layout)
    Replay.of_files(
        read_table(spark, data_dir, "trip_lines"), layout.trip_files
    ).run_with_restart(
        partial(
            intake.start_trip_features, spark, layout, period=IMMEDIATE_TRIGGER_SECONDS
        )
    )
    return layout.streamed_features.read(spark)


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scoring stream metrics for volume, unscorable messages and predictions."""
    layout = create_layout(spark, models=data_dir)
    topic = _open_topic_from_earliest(layout)
    messages_df = read_table(spark, data_dir, "request_messages")
    Replay.in_order(messages_df, "message_id", layout.messages).run(
        partial(
            monitors.start_request_health,
            spark,
            layout,
            topic,
            period=IMMEDIATE_TRIGGER_SECONDS,
        )
    )
    return layout.hourly_health.read(spark)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the served model's error over sliding seven-day windows to show when to retrain."""
    layout = create_layout(spark, models=data_dir)
    trips_df = read_table(spark, data_dir, "trips")
    zones_df = read_table(spark, data_dir, "zones")
    Replay.in_order(
        trips_df.select("trip_id", *RIDE_FIELDS), "trip_id", layout.finished_rides
    ).run(
        partial(
            monitors.start_model_error,
            zones_df,
            layout,
            period=IMMEDIATE_TRIGGER_SECONDS,
        )
    )
    return layout.weekly_errors.read(spark)


def _open_topic_from_earliest(layout: Layout) -> FolderTopic:
    return FolderTopic(layout.messages, start=EARLIEST)
