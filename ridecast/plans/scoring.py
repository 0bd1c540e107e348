"""Request ingestion and batch scoring queries."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ridecast.jobs import intake, scoring
from ridecast.models.store import ModelStore
from ridecast.operators.features import with_pickup_inputs
from ridecast.operators.messages import decode_inputs
from ridecast.plans.inputs import (
    load_feature_rows,
    create_layout,
    load_served_model,
    create_serving_layout,
    open_request_topic,
    read_zone_lookup,
)
from ridecast.reports import answers
from ridecast.schemas import PICKUP, REQUEST_INPUTS, REQUESTS
from ridecast.sources.tables import read_table
from ridecast.sources.topics import FolderTopic

FIRST_SCORING_DAY = date(2020, 1, 22)
RETRAINING_DAY = date(2020, 2, 15)
PEAK_DAY = date(2020, 3, 5)
ONE_DAY = timedelta(1)


def ingest_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the form posts for daily scoring and return the request store."""
    layout = create_layout(spark)
    intake.store_daily_posts(
        read_table(spark, data_dir, "form_posts"), layout, "archive"
    )
    stored_df = layout.request_store.read(spark).select(*REQUESTS)
    return stored_df.withColumnRenamed("request_id", "post_id")


def encode_form_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish live form posts as JSON messages and return them with their decoded inputs."""
    topic = FolderTopic(create_layout(spark).messages)
    intake.publish_live_posts(
        read_table(spark, data_dir, "form_posts"), topic, "archive"
    )
    return decode_inputs(topic.read(spark)).selectExpr(
        "message_id AS post_id",
        "topic",
        "timestamp",
        "string(value) AS value",
        *REQUEST_INPUTS
    )


def fetch_daily_requests(
    spark: SparkSession, data_dir: str, ds: date = PEAK_DAY
) -> DataFrame:
    """Fetch the requests for ``ds`` from the request store and return that partition."""
    layout = create_serving_layout(spark, data_dir)
    scoring.fetch_requests(spark, ds, layout)
    return layout.daily_requests.read_days(spark, [ds]).drop("ds")


def score_daily_requests(
    spark: SparkSession, data_dir: str, ds: date = PEAK_DAY
) -> DataFrame:
    """Fetch the requests for ``ds`` and return the latest model's results for the scorable ones."""
    layout = create_serving_layout(spark, data_dir)
    scoring.fetch_requests(spark, ds, layout)
    scoring.score_requests(spark, ds, layout)
    return layout.daily_results.read_days(spark, [ds]).drop("ds", "model_id")


def publish_daily_results(
    spark: SparkSession, data_dir: str, ds: date = PEAK_DAY
) -> DataFrame:
    """Publish ``ds`` and both adjacent dates, retrying ``ds``, and return the result store."""
    layout = create_serving_layout(spark, data_dir)
    run_dates = [ds - ONE_DAY, ds, ds, ds + ONE_DAY]
    scoring.fetch_requests(spark, run_dates, layout)
    scoring.score_requests(spark, run_dates, layout)
    for run_date in run_dates:
        scoring.publish_results(spark, run_date, layout)
    return layout.result_store.read(spark).drop("model_id")


def daily_scoring_run(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_SCORING_DAY,
    stop: date = RETRAINING_DAY,
) -> DataFrame:
    """Return daily metrics for a backfill that halts before publishing ``stop``, then resumes."""
    layout = create_serving_layout(spark, data_dir)
    scoring.backfill(spark, start, layout, through=stop, publish_through=stop - ONE_DAY)
    scoring.backfill(spark, start, layout)
    return scoring.build_daily_summary(spark, layout)


def score_late_requests(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_SCORING_DAY,
    first_cutoff: datetime = datetime(2020, 3, 7),
) -> DataFrame:
    """Return the outcomes of requests that arrived after their date was fetched.

    The result store is seeded with on-time requests, then two backfills add the late arrivals.
    """
    layout = create_serving_layout(spark, data_dir)
    requests_df = layout.request_store.read_spans(spark, [(start, date.max)])
    arrivals_df = requests_df.join(layout.request_arrivals.read(spark), "request_id")
    scoring.publish_missing_results(arrivals_df.filter(~scoring.is_late()), layout)
    for cutoff in (first_cutoff, datetime.max):
        scoring.backfill_late_requests(spark, cutoff, layout, start=start)
    return scoring.get_late_request_outcomes(spark, layout)


def set_aside_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored requests that the latest model cannot score, with rejection reasons."""
    return load_served_model(spark, data_dir).unscorable(
        read_table(spark, data_dir, "ride_requests")
    )


def rescore_result_store(
    spark: SparkSession,
    data_dir: str,
    old_through: date = date(2020, 2, 29),
    new_from: date = RETRAINING_DAY,
) -> DataFrame:
    """Seed the result store with the oldest model, then rescore recent requests with the latest."""
    layout = create_serving_layout(spark, data_dir)
    oldest_model_id = ModelStore(spark, data_dir).oldest_id()
    scoring.rescore(spark, layout, through=old_through, model_id=oldest_model_id)
    scoring.rescore(spark, layout, start=new_from)
    return layout.result_store.read(spark).select(
        "request_id", "ds", "model_id", "prediction"
    )


def merge_result_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batch and stream predictions into one table with one row per request or message."""
    forest = load_served_model(spark, data_dir)
    batch_df = forest.score(read_table(spark, data_dir, "ride_requests"))
    stream_df = forest.score(decode_inputs(open_request_topic(data_dir).read(spark)))
    return scoring.merge_batch_and_stream_results(
        batch_df, stream_df, create_layout(spark)
    )


def predict_trips_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from data available at pickup, deriving the inputs that a client could spoof."""
    trips_df = read_table(spark, data_dir, "trips").dropna(subset=PICKUP)
    features_df = with_pickup_inputs(trips_df, read_zone_lookup(spark, data_dir))
    predictions_df = load_served_model(spark, data_dir).predict_or_null(features_df)
    return predictions_df.select(
        "trip_id",
        "puborough",
        "doborough",
        "change_borough",
        "day_of_week",
        "pickup_time",
        "month",
        "is_holiday",
        "prediction",
    )


def score_requests_keep_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored request, flagging predictions made from invalid inputs."""
    requests_df = read_table(spark, data_dir, "ride_requests")
    return answers.predict_leniently(requests_df, load_served_model(spark, data_dir))


def explain_request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction into a base duration plus each input's contribution in minutes."""
    requests_df = read_table(spark, data_dir, "ride_requests")
    return answers.explain_predictions(requests_df, load_served_model(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals from the model's residuals on actual trips."""
    return answers.predict_with_intervals(
        read_table(spark, data_dir, "ride_requests"),
        load_feature_rows(spark, data_dir),
        load_served_model(spark, data_dir),
    )


def best_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup hour within two hours of each request that minimizes predicted duration."""
    requests_df = read_table(spark, data_dir, "ride_requests")
    return answers.find_fastest_pickup_hours(
        requests_df, load_served_model(spark, data_dir)
    )
