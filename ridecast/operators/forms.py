"""Parse web form posts, whose fields are all strings, into typed requests and messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.text import parse_form_field
from ridecast.operators.messages import encode_inputs
from ridecast.schemas import REQUEST_INPUTS

DAILY_ENDPOINT = "/predict"
LIVE_ENDPOINT = "/predict_streaming"
ENDPOINTS = (DAILY_ENDPOINT, LIVE_ENDPOINT)


def cast_form_fields(posts: DataFrame) -> DataFrame:
    """Cast the nine fields to their types. Unparseable values become null; no posts are dropped."""
    return posts.withColumns(
        {
            name: parse_form_field(F.col(name), dtype)
            for name, dtype in REQUEST_INPUTS.items()
        }
    )


def daily_requests(posts: DataFrame) -> DataFrame:
    """Convert daily scoring posts to request store rows, timestamped with ``received_at``."""
    return cast_form_fields(posts.filter(F.col("endpoint") == DAILY_ENDPOINT)).select(
        F.col("post_id").alias("request_id"),
        *REQUEST_INPUTS,
        F.col("received_at").alias("timestamp"),
    )


def build_live_messages(posts: DataFrame) -> DataFrame:
    """Convert live scoring posts to ``message_id, value, timestamp`` rows."""
    return cast_form_fields(posts.filter(F.col("endpoint") == LIVE_ENDPOINT)).select(
        F.col("post_id").alias("message_id"),
        encode_inputs().alias("value"),
        F.col("received_at").alias("timestamp"),
    )


def stray_posts(posts: DataFrame) -> DataFrame:
    """Return the posts sent to unknown endpoints, unchanged."""
    return posts.filter(~F.col("endpoint").isin(*ENDPOINTS))
