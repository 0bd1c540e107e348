"""Streaming ingestion of raw input: form posts, messages and trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridecast.jobs.features import validate_zone_file
from ridecast.jobs.intake import route_posts
from ridecast.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    ZoneLookup,
    build_features,
)
from ridecast.operators.messages import decode_inputs
from ridecast.schemas import FORM_POSTS, RIDE_FIELDS
from ridecast.sources import folders, trip_files
from ridecast.sources.layout import Layout
from ridecast.sources.tables import stream_table
from ridecast.sources.topics import Topic
from ridecast.sources.workspace import materialize
from ridecast.streaming.runner import (
    MicroBatch,
    start_topic_stream,
    start_stream,
    write_to_sinks,
)


def start_post_routing(
    spark: SparkSession, layout: Layout, topic: Topic, *, period: float | None = None
) -> StreamingQuery:
    """Route form posts to the request store and the topic from a single stream."""
    return start_stream(
        stream_table(spark, layout.form_posts, FORM_POSTS),
        lambda batch: route_posts(batch.rows, layout, topic, batch.name),
        layout.checkpoint("post-routing"),
        period,
    )


def start_decoding(
    spark: SparkSession, layout: Layout, topic: Topic, *, period: float | None = None
) -> StreamingQuery:
    """Decode a topic into a typed table with one row per message, including malformed ones."""
    return start_topic_stream(
        spark,
        topic,
        lambda messages: decode_inputs(messages).select(
            *layout.decoded_messages.fields
        ),
        lambda batch: layout.decoded_messages.append(batch.rows, batch.name),
        layout.checkpoint(f"decoding-{topic.name}"),
        period,
    )


def start_trip_features(
    spark: SparkSession,
    layout: Layout,
    *,
    period: float | None = None,
    rules: FeatureRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append features for each new trip CSV file and quarantine its malformed lines.

    The zone lookup is loaded at startup and is not refreshed while the stream runs.
    """
    lookup = ZoneLookup(materialize(validate_zone_file(spark, layout)))
    folders.make_folder(spark, layout.trip_files)

    def build_trip_features(parsed_df: DataFrame) -> DataFrame:
        return build_features(trip_files.select_valid_records(parsed_df), lookup, rules)

    def write_batch(batch: MicroBatch) -> None:
        write_to_sinks(
            batch.rows,
            lambda df: layout.streamed_features.append(
                build_trip_features(df), batch.name
            ),
            lambda df: layout.streamed_bad_lines.append(
                trip_files.select_bad_lines(df), batch.name
            ),
        )

    lines = trip_files.read_lines(spark, layout.trip_files, streaming=True)
    parsed_df = trip_files.select_records_and_bad_lines(lines, RIDE_FIELDS)
    return start_stream(
        parsed_df, write_batch, layout.checkpoint("trip-features"), period
    )
