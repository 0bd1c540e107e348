"""Ingestion of web form posts. Writes are keyed by batch name, so re-ingesting is idempotent."""

from pyspark.sql import DataFrame

from ridecast.operators import forms
from ridecast.session import run_concurrently
from ridecast.sources.layout import Layout
from ridecast.sources.topics import Topic


def store_daily_posts(posts_df: DataFrame, layout: Layout, batch_name: str) -> None:
    """Append the posts for daily scoring to the request store."""
    layout.request_store.append(forms.daily_requests(posts_df), batch_name)


def publish_live_posts(posts_df: DataFrame, topic: Topic, batch_name: str) -> None:
    """Publish the posts for live scoring to the topic."""
    topic.publish(forms.build_live_messages(posts_df), batch_name)


def route_posts(
    posts_df: DataFrame, layout: Layout, topic: Topic, batch_name: str
) -> None:
    """Route posts by endpoint and quarantine those with an unknown endpoint."""
    run_concurrently(
        posts_df.sparkSession,
        lambda: store_daily_posts(posts_df, layout, batch_name),
        lambda: publish_live_posts(posts_df, topic, batch_name),
        lambda: layout.stray_posts.append(forms.stray_posts(posts_df), batch_name),
    )
