"""Start streaming queries that write their micro-batches to one or more sinks."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridecast.session import run_concurrently
from ridecast.sources import folders
from ridecast.sources.topics import LATEST, FolderTopic, Topic
from ridecast.sources.workspace import scratch_space


class MicroBatch(NamedTuple):
    """A micro-batch's rows, its zero-based batch ID and its name.

    The name is stable across retries and unique across all streams, so sinks can use it as an
    idempotency key.
    """

    rows: DataFrame
    number: int
    name: str


BatchHandler = Callable[[MicroBatch], None]


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    period: float | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch and cleans up its work folders.

    A batch is triggered every ``period`` seconds. Without a period, the query processes all
    available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_space(batch_df.sparkSession):
            handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    if period is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(period * 1000)} milliseconds")
    return writer.foreachBatch(process_batch).start()


def start_topic_stream(
    spark: SparkSession,
    topic: Topic,
    transform: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
    checkpoint: str,
    period: float | None = None,
) -> StreamingQuery:
    """Call ``start_stream`` on a topic's transformed messages, initially from ``topic.start``.

    A broker resolves its latest offset itself. To skip a folder topic's backlog, the query first
    runs over it without emitting rows, which checkpoints that offset even if no message follows.
    """
    if isinstance(topic, FolderTopic):
        started_marker = f"{checkpoint}/backlog/found"
        done_marker = f"{checkpoint}/backlog/passed"
        if topic.start == LATEST and not folders.exists(
            spark, f"{checkpoint}/metadata"
        ):
            folders.touch(spark, started_marker)
        if folders.exists(spark, started_marker) and not folders.exists(
            spark, done_marker
        ):
            start_stream(
                transform(topic.pass_over(spark)), handler, checkpoint
            ).awaitTermination()
            folders.touch(spark, done_marker)
    return start_stream(
        transform(topic.read_stream(spark)), handler, checkpoint, period
    )


def write_to_sinks(batch_df: DataFrame, *writers: Callable[[DataFrame], None]) -> None:
    """Cache a micro-batch and pass it to all writers concurrently, unless it is empty."""
    batch_df.persist()
    try:
        # count() evaluates every partition, which a stateful query needs to commit its state even
        # when the sinks already contain the batch.
        if batch_df.count():
            run_concurrently(
                batch_df.sparkSession, *(partial(write, batch_df) for write in writers)
            )
    finally:
        batch_df.unpersist()
