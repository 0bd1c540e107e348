"""Score live requests as they arrive on a topic."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridecast.models.forest import SCORED
from ridecast.models.store import ModelStore
from ridecast.operators.messages import decode_inputs
from ridecast.session import session_settings
from ridecast.sources import folders
from ridecast.sources.compaction import TARGET_FILE_BYTES, CompactingTable
from ridecast.sources.layout import Layout
from ridecast.sources.topics import Topic
from ridecast.streaming.runner import MicroBatch, start_topic_stream, write_to_sinks

log = logging.getLogger(__name__)

BATCHES_PER_COMPACTION = 1_000

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_scoring(
    spark: SparkSession,
    layout: Layout,
    topic: Topic,
    *,
    period: float | None = None,
    model_id: int | None = None,
    drop_repeats: bool = False,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Append a prediction for each message, or quarantine it with the reason and its raw value.

    The model, by default the latest, is loaded once; a restart picks up a newer one. Small output
    files are compacted every ``compact_every`` batches; 0 disables compaction.

    With ``drop_repeats``, redelivered messages are deduplicated by ID. Since a redelivery can come
    weeks later, the state never expires and is kept on disk in RocksDB rather than in memory.
    """
    model_store = ModelStore(spark, layout.models)
    checkpoint = layout.checkpoint(f"scoring-{topic.name}")
    # Retry an interrupted batch with its original model. A newer one may support different
    # boroughs, which could leave a message both scored and quarantined, or neither.
    marker_path = f"{checkpoint}/last_batch_and_model"
    retry_model_ids = _read_uncommitted_batch_model(spark, checkpoint, marker_path)
    served_model = model_store.load(model_id)
    model_store.hold(checkpoint, [served_model.model_id, *retry_model_ids.values()])
    served_model.prepared()

    def write_batch(batch: MicroBatch) -> None:
        is_retry = batch.number in retry_model_ids
        batch_model_id = retry_model_ids.get(batch.number, served_model.model_id)
        if not is_retry:
            folders.write_text(spark, marker_path, f"{batch.number} {batch_model_id}")
        forest = (
            served_model
            if batch_model_id == served_model.model_id
            else model_store.load(batch_model_id)
        )
        results = layout.stream_results
        quarantine = layout.unscored_messages
        write_to_sinks(
            batch.rows.withColumn("value", F.when(~forest.can_score(), F.col("value"))),
            lambda df: results.append(forest.score(df), batch.name, is_retry),
            lambda df: quarantine.append(forest.unscorable(df), batch.name, is_retry),
        )
        if compact_every and (batch.number + 1) % compact_every == 0:
            compact_outcomes(spark, layout)

    def decode_requests(messages: DataFrame) -> DataFrame:
        messages = messages.drop("topic")
        return decode_inputs(
            deduplicate_messages(messages) if drop_repeats else messages
        )

    with session_settings(spark, _ROCKSDB_STATE_SETTINGS if drop_repeats else {}):
        return start_topic_stream(
            spark, topic, decode_requests, write_batch, checkpoint, period
        )


def compact_outcomes(
    spark: SparkSession, layout: Layout, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the results and the quarantined messages into a few files per date.

    Returns the superseded folders of earlier runs, which are no longer read and can be deleted.
    """
    tables = (layout.stream_results, layout.unscored_messages)
    compactable_tables = (
        table for table in tables if isinstance(table, CompactingTable)
    )
    superseded_paths = [
        path
        for table in compactable_tables
        for path in table.compact(spark, target_file_bytes)
    ]
    log.info(
        "compacted; %d superseded folders of earlier runs can be deleted",
        len(superseded_paths),
    )
    return superseded_paths


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``.

    Streaming deduplication shuffles all duplicates to the task that holds the ID's state, with no
    partial aggregation. A map-side pass runs first so a burst of redeliveries does not cause skew.
    """

    @F.arrow_udf("boolean")
    def is_first_in_arrow_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids, return_index=True)[1]] = True
        return pa.array(is_first)

    prefiltered_df = messages.filter(
        is_first_in_arrow_batch.asNondeterministic()("message_id")
    )
    return prefiltered_df.dropDuplicates(["message_id"])


def read_message_outcomes(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return each processed message's inputs, ``status`` and ``prediction``, if any."""
    scored_df = layout.stream_results.read(spark).withColumn("status", F.lit(SCORED))
    quarantined_df = decode_inputs(layout.unscored_messages.read(spark)).drop("value")
    return scored_df.unionByName(quarantined_df, allowMissingColumns=True)


def _read_uncommitted_batch_model(
    spark: SparkSession, checkpoint: str, marker_path: str
) -> dict[int, int]:
    """Return ``{batch_id: model_id}`` for the last started batch if uncommitted, else ``{}``."""
    if not (text := folders.read_text(spark, marker_path)):
        return {}
    batch_id, model_id = map(int, text.split())
    return (
        {}
        if folders.exists(spark, f"{checkpoint}/commits/{batch_id}")
        else {batch_id: model_id}
    )
