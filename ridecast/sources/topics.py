"""Request message topics. Each reads and writes ``message_id, value, timestamp``.

A topic's ``start`` sets a new stream's starting offset; restarts resume from the checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.text import parse_as_type
from ridecast.schemas import MESSAGES
from ridecast.sources.stores import AppendTable
from ridecast.sources.tables import stream_table

REQUEST_TOPIC = "duration_requests"
EARLIEST, LATEST = "earliest", "latest"

_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A single topic in a Parquet-backed message log."""

    path: str
    name: str = REQUEST_TOPIC
    start: str = LATEST

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return self._own(AppendTable(self.path, MESSAGES).read(spark))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and future messages."""
        return self._own(stream_table(spark, self.path, MESSAGES))

    def pass_over(self, spark: SparkSession) -> DataFrame:
        """Return an empty stream over the same source to checkpoint files without reading them."""
        return self._own(
            stream_table(spark, self.path, MESSAGES).filter("_metadata.file_size < 0")
        )

    def publish(self, messages_df: DataFrame, batch: str) -> None:
        """Append the messages unless a batch with this name has already been published."""
        log_table = AppendTable(self.path, MESSAGES)
        log_table.append(messages_df.withColumn("topic", F.lit(self.name)), batch)

    def _own(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(F.col("topic") == self.name).select(*MESSAGES)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = REQUEST_TOPIC
    start: str = LATEST
    max_batch_messages: int = 500_000_000

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the configured starting offsets."""
        records_df = spark.readStream.load(
            format="kafka",
            subscribe=self.name,
            startingOffsets=self.start,
            maxOffsetsPerTrigger=self.max_batch_messages,
            **self._connection,
        )
        return convert_kafka_records(records_df)

    def publish(self, messages_df: DataFrame, batch: str) -> None:
        """Publish with at-least-once delivery, keyed by message ID so consumers can deduplicate."""
        records_df = messages_df.selectExpr("string(message_id) AS key", "value")
        records_df.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


def convert_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, using integer keys as message IDs.

    Records without an integer key get a negative ID derived from their partition and offset.
    """
    packed_offset = F.shiftleft(
        F.col("partition").cast("bigint"), _OFFSET_BITS
    ) + F.col("offset")
    message_id = F.coalesce(
        parse_as_type(F.col("key").cast("string"), "bigint"), -1 - packed_offset
    )
    return records_df.select(
        message_id.alias("message_id"),
        "topic",
        "value",
        F.col("timestamp").cast("timestamp_ntz"),
    )


Topic = FolderTopic | KafkaTopic
