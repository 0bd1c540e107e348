"""Replay stored data to streaming jobs in incremental deliveries, for backfills or test runs."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridecast.sources import folders, trip_files
from ridecast.sources.workspace import new_work_folder

StreamStarter = Callable[[], StreamingQuery]

DELIVERIES = 3
MIN_ROWS_PER_FILE = 5_000


class Replay:
    """Replays stored data into a stream's input folder, one delivery at a time."""

    def __init__(
        self,
        spark: SparkSession,
        deliveries: list[Callable[[], None]],
        input_folder: str,
    ):
        self._waiting = deliveries
        folders.make_folder(spark, input_folder)

    @classmethod
    def of_rows(
        cls, df: DataFrame, delivery_id: Column, num_deliveries: int, input_folder: str
    ) -> "Replay":
        """Partition rows into deliveries by ``delivery_id``, from 0 to ``num_deliveries - 1``."""
        spark = df.sparkSession
        staging_folder = new_work_folder(spark, "replay")
        # A stream reads a small file with one task, so a delivery should have one file per core.
        rows_per_file = (
            df.count() // (num_deliveries * spark.sparkContext.defaultParallelism) + 1
        )
        deliveries_df = df.withColumn("delivery", delivery_id.cast("int"))
        writer = deliveries_df.write.option(
            "maxRecordsPerFile", max(rows_per_file, MIN_ROWS_PER_FILE)
        )
        writer.parquet(staging_folder, partitionBy="delivery")

        def move_partition(name: str) -> None:
            if folders.exists(spark, f"{staging_folder}/{name}"):
                folders.move(
                    spark, f"{staging_folder}/{name}", f"{input_folder}/{name}"
                )

        return cls(
            spark,
            [partial(move_partition, f"delivery={i}") for i in range(num_deliveries)],
            input_folder,
        )

    @classmethod
    def in_order(cls, df: DataFrame, sequence_col: str, input_folder: str) -> "Replay":
        """Split rows into deliveries that cover equal, ascending ranges of ``sequence_col``."""
        min_seq, max_seq = (
            bound or 0
            for bound in df.agg(F.min(sequence_col), F.max(sequence_col)).first()
        )
        bounds = (
            min_seq + (max_seq - min_seq) * i // DELIVERIES
            for i in range(1, DELIVERIES)
        )
        delivery_id = sum((F.col(sequence_col) > bound).cast("int") for bound in bounds)
        return cls.of_rows(df, delivery_id, DELIVERIES, input_folder)

    @classmethod
    def in_any_order(cls, df: DataFrame, input_folder: str, seed: int = 0) -> "Replay":
        """Split rows at random to simulate late data and duplicates that span deliveries."""
        return cls.of_rows(df, F.rand(seed) * DELIVERIES, DELIVERIES, input_folder)

    @classmethod
    def of_files(cls, lines: DataFrame, input_folder: str) -> "Replay":
        """Replay archived lines as whole source files, starting with a non-empty delivery."""
        bucket = F.pmod(F.hash("file_name"), F.lit(DELIVERIES))
        first_bucket = lines.agg(F.min(bucket)).first()[0] or 0
        bucket_dfs = (
            lines.filter(bucket == (first_bucket + i) % DELIVERIES)
            for i in range(DELIVERIES)
        )
        deliveries = [
            partial(trip_files.unpack_lines, df, input_folder) for df in bucket_dfs
        ]
        return cls(lines.sparkSession, deliveries, input_folder)

    def deliver(self) -> None:
        """Publish the next delivery to the input folder, whether or not a query is running."""
        self._waiting.pop(0)()

    def run(self, *starters: StreamStarter, deliveries: int | None = None) -> None:
        """Start the queries, publish ``deliveries`` (by default all remaining), and stop them.

        Waits for each query, in the order given, to process a delivery before publishing the next.
        """
        with ExitStack() as stack:
            queries = []
            for start_query in starters:
                queries.append(start_query())
                stack.callback(queries[-1].stop)
            _process_all_available(queries)
            for _ in range(len(self._waiting) if deliveries is None else deliveries):
                self.deliver()
                _process_all_available(queries)

    def run_with_restart(self, *starters: StreamStarter) -> None:
        """Replay all deliveries, the first before startup and the last between stop and restart."""
        self.deliver()
        self.run(*starters, deliveries=len(self._waiting) - 1)
        self.deliver()
        self.run(*starters)


def _process_all_available(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()
