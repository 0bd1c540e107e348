"""A table of streaming micro-batches that can be compacted into a few files per date partition.

    TABLE/batch=NAME/                    an uncompacted batch
    TABLE/_merged/NUMBER/ds=DATE/        the date partitions rewritten by one compaction
    TABLE/_merged/NUMBER.json            that compaction's manifest: the location of each date
                                         partition and the batches compacted so far

Compaction output is invisible to readers until its manifest is committed, so an interrupted
compaction never loses or duplicates rows.
"""

import json
import math
import re
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.schemas import to_ddl
from ridecast.sources import folders
from ridecast.sources.stores import MICROSECOND_TIMESTAMP_OPTIONS, AppendTable

TARGET_FILE_BYTES = 256 * 2**20

_STREAM_BATCH_PATTERN = re.compile(r"([0-9a-f-]{36})-([0-9]+)")
# Approximate header and footer size per file, which exceeds the row data in a small batch.
_FILE_OVERHEAD_BYTES = 3_000
_MIN_ROW_BYTES = 16


class _CompactionState(NamedTuple):
    """The latest compaction version, each date's version and each stream's last compacted batch."""

    number: int
    dates: dict[str, int]
    merged_up_to: dict[str, int]

    def holds(self, batch: str) -> bool:
        stream_id, batch_id = _parse_batch_name(batch)
        return batch_id <= self.merged_up_to.get(stream_id, -1)


class CompactingTable(AppendTable):
    """A table with a ``timestamp`` column whose reads combine compacted and uncompacted batches."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame before the first write."""
        # List batches before reading the manifest so a concurrent compaction cannot hide any.
        batch_paths = self._partitions(spark, "batch")
        state = self._state(spark)
        unmerged_paths = [
            path for batch, path in batch_paths.items() if not state.holds(batch)
        ]
        return self._load(spark, [*unmerged_paths, *self._date_paths(state).values()])

    def unmerged_batches(self, spark: SparkSession) -> list[str]:
        """Return the names of the uncompacted batches, sorted by stream and batch ID."""
        state = self._state(spark)
        pending = (
            batch
            for batch in self._partitions(spark, "batch")
            if not state.holds(batch)
        )
        return sorted(pending, key=_parse_batch_name)

    def read_batch(self, spark: SparkSession, batch: str) -> DataFrame:
        """Read a single uncompacted batch."""
        return self._load(spark, [self._batch_path(batch)])

    def append(self, df: DataFrame, batch: str, may_be_retry: bool = True) -> None:
        """Append the batch unless it has already been written or compacted."""
        if not (may_be_retry and self._state(df.sparkSession).holds(batch)):
            folders.claim(df.sparkSession, self._batch_path(batch))
            super().append(df, batch)

    def compact(
        self, spark: SparkSession, file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact pending batches into their date partitions, in files of about ``file_bytes``.

        Other partitions are untouched. Superseded paths are deleted if this run created them.
        Those from earlier runs are only hidden from readers and returned for their owner to delete.
        """
        state = self._state(spark)
        if batches := self.unmerged_batches(spark):
            state = self._merge(spark, state, batches, file_bytes)
        superseded = self._superseded(spark, state)
        return [path for path in superseded if not folders.remove_if_own(spark, path)]

    def _merge(
        self,
        spark: SparkSession,
        old_state: _CompactionState,
        batches: list[str],
        file_bytes: int,
    ) -> _CompactionState:
        paths = list(map(self._batch_path, batches))
        ds = F.coalesce(F.col("timestamp").cast("date").cast("string"), F.lit("none"))
        days = [
            day for (day,) in self._load(spark, paths).select(ds).distinct().collect()
        ]
        paths += [
            path for day, path in self._date_paths(old_state).items() if day in days
        ]
        df = self._load(spark, paths).withColumn("ds", ds)
        row_counts = dict(df.groupBy("ds").count().collect())
        output_df = _repartition_for_write(
            df, row_counts, _estimate_rows_per_file(df, file_bytes)
        )

        new_state = _CompactionState(
            old_state.number + 1,
            old_state.dates | dict.fromkeys(days, old_state.number + 1),
            old_state.merged_up_to | dict(map(_parse_batch_name, batches)),
        )
        output_dir = f"{self._merged}/{new_state.number}"
        for path in (
            output_dir,
            f"{output_dir}.json",
            *(f"{output_dir}/ds={day}" for day in days),
        ):
            folders.claim(spark, path)
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.save(
            output_dir, self.format, "overwrite", "ds", **MICROSECOND_TIMESTAMP_OPTIONS
        )
        folders.commit_text(
            spark, f"{output_dir}.json", json.dumps(new_state._asdict())
        )
        return new_state

    def _superseded(self, spark: SparkSession, state: _CompactionState) -> list[str]:
        batch_paths = self._partitions(spark, "batch")
        paths = [path for batch, path in batch_paths.items() if state.holds(batch)]
        active_paths = set(self._date_paths(state).values())
        active_versions = set(map(str, state.dates.values()))
        for name in folders.list_child_names(spark, self._merged):
            path = f"{self._merged}/{name}"
            if name in active_versions:
                date_paths = (
                    f"{path}/{child}"
                    for child in folders.list_child_names(spark, path, "ds=")
                )
                paths += [
                    date_path
                    for date_path in date_paths
                    if date_path not in active_paths
                ]
            elif int(name.partition(".")[0]) < state.number:
                paths.append(path)
        return paths

    def _state(self, spark: SparkSession) -> _CompactionState:
        names = folders.list_child_names(spark, self._merged)
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if not versions:
            return _CompactionState(0, {}, {})
        return _CompactionState(
            **json.loads(
                folders.read_text(spark, f"{self._merged}/{max(versions)}.json")
            )
        )

    def _date_paths(self, state: _CompactionState) -> dict[str, str]:
        return {
            day: f"{self._merged}/{version}/ds={day}"
            for day, version in state.dates.items()
        }

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.load(
            paths, self.format, to_ddl(self.fields), recursiveFileLookup=True
        )

    @property
    def _merged(self) -> str:
        return f"{self.path}/_merged"


def _parse_batch_name(batch: str) -> tuple[str, int]:
    """Return ``(stream_id, batch_id)``, or ``(batch, 0)`` for a non-streaming batch.

    A stream's batches arrive in order, so a single batch ID serves as its high-water mark.
    """
    match = _STREAM_BATCH_PATTERN.fullmatch(batch)
    return (match[1], int(match[2])) if match else (batch, 0)


def _estimate_rows_per_file(df: DataFrame, file_bytes: int) -> int:
    """Estimate how many rows fit in ``file_bytes`` from their current average size on disk."""
    file_stats_df = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    data_bytes = F.sum(F.col("file_size") - _FILE_OVERHEAD_BYTES)
    (avg_row_bytes,) = file_stats_df.agg(
        F.try_divide(data_bytes, F.sum("count"))
    ).first()
    return math.ceil(file_bytes / max(avg_row_bytes or 0, _MIN_ROW_BYTES))


def _repartition_for_write(
    df: DataFrame, row_counts: dict[str, int], rows_per_file: int
) -> DataFrame:
    """Repartition so that each date has one dedicated partition per output file."""
    file_counts = [math.ceil(count / rows_per_file) for count in row_counts.values()]
    offsets = list(accumulate(file_counts, initial=0))
    date_index = (
        F.array_position(
            F.lit(list(row_counts)).cast("array<string>"), F.col("ds")
        ).cast("int")
        - 1
    )
    # Hash a generated row ID rather than the values so that duplicate rows do not cause skew.
    salt = F.hash(F.monotonically_increasing_id())
    partition_id = F.get(F.lit(offsets), date_index) + F.pmod(
        salt, F.get(F.lit([*file_counts, 1]), date_index)
    )
    return (
        df.withColumn("task", partition_id)
        .repartitionById(offsets[-1] or 1, "task")
        .drop("task")
    )
