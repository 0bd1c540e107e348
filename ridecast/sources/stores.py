"""Output tables with idempotent writes: retrying after a failure does not duplicate rows."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.times import midnight
from ridecast.operators.joins import broadcast_if_small
from ridecast.schemas import Fields, to_ddl
from ridecast.sources import folders
from ridecast.sources.workspace import materialize

FILE_FORMATS = ("parquet", "orc", "json")

# Inclusive (start, end) date ranges.
DateRanges = Sequence[tuple[date, date]]

_OUTDATED_MARKER = "_OUTDATED"
_SNAPSHOT, _SNAPSHOT_FOLDERS = "_SNAPSHOT_", 3
# The JSON writer would otherwise truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class FileTable:
    """A table in one of ``FILE_FORMATS``. Unknown fields are ignored and missing ones are null."""

    path: str
    fields: Fields
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame before the first write."""
        paths = [self.path] if folders.exists(spark, self.path) else []
        return spark.read.load(paths, self.format, to_ddl(self.fields)).select(
            *self.fields
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        df.select(*self.fields).write.save(
            self.path, self.format, "overwrite", **MICROSECOND_TIMESTAMP_OPTIONS
        )

    def _require(self, spark: SparkSession) -> None:
        """Raise if the table is missing, so a wrong path is not mistaken for a day with no data."""
        if not folders.exists(spark, self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")

    def _partitions(self, spark: SparkSession, partition_col: str) -> dict[str, str]:
        """Map each partition value, as a string, to its path."""
        prefix = f"{partition_col}="
        names = folders.list_child_names(spark, self.path, prefix)
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}" for name in names
        }

    def _read_partitions(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        options = {"basePath": self.path} if paths else {}
        return spark.read.load(
            paths, self.format, to_ddl(self.fields), **options
        ).select(*self.fields)

    def _swap_partitions(self, df: DataFrame, *partition_cols: str) -> None:
        """Replace the partitions present in ``df`` using dynamic partition overwrite."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_cols
        )
        writer.save(
            self.path, self.format, "overwrite", **MICROSECOND_TIMESTAMP_OPTIONS
        )


class SnapshotTable(FileTable):
    """A small, frequently overwritten table whose readers always see a complete snapshot.

    Writes rotate through a few directories; the one whose marker file has the highest version is
    current. Files that a reader has already listed therefore survive the next overwrite.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first write."""
        version = self._current(spark)
        paths = [self._folder(version)] if version else []
        return spark.read.load(paths, self.format, to_ddl(self.fields))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        version = self._current(df.sparkSession) + 1
        FileTable(self._folder(version), self.fields, self.format).replace(df)
        folders.touch(df.sparkSession, f"{self._folder(version)}/{_SNAPSHOT}{version}")

    def _current(self, spark: SparkSession) -> int:
        paths = (self._folder(slot) for slot in range(_SNAPSHOT_FOLDERS))
        markers = (
            name
            for path in paths
            for name in folders.list_child_names(spark, path, _SNAPSHOT)
        )
        return max(
            (int(marker.removeprefix(_SNAPSHOT)) for marker in markers), default=0
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version % _SNAPSHOT_FOLDERS}"


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(FileTable):
    """A table partitioned by a string ``column``. Writes touch only the affected partitions.

    The column may have high cardinality, so its values are never collected to the driver.
    Directories are named ``part=of-VALUE`` because Spark puts empty strings in the null partition.
    """

    column: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame before the first write."""
        return self._read_with_parts(spark).drop("part")

    def put(self, df: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite the partitions in ``partitions_df``, clearing those with no rows in ``df``."""
        # Dynamic overwrite skips partitions with no rows, so clear those with a placeholder row.
        non_empty_df = df.select(self.column).distinct()
        empty_df = (
            partitions_df.select(self.column)
            .distinct()
            .join(non_empty_df, self.column, "left_anti")
        )
        placeholders_df = empty_df.withColumn("is_blank", F.lit(True))
        output_df = df.select(*self.fields).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        self._swap_partitions(self._with_part(output_df), "part")

    def upsert(self, df: DataFrame, key: str) -> DataFrame:
        """Upsert rows by ``key``, rewriting only the affected partitions.

        Keys must be unique in ``df`` and must never move between partitions. The input is
        materialized once, and the materialized DataFrame is returned.
        """
        materialized_df = materialize(df)
        updates_df = self._with_part(materialized_df.select(*self.fields))
        partitions_df = broadcast_if_small(
            materialize(updates_df.select("part").distinct())
        )
        existing_df = self._read_with_parts(df.sparkSession).join(
            partitions_df, "part", "left_semi"
        )
        merged_df = existing_df.join(updates_df, key, "left_anti").unionByName(
            updates_df
        )
        self._swap_partitions(merged_df.hint("rebalance", "part"), "part")
        return materialized_df

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.concat(F.lit("of-"), self.column))

    def _read_with_parts(self, spark: SparkSession) -> DataFrame:
        fields = {**self.fields, "is_blank": "boolean", "part": "string"}
        df = FileTable(self.path, fields, self.format).read(spark)
        return df.filter("is_blank IS NULL").drop("is_blank")


class DailyTable(FileTable):
    """A table partitioned by date ``ds``. Dates written with no rows still get a directory."""

    def __init__(self, path: str, fields: Fields, format: str = "parquet"):
        super().__init__(path, {"ds": "date", **fields}, format)

    def read_days(self, spark: SparkSession, days: Collection[date]) -> DataFrame:
        """Read the given date partitions, raising ``FileNotFoundError`` if any is missing."""
        partitions = self._partitions(spark, "ds")
        if missing_days := [str(day) for day in days if str(day) not in partitions]:
            raise FileNotFoundError(
                f"{self.path} has no folder for {', '.join(missing_days)}"
            )
        return self._read_partitions(spark, [partitions[str(day)] for day in days])

    def read_present(self, spark: SparkSession, days: Collection[date]) -> DataFrame:
        """Read the given date partitions, skipping any that are missing."""
        partitions = self._partitions(spark, "ds")
        paths = [partitions[day] for day in map(str, days) if day in partitions]
        return self._read_partitions(spark, paths)

    def put(self, df: DataFrame, partition_dates: Collection[date]) -> None:
        """Overwrite the given date partitions. New partitions are committed earliest first."""
        partitions = self._partitions(df.sparkSession, "ds")
        days = sorted({str(day) for day in partition_dates})
        if existing_days := [day for day in days if day in partitions]:
            self._replace_days(
                df.filter(F.col("ds").isin(existing_days)),
                [partitions[day] for day in existing_days],
            )
        if new_days := [day for day in days if day not in partitions]:
            self._add_in_order(df.filter(F.col("ds").isin(new_days)), new_days)

    def add(self, df: DataFrame, days: Collection[date]) -> None:
        """Append rows whose ``request_id`` is new to these dates, leaving existing files intact."""
        existing_df = self.read_present(df.sparkSession, days)
        new_df = df.join(existing_df, "request_id", "left_anti").select(*self.fields)
        writer = new_df.hint("rebalance", "ds").write
        writer.save(
            self.path, self.format, "append", "ds", **MICROSECOND_TIMESTAMP_OPTIONS
        )

    def upsert(self, df: DataFrame, key: str) -> None:
        """Upsert rows by ``key``, rewriting only the affected date partitions.

        Keys must be unique in ``df`` and must never move between dates.
        """
        updates_df = materialize(df.select(*self.fields))
        if days := collect_distinct_dates(updates_df):
            existing_df = self.read_present(df.sparkSession, days)
            merged_df = existing_df.join(updates_df, key, "left_anti").unionByName(
                updates_df
            )
            self._swap_partitions(merged_df.hint("rebalance", "ds"), "ds")

    def _replace_days(self, df: DataFrame, paths: list[str]) -> None:
        spark = df.sparkSession
        df = df.select(*self.fields)
        # Dynamic overwrite skips partitions with no rows. Any that still have the marker afterwards
        # were skipped and must be cleared. Using markers avoids evaluating the DataFrame twice.
        for path in paths:
            folders.touch(spark, f"{path}/{_OUTDATED_MARKER}")
        self._swap_partitions(df, "ds")
        for path in paths:
            if folders.exists(spark, f"{path}/{_OUTDATED_MARKER}"):
                df.drop("ds").limit(0).write.save(path, self.format, "overwrite")

    def _add_in_order(self, df: DataFrame, days: list[str]) -> None:
        """Stage partitions and move them into place in order, as Spark commits in any order."""
        spark = df.sparkSession
        staging_dir = f"{self.path}/_pending/{days[0]}"
        writer = df.select(*self.fields).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.save(
            staging_dir, self.format, "overwrite", "ds", **MICROSECOND_TIMESTAMP_OPTIONS
        )
        for name in (f"ds={day}" for day in days):
            if not folders.exists(spark, f"{staging_dir}/{name}"):
                folders.make_folder(spark, f"{staging_dir}/{name}")
            folders.move(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")


class AppendTable(FileTable):
    """An append-only table of named batches. Files are immutable, so it can be read as a stream."""

    def append(self, df: DataFrame, batch: str, may_be_retry: bool = True) -> None:
        """Stage the batch and commit it with a single rename, unless it already exists."""
        spark = df.sparkSession
        target_dir = self._batch_path(batch)
        staging_dir = f"{self.path}/_pending/{batch}"
        if not (may_be_retry and folders.exists(spark, target_dir)):
            FileTable(staging_dir, self.fields, self.format).replace(df)
            folders.move(spark, staging_dir, target_dir)

    def read_spans(self, spark: SparkSession, date_ranges: DateRanges) -> DataFrame:
        """Read rows whose ``timestamp`` is in any of the date ranges, adding its date as ``ds``."""
        self._require(spark)
        return _filter_by_date_ranges(self.read(spark), date_ranges)

    def _batch_path(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"


class DatedAppendTable(FileTable):
    """A table appended to in named batches and partitioned by the date of ``timestamp``.

    Partition pruning keeps the cost of reading one date independent of the table's total size.
    """

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the batch, overwriting any complete or partial earlier write of it."""
        batch_df = df.select(
            *self.fields,
            F.col("timestamp").cast("date").alias("ds"),
            F.lit(batch).alias("batch"),
        )
        self._swap_partitions(batch_df.hint("rebalance", "ds"), "ds", "batch")

    def read_spans(self, spark: SparkSession, date_ranges: DateRanges) -> DataFrame:
        """Read rows whose ``timestamp`` is in any of the date ranges, adding its date as ``ds``."""
        self._require(spark)
        partitions = self._partitions(spark, "ds")
        paths = [
            path
            for day, path in partitions.items()
            if any(str(start) <= day <= str(end) for start, end in date_ranges)
        ]
        return _filter_by_date_ranges(self._read_partitions(spark, paths), date_ranges)


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through a Spark connector (e.g. a document store), identified by options.

    Retries skip rows written by an earlier attempt. Duplicates from Spark re-running an individual
    task can only be prevented by the connector, by upserting on a key.
    """

    format: str
    fields: Fields
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Unknown fields are ignored and missing ones are null."""
        return self._load(spark, self.fields)

    def read_spans(self, spark: SparkSession, date_ranges: DateRanges) -> DataFrame:
        """Read rows whose ``timestamp`` is in any of the date ranges, adding its date as ``ds``."""
        return _filter_by_date_ranges(self.read(spark), date_ranges)

    def read_present(self, spark: SparkSession, days: Collection[date]) -> DataFrame:
        """Read rows whose ``ds`` is one of the given dates."""
        return self.read(spark).filter(F.col("ds").isin(*days))

    def append(self, df: DataFrame, batch: str, may_be_retry: bool = True) -> None:
        """Append a batch's unwritten rows, tagged with a ``batch`` field that should be indexed."""
        df = df.select(*self.fields, F.lit(batch).alias("batch"))
        if may_be_retry:
            existing_df = self._load(
                df.sparkSession, {**self.fields, "batch": "string"}
            )
            if not (
                written_df := existing_df.filter(F.col("batch") == batch)
            ).isEmpty():
                df = materialize(df.exceptAll(written_df))
        self._save(df)

    def put(self, df: DataFrame, partition_dates: Collection[date]) -> None:
        """Insert rows whose ``request_id`` is not yet stored for their date, in date order."""
        for date_filter in (F.col("ds") == day for day in sorted(partition_dates)):
            existing_df = self.read(df.sparkSession).filter(date_filter)
            new_df = df.filter(date_filter).join(existing_df, "request_id", "left_anti")
            self._save(materialize(new_df.select(*self.fields)))

    add = put

    def upsert(self, df: DataFrame, key: str) -> None:
        """Raise ``ValueError``, since Spark has no generic way to upsert through a connector."""
        raise ValueError(
            f"cannot replace rows in {self.format}; use {', '.join(FILE_FORMATS)}"
        )

    def _load(self, spark: SparkSession, fields: Fields) -> DataFrame:
        return spark.read.load(
            format=self.format, schema=to_ddl(fields), **self.options
        )

    def _save(self, df: DataFrame) -> None:
        df.write.save(format=self.format, mode="append", **self.options)


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Return the distinct ``ds`` values in ascending order."""
    return sorted(day for (day,) in df.select("ds").distinct().collect())


def _filter_by_date_ranges(df: DataFrame, date_ranges: DateRanges) -> DataFrame:
    """Keep rows within the date ranges and add ``ds``.

    Filtering on the raw timestamp rather than its date lets the source use statistics to skip data.
    """
    timestamp = F.col("timestamp")
    predicates = (
        (timestamp >= midnight(start)) & (timestamp < midnight(end) + timedelta(days=1))
        for start, end in date_ranges
    )
    filtered_df = df.filter(reduce(operator.or_, predicates, F.lit(False)))
    return filtered_df.withColumn("ds", timestamp.cast("date"))
