"""Input loading and staging helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.models.forest import Forest
from ridecast.models.store import ModelStore
from ridecast.operators.features import ZoneLookup, filter_training_rows, build_features
from ridecast.schemas import REQUEST_ARRIVALS, REQUESTS
from ridecast.sources.layout import Layout
from ridecast.sources.stores import AppendTable, FileTable
from ridecast.sources.tables import read_table, table_path
from ridecast.sources.topics import EARLIEST, FolderTopic
from ridecast.sources.trip_files import unpack_lines
from ridecast.sources.workspace import new_work_folder


def read_zone_lookup(spark: SparkSession, data_dir: str) -> ZoneLookup:
    """Read and validate the current zone lookup."""
    return ZoneLookup(read_table(spark, data_dir, "zones"))


def load_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature rows from the trips table, retaining the source columns."""
    return build_features(
        read_table(spark, data_dir, "trips"), read_zone_lookup(spark, data_dir)
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that have all nine model inputs."""
    return filter_training_rows(load_feature_rows(spark, data_dir))


def load_served_model(spark: SparkSession, data_dir: str) -> Forest:
    """Load the latest saved model."""
    return ModelStore(spark, data_dir).load()


def open_request_store(data_dir: str) -> AppendTable:
    """Open the data directory's ``ride_requests`` table as a request store."""
    return AppendTable(table_path(data_dir, "ride_requests"), REQUESTS)


def open_request_topic(data_dir: str) -> FolderTopic:
    """Open the data directory's request topic, starting from the earliest message."""
    return FolderTopic(table_path(data_dir, "request_messages"), start=EARLIEST)


def create_layout(spark: SparkSession, **overrides) -> Layout:
    """Create a layout with an empty base directory for a single run."""
    return Layout(new_work_folder(spark, "run"), **overrides)


def create_serving_layout(spark: SparkSession, data_dir: str) -> Layout:
    """Create a new layout that uses the data directory's models and request store."""
    return create_layout(
        spark,
        models=data_dir,
        request_store=open_request_store(data_dir),
        request_arrivals=FileTable(
            table_path(data_dir, "request_arrivals"), REQUEST_ARRIVALS
        ),
    )


def stage_trip_files(spark: SparkSession, data_dir: str, layout: Layout) -> None:
    """Stage the archived trip CSV files at the jobs' input path."""
    unpack_lines(read_table(spark, data_dir, "trip_lines"), layout.trip_files)


def stage_zone_file(spark: SparkSession, data_dir: str, layout: Layout) -> None:
    """Stage the archived zone CSV file at the jobs' input path."""
    read_table(spark, data_dir, "zone_lines").select("line").write.text(
        layout.zone_file
    )
