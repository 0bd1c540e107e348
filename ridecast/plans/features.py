"""Queries that build the feature table from raw files and typed trips."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.jobs import features
from ridecast.plans.inputs import stage_trip_files, stage_zone_file, create_layout
from ridecast.sources import headed_files, trip_files
from ridecast.sources.tables import read_table
from ridecast.sources.workspace import write_table


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trip CSV files into valid typed records, quarantining malformed lines."""
    layout = create_layout(spark)
    stage_trip_files(spark, data_dir, layout)
    return trip_files.select_valid_records(features.parse_trip_files(spark, layout))


def set_aside_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined from the trip CSV files, to report to the fleet."""
    layout = create_layout(spark)
    stage_trip_files(spark, data_dir, layout)
    return trip_files.select_bad_lines(
        features.parse_trip_files(spark, layout, fields=())
    )


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone CSV file, deduplicated by ID to prevent fan-out when joining to trips."""
    layout = create_layout(spark)
    stage_zone_file(spark, data_dir, layout)
    return features.load_zone_file(spark, layout)


def process_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the trip and zone CSV files."""
    layout = create_layout(spark)
    stage_trip_files(spark, data_dir, layout)
    stage_zone_file(spark, data_dir, layout)
    return features.features_from_files(spark, layout)


def process_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from trip CSV files of varying schemas, using each file's header."""
    layout = create_layout(spark)
    headed_files.unpack_lines(
        read_table(spark, data_dir, "trip_lines"), layout.trip_files
    )
    stage_zone_file(spark, data_dir, layout)
    return features.features_by_header(spark, layout)


def build_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table (duration and the nine model inputs) from typed trips."""
    trips_df = read_table(spark, data_dir, "trips")
    zones_df = read_table(spark, data_dir, "zones")
    return features.rebuild_feature_table(trips_df, zones_df, create_layout(spark))


def apply_zone_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone CSV file into the lookup and return the inserted or updated feature rows."""
    layout = create_layout(spark)
    trips_df = read_table(spark, data_dir, "trips")
    zones_df = write_table(read_table(spark, data_dir, "zones"), layout.zones)
    features.refresh_file_features(trips_df, zones_df, layout)
    stage_zone_file(spark, data_dir, layout)
    changes_df = features.upsert_zones(trips_df, layout)
    return changes_df.select(
        "trip_id", "action", "puborough", "doborough", "change_borough"
    )
