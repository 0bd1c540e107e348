"""Jobs that build and incrementally update the feature tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    ZoneLookup,
    build_features,
)
from ridecast.schemas import FEATURES, RIDE_FIELDS, TRIP_RECORD, ZONES
from ridecast.session import run_concurrently
from ridecast.sources import folders, headed_files, trip_files, zone_file
from ridecast.sources.layout import Layout
from ridecast.sources.tables import read_parquet
from ridecast.sources.workspace import materialize, write_table


def parse_trip_files(
    spark: SparkSession, layout: Layout, fields: Iterable[str] = tuple(TRIP_RECORD)
) -> DataFrame:
    """Parse the trip CSV files into a table of valid records (with ``fields``) and malformed lines.

    The input is scanned once. A single write, partitioned by parse status, stores the typed records
    and quarantines each malformed line with its file name and raw text.
    """
    lines_df = trip_files.read_lines(spark, layout.trip_files)
    parsed_df = trip_files.select_records_and_bad_lines(lines_df, fields)
    return write_table(parsed_df, layout.parsed_lines, "status")


def validate_zone_file(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return the zone file's valid zones and quarantine other lines, partitioned by status."""
    parsed_df = zone_file.parse_lines(zone_file.read_lines(spark, layout.zone_file))
    return zone_file.select_valid_zones(
        write_table(parsed_df, layout.parsed_zone_lines, "status")
    )


def read_rejected_zone_lines(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the malformed lines and conflicting ids from the latest zone file validation."""
    return zone_file.select_rejected_lines(spark.read.parquet(layout.parsed_zone_lines))


def load_zone_file(spark: SparkSession, layout: Layout) -> DataFrame:
    """Overwrite the zone lookup table with the valid zones from the zone file."""
    return write_table(validate_zone_file(spark, layout), layout.zones)


def read_zones(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the current zone lookup table."""
    return read_parquet(spark, layout.zones, ZONES)


def features_from_files(
    spark: SparkSession, layout: Layout, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the feature table from the trip CSV files and return the written table.

    If a table already exists and the files yield no rows, raise and leave it unchanged.
    """
    lookup, trips_df = run_concurrently(
        spark,
        lambda: ZoneLookup(load_zone_file(spark, layout)),
        lambda: trip_files.select_valid_records(
            parse_trip_files(spark, layout, RIDE_FIELDS)
        ),
    )
    features_df = build_features(trips_df, lookup, rules).select(*FEATURES)
    if folders.exists(spark, _success_marker_path(layout)):
        _require_non_empty(features_df, layout)
    return _overwrite_features(features_df, layout)


def features_by_header(
    spark: SparkSession, layout: Layout, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the feature table from CSV files, resolving columns from each file's header.

    Malformed records and files with an invalid header are quarantined with the rejection reason.
    If no feature rows are produced, raise and leave any existing table unchanged.
    """
    lines_df = headed_files.read_lines(spark, layout.trip_files)
    lookup, headers_df = run_concurrently(
        spark,
        lambda: ZoneLookup(load_zone_file(spark, layout)),
        lambda: materialize(headed_files.read_headers(lines_df)),
    )
    parsed_df = headed_files.parse_lines(lines_df, headers_df)
    _, written_df = run_concurrently(
        spark,
        lambda: write_table(
            headed_files.unusable_files(headers_df), layout.unusable_files
        ),
        lambda: write_table(parsed_df, layout.parsed_lines, "status"),
    )
    features_df = build_features(
        trip_files.select_valid_records(written_df), lookup, rules
    )
    _require_non_empty(features_df, layout)
    return _overwrite_features(features_df.select("file_name", *FEATURES), layout)


def rebuild_feature_table(
    trips_df: DataFrame,
    zones_df: DataFrame,
    layout: Layout,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the feature table from typed trips, keeping ``trip_id``; return the written table."""
    features_df = build_features(trips_df, ZoneLookup(zones_df), rules)
    return _overwrite_features(features_df.select("trip_id", *FEATURES), layout)


def read_features(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the feature table, raising if its last write did not complete."""
    if not folders.exists(spark, _success_marker_path(layout)):
        raise FileNotFoundError(
            f"there is no completely written table at {layout.features}"
        )
    return spark.read.parquet(layout.features)


def refresh_file_features(
    trips_df: DataFrame,
    zones_df: DataFrame,
    layout: Layout,
    rules: FeatureRules = DEFAULT_RULES,
) -> None:
    """Overwrite feature rows only for the source files present in ``trips_df``.

    The input arrives grouped by file, so each task writes to few partitions without a shuffle.
    """
    layout.file_features.put(
        build_features(trips_df, ZoneLookup(zones_df), rules), trips_df
    )


def compute_file_month_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """Compute control totals for the refreshed feature table by source file and pickup month."""
    month = F.trunc("pickup_date", "month").alias("pickup_month")
    seconds = F.rint(F.col("duration") * 60).cast("bigint")
    grouped = layout.file_features.read(spark).groupBy("source_file", month)
    return grouped.agg(
        F.count("*").alias("trips"), F.sum(seconds).alias("total_seconds")
    )


def upsert_zones(
    trips_df: DataFrame, layout: Layout, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Merge the zone file into the current lookup table and upsert the affected feature rows.

    Missing or rejected ids keep their existing row. The lookup is overwritten last, so a retry after
    a partial failure detects the same changes. Returns the changed rows with their ``action``.
    """
    spark = trips_df.sparkSession
    current_zones_df = read_zones(spark, layout)
    updates_df = validate_zone_file(spark, layout)
    merged_zones_df = materialize(
        current_zones_df.join(updates_df, "locationid", "left_anti").unionByName(
            updates_df
        )
    )

    boroughs = F.array("puborough", "doborough")
    both_zones_matched = F.col("pu_listed") & F.col("do_listed")
    joined_df = ZoneLookup(current_zones_df).join(trips_df, "left")
    before_df = joined_df.select(
        *trips_df.columns, F.when(both_zones_matched, boroughs).alias("before")
    )
    after_df = build_features(before_df, ZoneLookup(merged_zones_df), rules)
    changed_df = after_df.filter(~F.col("before").eqNullSafe(boroughs)).select(
        *layout.file_features.fields,
        F.when(F.isnull("before"), "insert").otherwise("update").alias("action"),
    )
    upserted_df = layout.file_features.upsert(changed_df, "trip_id")
    write_table(merged_zones_df, layout.zones)
    return upserted_df


def _require_non_empty(features_df: DataFrame, layout: Layout) -> None:
    if features_df.isEmpty():
        raise ValueError(
            f"the trip files give no feature rows; see {layout.parsed_lines}"
        )


def _overwrite_features(features_df: DataFrame, layout: Layout) -> DataFrame:
    written_df = write_table(features_df, layout.features)
    folders.touch(features_df.sparkSession, _success_marker_path(layout))
    return written_df


def _success_marker_path(layout: Layout) -> str:
    return f"{layout.features}/_SUCCESS"
