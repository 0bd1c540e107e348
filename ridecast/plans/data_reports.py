"""Data quality and profiling reports on trip files, trips and requests."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.plans.inputs import (
    complete_rows,
    load_feature_rows,
    load_served_model,
    read_zone_lookup,
)
from ridecast.reports import requests, routes, trip_files, trips
from ridecast.sources.tables import read_table


def infer_trip_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per trip file to show where unexpected text would change the schema."""
    return trip_files.infer_column_types(read_table(spark, data_dir, "trip_lines"))


def audit_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each trip file for malformed lines, duplicate records and trips outside its month."""
    return trip_files.audit_files(read_table(spark, data_dir, "trip_lines"))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holidays in every year the trips span, with their pickup counts."""
    return trips.count_holiday_pickups(read_table(spark, data_dir, "trips"))


def feature_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trips by the feature job's drop reason or, if retained, training eligibility."""
    return trips.count_trip_outcomes(
        read_table(spark, data_dir, "trips"), read_zone_lookup(spark, data_dir)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric features: missing values, range, mean, spread and duration correlation."""
    return trips.profile_columns(load_feature_rows(spark, data_dir))


def duration_cutoff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trips retained at each outlier cutoff to evaluate the 120-minute limit."""
    return trips.profile_cutoffs(read_table(spark, data_dir, "trips"))


def busy_day_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find busy days by comparing daily trip counts with the same weekday in nearby weeks."""
    return trips.detect_busy_days(load_feature_rows(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail duration quantiles per borough pair and pickup hour."""
    return routes.compute_duration_quantiles(load_feature_rows(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone-to-zone routes that account for at least 0.1% of trips."""
    return routes.find_frequent_routes(load_feature_rows(spark, data_dir))


def route_baseline_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median duration of similar trips per request, as a model fallback and baseline."""
    requests_df = read_table(spark, data_dir, "ride_requests")
    return routes.compute_baseline_estimates(
        requests_df, load_feature_rows(spark, data_dir)
    )


def clip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration bounds per borough pair using iterative three-sigma clipping."""
    trips_df = read_table(spark, data_dir, "trips")
    return routes.compute_duration_bounds(trips_df, read_zone_lookup(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone-to-zone travel times, using multi-leg paths where direct trips are too few."""
    return routes.compute_travel_times(load_feature_rows(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown, out-of-range or inconsistent values in stored requests."""
    requests_df = read_table(spark, data_dir, "ride_requests")
    return requests.find_validation_errors(
        requests_df, load_served_model(spark, data_dir)
    )


def form_field_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report form fields that silently parse to null and the most common offending text."""
    return requests.summarise_field_failures(read_table(spark, data_dir, "form_posts"))


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of each request input from the training data."""
    requests_df = read_table(spark, data_dir, "ride_requests")
    return requests.compute_input_drift(requests_df, complete_rows(spark, data_dir))


def approx_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct input combinations to size a prediction cache."""
    return requests.estimate_distinct_inputs(
        read_table(spark, data_dir, "ride_requests")
    )
