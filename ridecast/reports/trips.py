"""Profiles of the trip data before training and of the feature job's filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.holidays import is_holiday
from ridecast.functions.inputs import is_finite, is_missing
from ridecast.operators.features import DEFAULT_RULES, ZoneLookup, with_duration
from ridecast.operators.ranks import with_running_totals
from ridecast.schemas import NUMERIC_INPUTS, PICKUP
from ridecast.sources.workspace import materialize


def count_holiday_pickups(trips: DataFrame) -> DataFrame:
    """Count pickups on every holiday in the years that the trips span."""
    day = F.col("holiday_date")
    daily_pickups = materialize(
        trips.groupBy(F.col(PICKUP).cast("date").alias("holiday_date")).agg(
            F.count("*").alias("pickups")
        )
    )
    years = daily_pickups.agg(
        F.sequence(F.year(F.min(day)), F.year(F.max(day))).alias("years")
    )
    dates = (
        years.selectExpr("explode(years) AS year")
        .selectExpr(
            "year",
            "explode(sequence(0, dayofyear(make_date(year, 12, 31)) - 1)) AS days",
        )
        .selectExpr("date_add(make_date(year, 1, 1), days) AS holiday_date")
    )
    return (
        dates.filter(is_holiday(day))
        .join(daily_pickups, "holiday_date", "left")
        .selectExpr(
            "holiday_date", "1 AS is_holiday", "coalesce(pickups, 0) AS pickups"
        )
    )


def count_trip_outcomes(
    trips: DataFrame, lookup: ZoneLookup, max_minutes: float = DEFAULT_RULES.max_minutes
) -> DataFrame:
    """Count, per source file, the trips dropped for each reason and those that reach training."""
    duration = F.col("duration")
    is_incomplete = (
        is_missing("puborough")
        | is_missing("doborough")
        | is_missing("passenger_count")
        | is_missing("trip_distance")
    )
    outcome = (
        F.when(duration.isNull(), "no_duration")
        .when(duration >= max_minutes, "too_long")
        .when(F.isnull("pu_listed"), "no_pickup_zone")
        .when(F.isnull("do_listed"), "no_dropoff_zone")
        .when(is_incomplete, "incomplete")
        .when(duration <= 0, "not_positive")
        .otherwise("clean")
    )
    counts = (
        lookup.join(with_duration(trips), "left")
        .groupBy("source_file", outcome.alias("outcome"))
        .agg(F.count("*").alias("trips"))
    )
    file_total = F.sum("trips").over(Window.partitionBy("source_file"))
    return counts.withColumn("share", F.col("trips") / file_total)


def profile_columns(features: DataFrame) -> DataFrame:
    """Profile numeric columns: missing count, range, mean, stddev and correlation with duration."""
    profiles = F.array(*map(_build_column_stats, ("duration", *NUMERIC_INPUTS)))
    return features.agg(profiles.alias("columns")).select(F.inline("columns"))


def _build_column_stats(name: str) -> Column:
    raw_value = F.col(name).cast("double")
    value, duration = (
        F.when(is_finite(raw_value), col) for col in (raw_value, F.col("duration"))
    )
    both_vary = (F.min(value) < F.max(value)) & (F.min(duration) < F.max(duration))
    # Avoid corr: Spark evaluates it before any enclosing guard, and it fails on a constant column.
    stddev_product = F.stddev_pop(value) * F.stddev_pop(duration)
    correlation = F.try_divide(F.covar_pop(value, duration), stddev_product)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(value).alias("present"),
        (F.count("*") - F.count(value)).alias("missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.when(both_vary, correlation).alias("corr_duration"),
    )


def profile_cutoffs(trips: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Compute the count and mean duration of trips retained at each candidate outlier cutoff."""
    cutoff = (F.floor(F.col("seconds") / (60 * step_minutes)) + 1) * step_minutes
    bins = (
        with_duration(trips)
        .groupBy(cutoff.alias("cutoff"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.col("seconds").cast("double")).alias("seconds"),
        )
    )
    non_null_bins = materialize(bins).filter("cutoff IS NOT NULL")
    return with_running_totals(
        non_null_bins, [], "cutoff", ["trips", "seconds"]
    ).selectExpr(
        "cutoff",
        "trips",
        "trips_so_far AS kept",
        "trips_so_far / trips_total AS kept_share",
        "seconds_so_far / 60 / trips_so_far AS kept_mean",
    )


def detect_busy_days(
    features: DataFrame, weeks: int = 4, min_peers: int = 3, min_ratio: float = 1.5
) -> DataFrame:
    """Compare each date with its peers: the same weekday in nearby weeks, excluding holidays.

    A non-holiday with far more trips than its peer median is a candidate for the holiday calendar.
    """
    daily_stats = features.groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.avg("duration").alias("mean_duration"),
        F.max("is_holiday").alias("is_holiday"),
    )
    exploded = daily_stats.selectExpr(
        "*", f"explode(sequence({-7 * weeks}, {7 * weeks}, 7)) AS days_away"
    )
    is_same_date = F.col("days_away") == 0
    peer_trips = F.when(~is_same_date & (F.col("is_holiday") == 0), F.col("trips"))
    with_peers = exploded.groupBy(
        F.date_add("pickup_date", "days_away").alias("pickup_date")
    ).agg(
        *(
            F.max(F.when(is_same_date, F.col(name))).alias(name)
            for name in daily_stats.columns[1:]
        ),
        F.median(peer_trips).alias("usual_trips"),
        F.count(peer_trips).alias("peers"),
    )
    is_candidate = (
        (F.col("is_holiday") == 0)
        & (F.col("peers") >= min_peers)
        & (F.col("trips") >= min_ratio * F.col("usual_trips"))
    )
    return (
        with_peers.filter("trips IS NOT NULL")
        .withColumn("candidate", is_candidate)
        .drop("peers")
    )
