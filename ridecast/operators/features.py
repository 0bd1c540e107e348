"""Derive ride duration and the nine model inputs from meter records.

If the zone lookup is small enough to broadcast, this runs in a single pass without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.holidays import is_holiday
from ridecast.functions.inputs import has_all_inputs
from ridecast.functions.times import seconds_between
from ridecast.operators.joins import broadcast_if_small, estimate_row_bytes
from ridecast.schemas import DROPOFF, PICKUP


@dataclass(frozen=True)
class FeatureRules:
    """Valid duration bounds and the years in which holidays are flagged (``None`` for all).

    There is no lower bound on duration unless ``min_minutes`` is set.
    """

    max_minutes: float = 120
    min_minutes: float | None = None
    holiday_years: tuple[int, int] | None = (2018, 2018)

    def keeps(self, duration: Column) -> Column:
        """Check that a duration is within bounds (lower inclusive, upper exclusive)."""
        below_max = duration < self.max_minutes
        return (
            below_max
            if self.min_minutes is None
            else below_max & (duration >= self.min_minutes)
        )


DEFAULT_RULES = FeatureRules()


class ZoneLookup:
    """Zone-to-borough lookup, validated once for unique keys so joins cannot duplicate trips."""

    def __init__(self, zones: DataFrame):
        boroughs = zones.select("locationid", "borough")
        grouped = boroughs.groupBy("locationid")
        stats = grouped.agg(
            F.count("*").alias("copies"), F.sum(estimate_row_bytes()).alias("size")
        )
        duplicate_id, size_bytes = stats.selectExpr(
            "min(locationid) FILTER (WHERE copies > 1)", "coalesce(sum(size), 0)"
        ).first()
        if duplicate_id is not None:
            raise ValueError(
                f"the zone lookup lists locationid {duplicate_id} more than once"
            )
        self._boroughs = broadcast_if_small(boroughs, size_bytes)

    def join(self, trips: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``puborough`` and ``doborough``.

        A left join keeps trips with unmatched zones, leaving ``pu_listed`` or ``do_listed`` null.
        """
        for prefix in ("pu", "do"):
            boroughs = self._boroughs.selectExpr(
                f"locationid AS {prefix}locationid",
                f"borough AS {prefix}borough",
                f"true AS {prefix}_listed",
            )
            trips = trips.join(boroughs, f"{prefix}locationid", how)
        return trips if how == "left" else trips.drop("pu_listed", "do_listed")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add the ride's elapsed time in whole ``seconds`` and as ``duration`` in minutes."""
    with_seconds = trips.withColumn(
        "seconds", seconds_between(F.col(PICKUP), F.col(DROPOFF))
    )
    return with_seconds.withColumn("duration", F.col("seconds") / 60)


def with_pickup_inputs(
    trips: DataFrame, lookup: ZoneLookup, holiday_years: tuple[int, int] | None = None
) -> DataFrame:
    """Filter to trips with a pickup time and two known zones, and add time and borough features."""
    pickup = F.col(PICKUP)
    pickup_date = F.col("pickup_date")
    enriched = lookup.join(trips.filter(pickup.isNotNull())).withColumns(
        {
            "pickup_date": pickup.cast("date"),
            "change_borough": (F.col("puborough") != F.col("doborough")).cast("int"),
        }
    )
    time_cols = {
        "day_of_week": F.dayofweek(pickup_date),
        "pickup_time": F.hour(pickup),
        "month": F.month(pickup_date),
        "is_holiday": is_holiday(pickup_date, holiday_years).cast("int"),
    }
    # These are never null. Coalesce marks them non-nullable so null checks do not recompute them.
    return enriched.withColumns(
        {name: F.coalesce(col, F.lit(0)) for name, col in time_cols.items()}
    )


def build_features(
    trips: DataFrame, lookup: ZoneLookup, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to trips with a valid duration and known zones, adding duration and model inputs.

    Source columns are preserved; column pruning skips any that the caller does not select.
    """
    valid_trips = with_duration(trips).filter(rules.keeps(F.col("duration")))
    return with_pickup_inputs(valid_trips, lookup, rules.holiday_years)


def filter_training_rows(features: DataFrame) -> DataFrame:
    """Return the feature rows that have all inputs required for training."""
    return features.filter(has_all_inputs())
