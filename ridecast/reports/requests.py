"""Reports on form posts and ride requests: validation errors, cardinality and input drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.inputs import is_finite, is_missing
from ridecast.functions.text import parse_form_field
from ridecast.functions.times import week_start
from ridecast.models.forest import Forest
from ridecast.operators.binning import count_input_values
from ridecast.operators.forms import ENDPOINTS
from ridecast.schemas import BOROUGH_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS
from ridecast.sources.workspace import materialize

# Inclusive (min, max) for each input that is bounded on both sides.
VALID_RANGES = {
    "change_borough": (0, 1),
    "day_of_week": (1, 7),
    "pickup_time": (0, 23),
    "month": (1, 12),
    "is_holiday": (0, 1),
}

DRIFT_MAX_MILES = 20
DRIFT_MIN_SHARE = 0.0001


def find_validation_errors(requests: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per request and invalid input, flagging errors that block scoring."""
    errors = requests.select(
        "request_id",
        *(_classify_input_error(name, forest).alias(name) for name in MODEL_INPUTS)
    )
    return (
        errors.unpivot("request_id", list(MODEL_INPUTS), "input_name", "problem")
        .filter("problem IS NOT NULL")
        .withColumn("blocks_scoring", F.col("problem").isin("missing", "unknown_label"))
    )


def _classify_input_error(name: str, forest: Forest) -> Column:
    value = F.col(name)
    error_type = F.when(is_missing(name), "missing")
    if name in BOROUGH_INPUTS:
        return error_type.when(~forest.knows(name), "unknown_label")
    if name not in VALID_RANGES:
        return error_type.when(
            (value < 0) | ~is_finite(value.cast("double")), "out_of_range"
        )
    error_type = error_type.when(~value.between(*VALID_RANGES[name]), "out_of_range")
    if name == "change_borough":
        boroughs_differ = F.col("puborough") != F.col("doborough")
        return error_type.when(value != boroughs_differ.cast("int"), "contradiction")
    return error_type


def summarise_field_failures(posts: DataFrame) -> DataFrame:
    """Count nulls and parse failures per endpoint and numeric field, with the top failing value."""
    value_counts = (
        posts.filter(F.col("endpoint").isin(*ENDPOINTS))
        .unpivot("endpoint", list(NUMERIC_INPUTS), "input_name", "text")
        .groupBy("endpoint", "input_name", "text")
        .agg(F.count("*").alias("times"))
    )
    text, count = F.col("text"), F.col("times")
    parsed = F.when(
        F.col("input_name") == "trip_distance", parse_form_field(text, "double")
    )
    parse_failed = (
        text.isNotNull() & parsed.otherwise(parse_form_field(text, "int")).isNull()
    )
    failure_count = F.when(parse_failed, count).otherwise(0)
    return value_counts.groupBy("endpoint", "input_name").agg(
        F.sum(count).alias("posts"),
        F.sum(F.when(text.isNull(), count).otherwise(0)).alias("absent"),
        F.sum(failure_count).alias("unreadable"),
        F.min(F.when(parse_failed, F.struct(-count, text)))["text"].alias("top_text"),
        F.max(failure_count).alias("top_count"),
    )


def compute_input_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Compute each input's weekly population stability index (PSI) against the training data.

    Start from the PSI of a week that shares no bins with training, then add a correction for each
    observed bin. This avoids a cross join between weeks and training bins.
    """
    training_counts = materialize(_count_by_bin(training))
    totals = training_counts.groupBy("input_name").agg(F.sum("rows").alias("size"))
    training_shares = training_counts.join(totals, "input_name").selectExpr(
        "input_name", "bin", "rows / size AS q"
    )
    disjoint_psi = training_shares.groupBy("input_name").agg(
        F.sum(_psi_term(F.lit(0), F.col("q"))).alias("apart")
    )

    timestamped = requests.filter("timestamp IS NOT NULL")
    group_keys = ["week_start", "input_name"]
    request_counts = _count_by_bin(
        timestamped.withColumn("week_start", week_start(F.col("timestamp"))),
        "week_start",
    )
    bins = (
        request_counts.join(training_shares, ["input_name", "bin"], "left")
        .groupBy(
            *group_keys, "q", F.isnull("bin"), F.when(F.isnotnull("q"), F.col("bin"))
        )
        .agg(F.sum("rows").alias("rows"))
        .withColumn("requests", F.sum("rows").over(Window.partitionBy(*group_keys)))
    )
    p = F.col("rows") / F.col("requests")
    q = F.col("q")
    weekly_corrections = bins.groupBy(*group_keys, "requests").agg(
        F.sum(_psi_term(p, q) - _psi_term(F.lit(0), q)).alias("correction")
    )
    return weekly_corrections.join(disjoint_psi, "input_name", "left").selectExpr(
        *group_keys, "requests", "greatest(coalesce(apart, 0) + correction, 0) AS psi"
    )


def _count_by_bin(df: DataFrame, *group_keys: str) -> DataFrame:
    """Count rows per input and ``bin``. Missing values have a null bin."""
    miles = F.floor(
        F.least(F.greatest("trip_distance", F.lit(0)), F.lit(DRIFT_MAX_MILES))
    )
    binned = df.withColumn("trip_distance", F.when(~is_missing("trip_distance"), miles))
    return count_input_values(binned, by=group_keys).selectExpr(
        *group_keys, "input_name", "coalesce(label, string(number)) AS bin", "rows"
    )


def _psi_term(p: Column, q: Column) -> Column:
    p, q = (F.greatest(share, F.lit(DRIFT_MIN_SHARE)) for share in (p, q))
    return (p - q) * F.ln(p / q)


def estimate_distinct_inputs(requests: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the daily and cumulative number of distinct combinations of the nine inputs.

    Each date has one HyperLogLog sketch; cumulative counts merge these without rescanning requests.
    """
    normalised = requests.withColumn("trip_distance", F.col("trip_distance") + 0.0)
    input_hash = F.xxhash64(*MODEL_INPUTS, *(F.isnull(name) for name in MODEL_INPUTS))
    sketch_agg = F.hll_sketch_agg(input_hash, sketch_bits)
    daily_sketches = (
        normalised.filter("timestamp IS NOT NULL")
        .groupBy(F.col("timestamp").cast("date").alias("ds"))
        .agg(F.count("*").alias("requests"), sketch_agg.alias("of_day"))
        .withColumn("to_date", F.hll_union_agg("of_day").over(Window.orderBy("ds")))
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        # A merged sketch is estimated from its registers alone, making it independent of row order.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))

    return daily_sketches.select(
        "ds",
        "requests",
        estimate_cardinality("of_day").alias("questions"),
        estimate_cardinality("to_date").alias("questions_to_date"),
    )
