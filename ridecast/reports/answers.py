"""Extended predictions: validity flags, explanations, intervals and fastest pickup hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.inputs import label_index
from ridecast.models.forest import Forest
from ridecast.operators.ranks import quantile_rank, compute_order_statistics
from ridecast.reports.errors import TIE_TOLERANCE_MINUTES
from ridecast.schemas import MODEL_INPUTS
from ridecast.sources.workspace import materialize


def predict_leniently(requests: DataFrame, forest: Forest) -> DataFrame:
    """Score every request, flagging as ``doubtful`` those that strict scoring would reject."""
    return forest.predict(requests).select(
        "request_id",
        label_index(F.col("puborough"), forest.labels["puborough"]).alias("pu_index"),
        label_index(F.col("doborough"), forest.labels["doborough"]).alias("do_index"),
        (~forest.can_score()).alias("doubtful"),
        "prediction",
    )


def explain_predictions(requests: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each prediction into a ``base`` duration and per-input contributions in minutes."""
    base = forest.nodes.filter("node_no = 0").agg(F.avg("mean_duration")).scalar()
    contributions = {
        name: F.col("credits")[i] for i, name in enumerate(forest.input_order)
    }
    return forest.with_credits(requests.filter(forest.can_score())).select(
        "request_id",
        base.alias("base"),
        *(contributions[name].alias(f"by_{name}") for name in MODEL_INPUTS),
        sum(contributions.values(), base).alias("prediction"),
    )


def predict_with_intervals(
    requests: DataFrame, features: DataFrame, forest: Forest, num_quantiles: int = 20
) -> DataFrame:
    """Add prediction intervals that leave ``1 / num_quantiles`` of observed trips in each tail.

    The bounds come from the residuals of trips with the same pickup borough, falling back to all
    trips if that borough has fewer than ``num_quantiles``.
    """
    residuals = materialize(
        forest.score(features).selectExpr(
            "puborough", "duration - prediction AS residual"
        )
    )
    exploded = residuals.selectExpr(
        "explode(array(puborough, NULL)) AS puborough", "residual", "1 AS rows"
    )
    ranks = {
        "below": quantile_rank(1, num_quantiles),
        "above": quantile_rank(num_quantiles - 1, num_quantiles),
    }
    quantiles = compute_order_statistics(exploded, ["puborough"], "residual", ranks)
    # Safe to collect: at most one row per model label, plus one overall row.
    by_borough = {
        row.puborough: (row.rows, row.below, row.above) for row in quantiles.collect()
    }
    overall = by_borough.pop(None, (0, None, None))
    by_borough = {
        borough: stats
        for borough, stats in by_borough.items()
        if stats[0] >= num_quantiles
    }

    labels = forest.labels["puborough"]
    borough_index = label_index(F.col("puborough"), labels)
    support, lower_offset, upper_offset = (
        F.lit(list(values_by_label))[borough_index]
        for values_by_label in zip(
            *(by_borough.get(label, overall) for label in labels), overall
        )
    )
    return forest.score(requests).select(
        "request_id",
        "prediction",
        (F.col("prediction") + lower_offset).alias("low"),
        (F.col("prediction") + upper_offset).alias("high"),
        support.cast("bigint").alias("support"),
    )


def find_fastest_pickup_hours(
    requests: DataFrame, forest: Forest, max_offset: int = 2
) -> DataFrame:
    """Find the same-day hour within ``max_offset`` hours that minimises each predicted duration.

    Ties go to the hour nearest the requested one, then to the earlier hour.
    """
    requested_hour = F.col("pickup_time")
    offsets = [
        sign * distance for distance in range(1, max_offset + 1) for sign in (-1, 1)
    ]
    hours = {"prediction": requested_hour} | {
        f"other_{i}": requested_hour + offset for i, offset in enumerate(offsets)
    }
    predicted = forest.predict_variants(
        requests.filter(forest.can_score() & requested_hour.between(0, 23)),
        {name: {"pickup_time": hour} for name, hour in hours.items()},
    )

    durations = {
        name: F.when(hour.between(0, 23), F.col(name)) for name, hour in hours.items()
    }
    best_candidates = (
        F.when(
            durations[name] - F.col("shortest") <= TIE_TOLERANCE_MINUTES,
            F.struct(hour.alias("best_hour"), F.col(name).alias("best_prediction")),
        )
        for name, hour in hours.items()
    )
    min_duration = F.array_min(F.array(*durations.values()))
    with_best = predicted.withColumn("shortest", min_duration).withColumn(
        "best", F.coalesce(*best_candidates)
    )
    return with_best.select("request_id", "pickup_time", "prediction", "best.*")
