"""Batch scoring by date: fetch the requests, score them, publish the results.

Each stage processes any number of dates in a single Spark job, so backfilling a year reads the
request store once rather than once per date.
"""

import logging
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.functions.times import timestamp_literal
from ridecast.jobs.progress import ProgressTracker, as_date, to_date_spans
from ridecast.models.store import ModelStore
from ridecast.operators.joins import broadcast_if_small
from ridecast.schemas import REQUEST_INPUTS
from ridecast.session import run_concurrently
from ridecast.sources.layout import Layout
from ridecast.sources.stores import collect_distinct_dates
from ridecast.sources.workspace import materialize, write_table

log = logging.getLogger(__name__)

Days = date | str | Iterable[date | str]

LATE_LOOKBACK_DAYS = 7


class UnscorableRequestError(ValueError):
    """Raised in strict mode when the model cannot score a request."""


def fetch_requests(spark: SparkSession, ds: Days, layout: Layout) -> None:
    """Overwrite each date's request partition with the stored requests timestamped on that date."""
    days = _as_dates(ds)
    requests = layout.request_store.read_spans(spark, to_date_spans(days))
    layout.daily_requests.put(requests.hint("rebalance", "ds"), days)


def score_requests(
    spark: SparkSession, ds: Days, layout: Layout, *, strict: bool = False
) -> None:
    """Overwrite each date's result partition with the latest model's predictions.

    Unscorable requests are quarantined with a reason. With ``strict``, they raise
    ``UnscorableRequestError`` instead, before anything is written.
    """
    days = _as_dates(ds)
    requests = layout.daily_requests.read_days(spark, days)
    with ModelStore(spark, layout.models).serving(layout.daily_results.path) as forest:
        unscorable = forest.unscorable(requests)
        results = forest.score(requests)
        if strict and (example := unscorable.first()):
            raise UnscorableRequestError(
                f"request {example.request_id} is {example.status}"
            )
        run_concurrently(
            spark,
            partial(layout.daily_results.put, results, days),
            partial(layout.unscored_requests.put, unscorable, days),
        )


def publish_results(spark: SparkSession, ds: Days, layout: Layout) -> None:
    """Write each date's results to the result store. Retries are idempotent."""
    days = _as_dates(ds)
    layout.result_store.put(layout.daily_results.read_days(spark, days), days)


def backfill(
    spark: SparkSession,
    start: date | str,
    layout: Layout,
    *,
    through: date | str = date.max,
    publish_through: date | str = date.max,
    late_days: int = LATE_LOOKBACK_DAYS,
) -> dict[str, list[date]]:
    """Fetch, score and publish every date with requests from ``start`` on, skipping completed work.

    Each stage starts only after the previous one has completed all dates, and the store commits
    dates in order, so no date is published before an incomplete earlier one. Results after
    ``publish_through`` are deferred to a later run. Returns the dates processed by each stage.

    Only the last ``late_days`` days of completed dates are rechecked for late-arriving requests.
    Use ``backfill_late_requests`` for requests that arrive after this lookback window.
    """
    progress = ProgressTracker(spark, layout.progress)
    processed = {}
    start, through = as_date(start), as_date(through)
    published_days = [
        day for day in progress.finished("publish") if start <= day <= through
    ]
    latest_day = max(published_days, default=start)
    if recent := [day for day in published_days if (latest_day - day).days < late_days]:
        publish_missing_results(
            layout.request_store.read_spans(spark, to_date_spans(recent)), layout
        )

    pending_spans = progress.unfinished_spans("publish", start, through)
    days = collect_distinct_dates(layout.request_store.read_spans(spark, pending_spans))
    for stage, run_stage, target_days in (
        ("fetch", fetch_requests, days),
        ("score", score_requests, days),
        (
            "publish",
            publish_results,
            [day for day in days if day <= as_date(publish_through)],
        ),
    ):
        processed[stage] = pending = progress.unfinished(stage, target_days)
        if pending:
            run_stage(spark, pending, layout)
            progress.record(stage, pending)
            log.info(
                "%s finished %d dates from %s to %s",
                stage,
                len(pending),
                pending[0],
                pending[-1],
            )
    return processed


def backfill_late_requests(
    spark: SparkSession,
    cutoff: datetime,
    layout: Layout,
    *,
    start: date | str = date.min,
) -> int:
    """Publish the requests that were stored after their date ended but before ``cutoff``.

    Reads the arrival log incrementally from the previous cutoff, so requests are found no matter
    how late they arrive. Dates before ``start`` are skipped. Returns the number of requests
    published or quarantined.
    """
    progress = ProgressTracker(spark, layout.progress)
    stored_at = F.col("stored_at")
    watermark = progress.reached_time("late")
    is_new = (stored_at >= timestamp_literal(watermark)) & (
        stored_at < timestamp_literal(cutoff)
    )
    arrivals = layout.request_arrivals.read(spark).filter(is_new)
    min_id, max_id = arrivals.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is None:
        return 0
    # IDs mostly increase over time, so an ID range filter lets the scan skip most older files.
    requests = layout.request_store.read_spans(spark, [(as_date(start), cutoff.date())])
    candidates = requests.filter(F.col("request_id").between(min_id, max_id))
    late_requests = candidates.join(broadcast_if_small(arrivals), "request_id").filter(
        is_late()
    )
    processed_count = publish_missing_results(materialize(late_requests), layout)
    progress.record_time("late", cutoff)
    return processed_count


def is_late() -> Column:
    """Check whether a request was stored at or after the midnight when its date is fetched."""
    return F.col("stored_at").cast("date") > F.col("ds")


def publish_missing_results(requests: DataFrame, layout: Layout) -> int:
    """Run all stages for the requests that are not yet published or quarantined.

    Rows are appended to their ``ds`` partition without rewriting existing data. Each table inserts
    only new IDs, so retries create no duplicates. Returns the number of missing requests.
    """
    spark = requests.sparkSession
    ids, days = requests.select("request_id", "ds"), collect_distinct_dates(requests)
    for outcome_table in (layout.result_store, layout.unscored_requests):
        ids = ids.join(
            outcome_table.read_present(spark, days), "request_id", "left_anti"
        )
    ids = materialize(ids)
    if not (days := collect_distinct_dates(ids)):
        return 0
    missing = requests.join(broadcast_if_small(ids), "request_id", "left_semi")
    missing = materialize(missing.select(*layout.daily_requests.fields))
    with ModelStore(spark, layout.models).serving(layout.progress) as forest:
        results = materialize(forest.score(missing))
    # An outcome marks a request as processed, so write the outcome tables last.
    for appends in (
        [(layout.daily_requests, missing), (layout.daily_results, results)],
        [
            (layout.result_store, results),
            (layout.unscored_requests, forest.unscorable(missing)),
        ],
    ):
        run_concurrently(
            spark, *(partial(table.add, df, days) for table, df in appends)
        )
    return missing.count()


def get_late_request_outcomes(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return each processed late request with its delay and the result count for its date."""
    results = layout.result_store.read(spark).select("request_id", "ds", "prediction")
    quarantined = layout.unscored_requests.read(spark).select("request_id", "ds")
    outcomes = results.unionByName(quarantined, allowMissingColumns=True)
    late = outcomes.join(layout.request_arrivals.read(spark), "request_id").filter(
        is_late()
    )
    # Safe to broadcast: one row per date.
    daily_counts = F.broadcast(results.groupBy("ds").count())
    return late.join(daily_counts, "ds", "left").select(
        "request_id",
        "ds",
        "stored_at",
        F.date_diff(F.col("stored_at").cast("date"), "ds").alias("days_late"),
        "prediction",
        F.coalesce("count", F.lit(0)).alias("date_results"),
    )


def build_daily_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    """Summarize the written tables by date: fetched, published and quarantined request counts."""
    fetched = layout.daily_requests.read(spark).selectExpr("ds", "true AS fetched")
    quarantined = layout.unscored_requests.read(spark).selectExpr(
        "ds", "true AS set_aside"
    )
    published = layout.result_store.read(spark).selectExpr(
        "ds", "true AS published", "prediction"
    )
    combined = fetched.unionByName(quarantined, True).unionByName(published, True)
    return combined.groupBy("ds").agg(
        *(F.count(name).alias(name) for name in ("fetched", "published", "set_aside")),
        F.avg("prediction").alias("mean_prediction"),
    )


def score_backlog(requests: DataFrame, layout: Layout) -> DataFrame:
    """Score requests from any dates in a single batch, quarantining the unscorable ones."""
    spark = requests.sparkSession
    with ModelStore(spark, layout.models).serving(layout.backlog_results) as forest:
        results, _ = run_concurrently(
            spark,
            partial(write_table, forest.score(requests), layout.backlog_results),
            partial(write_table, forest.unscorable(requests), layout.unscored_backlog),
        )
    return results


def rescore(
    spark: SparkSession,
    layout: Layout,
    *,
    start: date | str = date.min,
    through: date | str = date.max,
    model_id: int | None = None,
) -> None:
    """Rescore the requests in a date range and upsert the results by request ID.

    Nothing is deleted: a request that this model cannot score keeps its previous result.
    """
    requests = layout.request_store.read_spans(
        spark, [(as_date(start), as_date(through))]
    )
    with ModelStore(spark, layout.models).serving(
        f"{layout.base} rescore", model_id
    ) as forest:
        layout.result_store.upsert(forest.score(requests), "request_id")


def merge_batch_and_stream_results(
    batch: DataFrame, stream: DataFrame, layout: Layout
) -> DataFrame:
    """Write batch and stream results to one date-partitioned table with one row per request.

    Redelivered messages are deduplicated, keeping the result from the latest model.
    """
    dedup_window = Window.partitionBy("message_id").orderBy(F.desc("model_id"))
    deduplicated = stream.withColumn("copy", F.row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    columns = ["to_date(timestamp) AS ds", *REQUEST_INPUTS, "timestamp", "prediction"]
    merged = batch.selectExpr(
        "'batch' AS channel", "request_id AS source_id", *columns
    ).union(
        deduplicated.selectExpr(
            "'stream' AS channel", "message_id AS source_id", *columns
        )
    )
    timestamped = merged.filter("timestamp IS NOT NULL").hint("rebalance", "ds")
    return write_table(timestamped, layout.all_results, "ds")


def _as_dates(ds: Days) -> list[date]:
    days = sorted(
        {as_date(day) for day in ([ds] if isinstance(ds, date | str) else ds)}
    )
    if not days:
        raise ValueError("at least one date is needed")
    return days
