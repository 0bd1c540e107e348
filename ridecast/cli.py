"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from ridecast import schemas
from ridecast.jobs import features, intake, scoring, training
from ridecast.jobs.progress import as_date
from ridecast.models.store import ModelStore
from ridecast.models.training import DEFAULT_SETTINGS, ForestSettings
from ridecast.operators.features import DEFAULT_RULES, FeatureRules
from ridecast.plans.catalog import discover_queries
from ridecast.session import build_session
from ridecast.sources.compaction import TARGET_FILE_BYTES, CompactingTable
from ridecast.sources.layout import Layout
from ridecast.sources.stores import (
    FILE_FORMATS,
    AppendTable,
    ConnectorTable,
    DailyTable,
    FileTable,
)
from ridecast.sources.tables import read_parquet
from ridecast.sources.topics import (
    EARLIEST,
    LATEST,
    REQUEST_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from ridecast.sources.workspace import scratch_space
from ridecast.streaming import monitors
from ridecast.streaming.intake import start_post_routing, start_trip_features
from ridecast.streaming.scoring import (
    BATCHES_PER_COMPACTION,
    compact_outcomes,
    start_scoring,
)

Arguments = argparse.Namespace

_STORE_OPTION_KWARGS = {
    "nargs": "+",
    "metavar": ("FORMAT", "KEY=VALUE"),
    "help": f"one of {', '.join(FILE_FORMATS)} with path=FOLDER, or a connector with its options",
}
OPTIONS = {
    "base": {"help": "the folder under which the jobs keep their data"},
    "ds": {"type": as_date, "help": "a date such as 2020-03-05"},
    "start": {"type": as_date, "help": "the first date"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "a time such as 2020-03-07T00:00",
    },
    "trips": {"help": "a Parquet table of typed trips"},
    "posts": {"help": "a Parquet table of form posts"},
    "saved": {
        "help": "a folder with a Spark ML pipeline, its stages, or exported node tables"
    },
    "batch": {
        "help": "a name for these posts; taking in the same name again adds nothing"
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a folder with one NAME.parquet per table"},
    "--out": {
        "help": "a new folder for the result; without it the first rows are shown"
    },
    "--through": {"type": as_date, "help": "the last date (default: yesterday)"},
    "--features": {
        "choices": ("rebuilt", "refreshed", "streamed"),
        "default": "rebuilt",
        "help": "the table written by process or build-features, by refresh, or by stream-features",
    },
    "--seed": {"type": int, "default": DEFAULT_SETTINGS.seed},
    "--trees": {"type": int, "default": DEFAULT_SETTINGS.trees},
    "--max-depth": {"type": int, "default": DEFAULT_SETTINGS.max_depth},
    "--min-leaf-rows": {"type": int, "default": DEFAULT_SETTINGS.min_leaf_rows},
    "--max-minutes": {"type": float, "default": DEFAULT_RULES.max_minutes},
    "--min-minutes": {"type": float},
    "--holiday-years": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "default": DEFAULT_RULES.holiday_years,
    },
    "--by-header": {
        "action": "store_true",
        "help": "find the columns by each trip file's header",
    },
    "--keep": {
        "type": int,
        "default": 1,
        "help": "how many model versions stay loadable",
    },
    "--late-days": {
        "type": int,
        "default": scoring.LATE_LOOKBACK_DAYS,
        "help": "how many finished dates are searched for late requests",
    },
    "--arrivals": {
        "help": "a Parquet table of request_id and stored_at (default: the base's)"
    },
    "--file-megabytes": {"type": float, "default": TARGET_FILE_BYTES / 2**20},
    "--compact-every": {
        "type": int,
        "default": BATCHES_PER_COMPACTION,
        "help": "the number of batches between two compactions, or 0 for none",
    },
    "--position": {
        "choices": (LATEST, EARLIEST),
        "help": "where in the topic the very first start begins (default: latest)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a request that cannot be scored",
    },
    "--drop-repeats": {
        "action": "store_true",
        "help": "score a redelivered message only once",
    },
    "--period": {
        "type": float,
        "help": "seconds between batches; without it the stream ends when it has caught up",
    },
    "--topic": {"default": REQUEST_TOPIC},
    "--source": {
        "help": "kafka://HOST:PORT or a message folder (default: the base folder's)"
    },
    "--models": {"help": "the model folder (default: the base folder's)"},
    "--request-store": _STORE_OPTION_KWARGS,
    "--result-store": _STORE_OPTION_KWARGS,
    "--stream-results": _STORE_OPTION_KWARGS,
}
_FEATURE_RULE_OPTIONS = ("--max-minutes", "--min-minutes", "--holiday-years")
_FOREST_OPTIONS = ("--seed", "--trees", "--max-depth", "--min-leaf-rows")
_TOPIC_OPTIONS = ("--source", "--topic")
_MODEL_STORE_OPTIONS = ("--models", "--keep")
_BATCH_OPTIONS = ("--models", "--request-store", "--result-store")
_STREAMING_OPTIONS = ("--period", *_TOPIC_OPTIONS, "--position", "--models")


def process(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the feature table from the trip and zone CSV files."""
    rebuild = (
        features.features_by_header if args.by_header else features.features_from_files
    )
    rebuild(spark, _build_layout(args), _build_feature_rules(args))


def build_features(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the feature table from typed trips and the current zone lookup."""
    layout = _build_layout(args)
    trips_df = read_parquet(spark, args.trips, schemas.TRIPS)
    features.rebuild_feature_table(
        trips_df, features.read_zones(spark, layout), layout, _build_feature_rules(args)
    )


def load_zones(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the zone lookup from the zone CSV file and show the first rejected lines."""
    features.load_zone_file(spark, _build_layout(args))
    features.read_rejected_zone_lines(spark, _build_layout(args)).show(truncate=False)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the feature rows for the source files in a batch of typed trips."""
    layout = _build_layout(args)
    trips_df = read_parquet(spark, args.trips, schemas.TRIPS)
    features.refresh_file_features(
        trips_df, features.read_zones(spark, layout), layout, _build_feature_rules(args)
    )


def revise_zones(spark: SparkSession, args: Arguments) -> None:
    """Upsert the zone CSV file into the zone lookup and update the affected feature rows."""
    trips_df = read_parquet(spark, args.trips, schemas.TRIPS)
    features.upsert_zones(trips_df, _build_layout(args), _build_feature_rules(args))


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a random forest on a feature table and save the model."""
    layout = _build_layout(args)
    if args.features == "rebuilt":
        training.train_model(spark, layout, _build_forest_settings(args), args.keep)
    else:
        table = (
            layout.file_features
            if args.features == "refreshed"
            else layout.streamed_features
        )
        training.train_model_on_features(
            table.read(spark), layout, _build_forest_settings(args), args.keep
        )


def import_model(spark: SparkSession, args: Arguments) -> None:
    """Import a random forest for serving from a Spark ML model or an exported node table."""
    training.import_model(spark, args.saved, _build_layout(args), args.keep)


def retire_models(spark: SparkSession, args: Arguments) -> None:
    """Retire model versions beyond the retention limit that no scoring run still needs."""
    ModelStore(spark, _build_layout(args).models).retire(args.keep)


def daily_training(spark: SparkSession, args: Arguments) -> None:
    """Build features and train for a date, resuming from the first incomplete stage."""
    layout = _build_layout(args)
    rules = _build_feature_rules(args)
    settings = _build_forest_settings(args)
    training.run_daily_training(
        spark,
        args.ds,
        layout,
        rules,
        settings,
        by_header=args.by_header,
        keep=args.keep,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Route a table of form posts to the request store and the topic."""
    posts_df = read_parquet(spark, args.posts, schemas.FORM_POSTS)
    intake.route_posts(posts_df, _build_layout(args), _build_topic(args), args.batch)


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Copy a date's requests from the request store to that date's directory."""
    scoring.fetch_requests(spark, args.ds, _build_layout(args))


def score(spark: SparkSession, args: Arguments) -> None:
    """Score a date's fetched requests with the latest model."""
    scoring.score_requests(spark, args.ds, _build_layout(args), strict=args.strict)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a date's results to the result store."""
    scoring.publish_results(spark, args.ds, _build_layout(args))


def daily_scoring(spark: SparkSession, args: Arguments) -> None:
    """Fetch, score and publish every incomplete date from the start date onward."""
    layout = _build_layout(args)
    end_date = _resolve_end_date(args)
    scoring.backfill(
        spark, args.start, layout, through=end_date, late_days=args.late_days
    )


def score_late(spark: SparkSession, args: Arguments) -> None:
    """Backfill late-arriving requests stored after their date ended but before the cutoff."""
    scoring.backfill_late_requests(
        spark, args.cutoff, _build_layout(args), start=args.start
    )


def rescore(spark: SparkSession, args: Arguments) -> None:
    """Rescore recent requests with the latest model and merge them into the result store."""
    scoring.rescore(
        spark, _build_layout(args), start=args.start, through=_resolve_end_date(args)
    )


def merge_results(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the combined table of batch and streaming results."""
    layout = _build_layout(args)
    batch_df = layout.result_store.read(spark)
    stream_df = layout.stream_results.read(spark)
    scoring.merge_batch_and_stream_results(batch_df, stream_df, layout)


def stream_scoring(spark: SparkSession, args: Arguments) -> None:
    """Score messages streamed from a topic."""
    start_scoring(
        spark,
        _build_layout(args),
        _build_topic(args),
        period=args.period,
        drop_repeats=args.drop_repeats,
        compact_every=args.compact_every,
    ).awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact micro-batch output into a few files per date and print the obsolete directories."""
    for path in compact_outcomes(
        spark, _build_layout(args), int(args.file_megabytes * 2**20)
    ):
        print(path)


def stream_posts(spark: SparkSession, args: Arguments) -> None:
    """Route form posts to the request store and the topic as they arrive."""
    start_post_routing(
        spark, _build_layout(args), _build_topic(args), period=args.period
    ).awaitTermination()


def stream_features(spark: SparkSession, args: Arguments) -> None:
    """Append features from trip CSV files as they arrive."""
    layout = _build_layout(args)
    rules = _build_feature_rules(args)
    start_trip_features(
        spark, layout, period=args.period, rules=rules
    ).awaitTermination()


def stream_health(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly health metrics for a topic."""
    layout = _build_layout(args)
    topic = _build_topic(args)
    monitors.start_request_health(
        spark, layout, topic, period=args.period
    ).awaitTermination()


def stream_errors(spark: SparkSession, args: Arguments) -> None:
    """Update weekly model error metrics as completed rides arrive."""
    layout = _build_layout(args)
    rules = _build_feature_rules(args)
    zones_df = features.read_zones(spark, layout)
    monitors.start_model_error(
        zones_df, layout, period=args.period, rules=rules
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a data directory."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, ...]] = {
    process: ("base", "--by-header", *_FEATURE_RULE_OPTIONS),
    build_features: ("trips", "base", *_FEATURE_RULE_OPTIONS),
    load_zones: ("base",),
    refresh: ("trips", "base", *_FEATURE_RULE_OPTIONS),
    revise_zones: ("trips", "base", *_FEATURE_RULE_OPTIONS),
    train: ("base", "--features", *_MODEL_STORE_OPTIONS, *_FOREST_OPTIONS),
    import_model: ("saved", "base", *_MODEL_STORE_OPTIONS),
    retire_models: ("base", *_MODEL_STORE_OPTIONS),
    daily_training: (
        "ds",
        "base",
        "--by-header",
        *_MODEL_STORE_OPTIONS,
        *_FOREST_OPTIONS,
        *_FEATURE_RULE_OPTIONS,
    ),
    ingest: ("posts", "batch", "base", "--request-store", *_TOPIC_OPTIONS),
    fetch: ("ds", "base", "--request-store"),
    score: ("ds", "base", "--models", "--strict"),
    publish: ("ds", "base", "--result-store"),
    daily_scoring: ("start", "base", "--through", "--late-days", *_BATCH_OPTIONS),
    score_late: ("start", "cutoff", "base", "--arrivals", *_BATCH_OPTIONS),
    rescore: ("start", "base", "--through", *_BATCH_OPTIONS),
    merge_results: ("base", "--result-store", "--stream-results"),
    stream_scoring: (
        "base",
        *_STREAMING_OPTIONS,
        "--stream-results",
        "--drop-repeats",
        "--compact-every",
    ),
    compact: ("base", "--stream-results", "--file-megabytes"),
    stream_posts: ("base", "--period", *_TOPIC_OPTIONS, "--request-store"),
    stream_features: ("base", "--period", *_FEATURE_RULE_OPTIONS),
    stream_health: ("base", *_STREAMING_OPTIONS),
    stream_errors: ("base", "--period", "--models", *_FEATURE_RULE_OPTIONS),
    query: ("name", "data_dir", "--out"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse arguments, storing the handler in ``run``. Other commands' options default to None."""
    parser = argparse.ArgumentParser(
        prog="ridecast", description="Predict ride durations."
    )
    parser.set_defaults(
        **{name.lstrip("-").replace("-", "_"): None for name in OPTIONS}
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name in options:
            subparser.add_argument(name, **OPTIONS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridecast").setLevel(logging.INFO)
    with build_session(f"ridecast {args.run.__name__}") as spark, scratch_space(spark):
        args.run(spark, args)


def _build_layout(args: Arguments) -> Layout:
    return Layout(
        args.base,
        models=args.models,
        request_store=_build_store(args.request_store, schemas.REQUESTS, AppendTable),
        request_arrivals=args.arrivals
        and FileTable(args.arrivals, schemas.REQUEST_ARRIVALS),
        result_store=_build_store(
            args.result_store, {"ds": "date", **schemas.RESULTS}, DailyTable
        ),
        stream_results=_build_store(
            args.stream_results, schemas.STREAM_RESULTS, CompactingTable
        ),
    )


def _build_store(
    store_args: Sequence[str] | None,
    fields: schemas.Fields,
    file_table_cls: type[FileTable],
) -> FileTable | ConnectorTable | None:
    if not store_args:
        return None
    store_format = store_args[0]
    options = dict(pair.split("=", 1) for pair in store_args[1:])
    if store_format in FILE_FORMATS:
        return file_table_cls(options["path"], fields, store_format)
    return ConnectorTable(store_format, fields, options)


def _build_topic(args: Arguments) -> Topic:
    source = args.source or Layout(args.base).messages
    starting_offsets = args.position or LATEST
    if source.startswith("kafka://"):
        return KafkaTopic(source.removeprefix("kafka://"), args.topic, starting_offsets)
    return FolderTopic(source, args.topic, starting_offsets)


def _build_feature_rules(args: Arguments) -> FeatureRules:
    return FeatureRules(args.max_minutes, args.min_minutes, tuple(args.holiday_years))


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(
        trees=args.trees,
        max_depth=args.max_depth,
        min_leaf_rows=args.min_leaf_rows,
        seed=args.seed,
    )


def _resolve_end_date(args: Arguments) -> date:
    return args.through or date.today() - timedelta(1)
