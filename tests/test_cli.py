"""End-to-end CLI tests, from CSV files and form posts to published predictions."""

from datetime import datetime

import pytest

from ridecast.cli import parse_arguments
from ridecast.models.store import ModelStore
from ridecast.schemas import FORM_POSTS, TRIPS
from ridecast.sources.layout import Layout
from tests.odd_rows import VALID_CSV_LINE
from tests.support import (
    DEFAULT_INPUTS,
    column,
    collect_as_map,
    make_trip,
    write_text_file,
    write_parquet,
)


@pytest.fixture
def run(spark):
    def run_command(command: str) -> None:
        args = parse_arguments(command.split())
        args.run(spark, args)

    return run_command


def test_cli_produces_predictions_from_raw_input(spark, run, tmp_path):
    base = f"{tmp_path}/base"
    layout = Layout(base)
    write_text_file(layout.zone_file, ["1,North,,", "3,South,,"])
    write_text_file(f"{layout.trip_files}/a.csv", [VALID_CSV_LINE] * 3)
    form_data = {name: str(value) for name, value in DEFAULT_INPUTS.items()}
    posts = [
        {
            "post_id": i,
            "endpoint": endpoint,
            "received_at": datetime(2020, 3, 5),
            **form_data,
        }
        for i, endpoint in enumerate(["/predict", "/predict_streaming"])
    ]
    write_parquet(f"{tmp_path}/posts.parquet", FORM_POSTS, posts)
    write_parquet(f"{layout.finished_rides}/a.parquet", TRIPS, [make_trip(1, 12 * 60)])

    run(f"process {base}")
    run(f"train {base} --seed 3")
    run(f"ingest {tmp_path}/posts.parquet morning {base}")
    run(f"fetch 2020-03-05 {base}")
    run(f"score 2020-03-05 {base} --strict")
    run(f"publish 2020-03-05 {base} --result-store json path={tmp_path}/export")
    run(f"daily-scoring 2020-01-22 {base}")
    run(f"rescore 2020-01-22 {base}")
    run(f"score-late 2020-01-22 2020-03-07T00:00 {base}")
    run(f"stream-scoring {base} --position earliest")
    run(f"compact {base} --file-megabytes 64")
    run(f"retire-models {base} --keep 1")
    run(f"stream-errors {base}")
    run(f"merge-results {base}")

    assert collect_as_map(
        spark.read.json(f"{tmp_path}/export"), "request_id", "prediction"
    ) == {0: 10.0}
    assert collect_as_map(
        layout.result_store.read(spark), "request_id", "prediction"
    ) == {0: 10.0}
    assert collect_as_map(
        layout.stream_results.read(spark), "message_id", "prediction"
    ) == {1: 10.0}
    assert column(layout.weekly_errors.read(spark), "mae") == [2.0] * 7
    merged_df = spark.read.parquet(layout.all_results)
    assert collect_as_map(merged_df, "channel", "source_id") == {
        "batch": 0,
        "stream": 1,
    }


def test_cli_updates_feature_table(spark, run, tmp_path):
    base = f"{tmp_path}/base"
    trips_path = f"{tmp_path}/trips.parquet"
    layout = Layout(base)
    write_parquet(trips_path, TRIPS, [make_trip(1), make_trip(2, 3600)])
    write_text_file(layout.zone_file, ["1,North,,", "3,South,,"])
    run(f"load-zones {base}")
    run(f"refresh {trips_path} {base} --max-minutes 30")
    write_text_file(layout.zone_file, ["3,West,,"])
    run(f"revise-zones {trips_path} {base} --max-minutes 30")
    run(f"build-features {trips_path} {base}")
    run(f"train {base} --features refreshed --trees 2")

    assert (
        column(ModelStore(spark, layout.models).load().nodes, "mean_duration")
        == [10.0] * 2
    )
    assert column(spark.read.parquet(layout.features), "doborough") == ["West"] * 2
    assert collect_as_map(layout.file_features.read(spark), "trip_id", "doborough") == {
        1: "West"
    }


def test_cli_runs_query_by_name(spark, run, sample_dir, tmp_path):
    run(f"query feature_profile {sample_dir} --out {tmp_path}/profile")
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 8


@pytest.mark.parametrize(
    "line", ["fetch 5.3.2020 base", "query nothing folder", "train"]
)
def test_cli_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
