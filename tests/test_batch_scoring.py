"""Tests for the daily fetch, score and publish stages, including retries and failure recovery."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from ridecast.jobs import intake, scoring
from ridecast.schemas import FORM_POSTS, REQUEST_ARRIVALS, REQUESTS, RESULTS
from ridecast.sources import folders
from ridecast.sources.layout import Layout
from ridecast.sources.stores import AppendTable, ConnectorTable, DailyTable
from tests.support import (
    DEFAULT_INPUTS,
    column,
    make_df,
    collect_as_map,
    get_physical_plan,
    make_request,
    write_text_file,
)

DAY = date(2020, 3, 5)
NEXT_DAY = date(2020, 3, 6)


def store_requests(spark, layout, requests, batch="first") -> None:
    layout.request_store.append(make_df(spark, REQUESTS, requests), batch)


def run_stages(spark, ds, layout) -> None:
    for stage in (
        scoring.fetch_requests,
        scoring.score_requests,
        scoring.publish_results,
    ):
        stage(spark, ds, layout)


def test_fetch_selects_requests_by_calendar_date(spark, layout):
    times = [
        "2020-03-05 00:00",
        "2020-03-05 23:59:59.999999",
        "2020-03-06",
        "2020-01-05",
        None,
    ]
    store_requests(
        spark, layout, [make_request(i, time) for i, time in enumerate(times)]
    )
    for ds in ("2020-03-06", "2020-03-05", "2020-03-05"):
        scoring.fetch_requests(spark, ds, layout)
    fetched_df = layout.daily_requests.read(spark)
    assert collect_as_map(fetched_df, "request_id", "ds") == {
        0: DAY,
        1: DAY,
        2: NEXT_DAY,
    }


@pytest.mark.parametrize(
    "ds", ["2020-13-01", "05/03/2020", "2020-3-5", "", "2020-03-05 10:00"]
)
def test_fetch_rejects_non_iso_date(spark, layout, ds):
    with pytest.raises(ValueError, match="not an ISO date"):
        scoring.fetch_requests(spark, ds, layout)


def test_fetch_raises_on_missing_request_store(spark, layout):
    with pytest.raises(FileNotFoundError):
        scoring.fetch_requests(spark, DAY, layout)


def test_all_stages_handle_date_without_requests(spark, layout):
    store_requests(spark, layout, [make_request(1)])
    run_stages(spark, NEXT_DAY, layout)
    assert layout.result_store.read_days(spark, [NEXT_DAY]).isEmpty()


def test_documents_are_read_with_the_declared_schema(spark, tmp_path):
    document = (
        '{"request_id": 1, "_id": "x", "month": 3, "timestamp": "2020-03-05T10:00:00"}'
    )
    write_text_file(f"{tmp_path}/documents/dump.json", [document])
    json_store = AppendTable(f"{tmp_path}/documents", REQUESTS, "json")
    layout = Layout(f"{tmp_path}/base", request_store=json_store)

    scoring.fetch_requests(spark, DAY, layout)

    (row,) = layout.daily_requests.read(spark).collect()
    assert (row.request_id, row.month, row.puborough) == (1, 3, None)


def test_reingested_posts_are_scored_once(spark, layout):
    form_data = {name: str(value) for name, value in DEFAULT_INPUTS.items()}
    post = {
        "post_id": 7,
        "endpoint": "/predict",
        "received_at": datetime(2020, 3, 5),
        **form_data,
    }
    for _ in range(2):
        intake.store_daily_posts(make_df(spark, FORM_POSTS, [post]), layout, "morning")
    run_stages(spark, DAY, layout)
    assert collect_as_map(
        layout.result_store.read(spark), "request_id", "prediction"
    ) == {7: 20.0}


def test_unscorable_requests_are_quarantined_or_raise_in_strict_mode(spark, layout):
    cases = [
        {"trip_distance": math.inf},
        {"trip_distance": math.nan},
        {"puborough": "north"},
    ]
    store_requests(
        spark, layout, [make_request(i, **case) for i, case in enumerate(cases)]
    )
    scoring.fetch_requests(spark, DAY, layout)

    with pytest.raises(scoring.UnscorableRequestError):
        scoring.score_requests(spark, DAY, layout, strict=True)
    assert not Path(layout.daily_results.path).exists()

    scoring.score_requests(spark, DAY, layout)
    assert collect_as_map(
        layout.daily_results.read(spark), "request_id", "prediction"
    ) == {0: 40.0}
    reasons = collect_as_map(
        layout.unscored_requests.read(spark), "request_id", "status"
    )
    assert reasons == {1: "incomplete", 2: "unknown_borough"}


@pytest.mark.parametrize("stage", [scoring.score_requests, scoring.publish_results])
def test_stage_raises_on_missing_upstream_partition(spark, layout, stage):
    with pytest.raises(FileNotFoundError, match="2020-03-05"):
        stage(spark, DAY, layout)


@pytest.mark.parametrize("format", ["orc", "json"])
def test_result_store_supports_custom_format_and_path(spark, layout, tmp_path, format):
    layout.result_store = DailyTable(f"{tmp_path}/elsewhere", RESULTS, format)
    store_requests(
        spark,
        layout,
        [make_request(1, "2020-03-05 10:00:00.123456", trip_distance=math.inf)],
    )
    run_stages(spark, DAY, layout)
    scoring.publish_results(spark, DAY, layout)
    assert (
        layout.result_store.read(spark).collect()
        == layout.daily_results.read(spark).collect()
    )


def test_retry_completes_partial_publish_to_connector(spark, layout, tmp_path):
    schema = layout.daily_results.fields
    (tmp_path / "collection").mkdir()
    layout.result_store = ConnectorTable(
        "orc", schema, {"path": f"{tmp_path}/collection"}
    )
    store_requests(spark, layout, [make_request(i) for i in range(4)])
    scoring.fetch_requests(spark, DAY, layout)
    scoring.score_requests(spark, DAY, layout)
    layout.result_store.append(
        layout.daily_results.read(spark).filter("request_id < 2"), "half"
    )

    for _ in range(2):
        scoring.publish_results(spark, DAY, layout)

    assert column(layout.result_store.read(spark), "request_id") == [0, 1, 2, 3]


def test_backfill_resumes_at_failed_stage(spark, layout, monkeypatch):
    dated_requests = [make_request(day, f"2020-03-0{day}") for day in (4, 5, 6)]
    store_requests(spark, layout, [*dated_requests, make_request(9, None)])

    def failing_publish(*_):
        raise OSError("the store is down")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(scoring, "publish_results", failing_publish)
        scoring.backfill(spark, DAY, layout, through=DAY)

    dates_by_stage = scoring.backfill(spark, DAY, layout)
    assert dates_by_stage == {
        "fetch": [NEXT_DAY],
        "score": [NEXT_DAY],
        "publish": [DAY, NEXT_DAY],
    }
    assert scoring.backfill(spark, DAY, layout) == {
        "fetch": [],
        "score": [],
        "publish": [],
    }
    assert column(layout.result_store.read(spark), "request_id") == [5, 6]


def test_interrupted_publish_leaves_no_partition_gaps(spark, layout, monkeypatch):
    store_requests(
        spark, layout, [make_request(day, f"2020-03-0{day}") for day in range(5, 10)]
    )
    original_move = folders.move

    def failing_move(spark, source, target):
        if target == f"{layout.result_store.path}/ds=2020-03-07":
            raise OSError("the store is down")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(folders, "move", failing_move)
        scoring.backfill(spark, DAY, layout)
    assert column(layout.result_store.read(spark), "request_id") == [5, 6]

    scoring.backfill(spark, DAY, layout)
    assert column(layout.result_store.read(spark), "request_id") == [5, 6, 7, 8, 9]


def test_backfill_processes_date_with_only_late_requests(spark, layout):
    store_requests(
        spark,
        layout,
        [make_request(1, "2020-03-04"), make_request(2, "9999-12-31 23:59")],
    )
    scoring.backfill(spark, "2020-03-04", layout)
    store_requests(spark, layout, [make_request(3)], "late")

    assert scoring.backfill(spark, "2020-03-04", layout)["publish"] == [DAY]
    assert column(layout.result_store.read(spark), "request_id") == [1, 2, 3]


def test_late_request_is_published_exactly_once_after_failure(
    spark, layout, monkeypatch
):
    store_requests(spark, layout, [make_request(1), make_request(2, "2020-03-06")])
    scoring.backfill(spark, DAY, layout)
    existing_files = set(Path(layout.result_store.path).rglob("*.parquet"))
    store_requests(
        spark, layout, [make_request(3), make_request(4, month=None)], "late"
    )
    original_add = DailyTable.add

    def failing_add(table, *args):
        if table is layout.result_store:
            raise OSError("the store is down")
        original_add(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(DailyTable, "add", failing_add)
        scoring.backfill(spark, DAY, layout)
    for _ in range(2):
        scoring.backfill(spark, DAY, layout)

    assert column(layout.result_store.read(spark), "request_id") == [1, 2, 3]
    assert column(layout.daily_results.read(spark), "request_id") == [1, 2, 3]
    assert (DAY, 3, 2, 1, 20.0) in scoring.build_daily_summary(spark, layout).collect()
    assert all(path.exists() for path in existing_files)


def test_backfill_after_empty_day_skips_completed_partitions_outside_lookback(
    spark, layout
):
    store_requests(
        spark, layout, [make_request(day, f"2020-03-0{day}") for day in (1, 3, 4, 6)]
    )
    scoring.backfill(spark, "2020-03-01", layout)
    for path in Path(layout.base).glob("scoring/*/ds=2020-03-0[134]/**/*.parquet"):
        path.write_bytes(b"unreadable on purpose")
    store_requests(
        spark,
        layout,
        [make_request(2, "2020-03-02"), make_request(7, "2020-03-07")],
        "next",
    )

    dates_by_stage = scoring.backfill(spark, "2020-03-01", layout, late_days=2)

    assert dates_by_stage["publish"] == [date(2020, 3, 2), date(2020, 3, 7)]


def test_backfill_by_arrival_time_processes_each_late_request_once(spark, layout):
    times = [
        "2020-03-05 23:59:59",
        "2020-03-06 00:00",
        "2020-03-07 00:00",
        "2021-01-01 00:00",
    ]
    stored_at = enumerate(map(datetime.fromisoformat, times))
    arrivals = [{"request_id": i, "stored_at": time} for i, time in stored_at]
    store_requests(spark, layout, [make_request(i) for i in range(4)])
    layout.request_arrivals.replace(make_df(spark, REQUEST_ARRIVALS, arrivals))

    cutoffs = [
        datetime(2020, 3, 7),
        datetime(2020, 3, 7),
        datetime(2022, 1, 1),
        datetime.max,
    ]
    assert [
        scoring.backfill_late_requests(spark, cutoff, layout) for cutoff in cutoffs
    ] == [1, 0, 2, 0]
    assert column(layout.result_store.read(spark), "request_id") == [1, 2, 3]


def test_reading_one_date_prunes_other_partitions(spark, layout):
    store_requests(
        spark,
        layout,
        [make_request(1), make_request(2, "2020-03-06"), make_request(3, None)],
    )
    store_requests(spark, layout, [make_request(4)], "second")

    stored_df = layout.request_store.read_spans(spark, [(DAY, DAY)])

    assert column(stored_df, "request_id") == [1, 4]
    assert all(f"ds={DAY}" in file for file in stored_df.inputFiles())


def test_unpartitioned_store_uses_predicate_pushdown(spark, sample_dir):
    unpartitioned_store = AppendTable(f"{sample_dir}/ride_requests.parquet", REQUESTS)
    plan = get_physical_plan(unpartitioned_store.read_spans(spark, [(DAY, DAY)]))
    assert "GreaterThanOrEqual(timestamp,2020-03-05T00:00)" in plan


def test_rescore_upserts_recent_partitions_and_preserves_older_files(spark, layout):
    recent = [
        make_request(2),
        make_request(3, puborough="West"),
        make_request(4, puborough="East"),
    ]
    store_requests(spark, layout, [make_request(1, "2020-03-04"), *recent])
    scoring.rescore(spark, layout, model_id=1)
    older_files = set(Path(f"{layout.result_store.path}/ds=2020-03-04").iterdir())

    for _ in range(2):
        scoring.rescore(spark, layout, start=DAY)

    stored_df = layout.result_store.read(spark)
    assert collect_as_map(stored_df, "request_id", "model_id") == {
        1: 1,
        2: 2,
        3: 1,
        4: 2,
    }
    assert all(path.exists() for path in older_files)
