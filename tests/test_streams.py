"""Tests for streaming restarts, crash recovery and late data. Corrupt inputs are synthetic."""

import os
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from ridecast.models.store import ModelStore
from ridecast.models.walker import TraversalLimits
from ridecast.schemas import FORM_POSTS, MESSAGES, STREAM_RESULTS, TRIPS
from ridecast.sources.stores import AppendTable, ConnectorTable, FileTable
from ridecast.sources.tables import stream_table
from ridecast.sources.topics import EARLIEST, FolderTopic, convert_kafka_records
from ridecast.sources.workspace import get_shared_folder
from ridecast.streaming import intake, monitors
from ridecast.streaming.scoring import read_message_outcomes, start_scoring
from tests.odd_rows import VALID_CSV_LINE, make_message_value
from tests.support import (
    DEFAULT_INPUTS,
    column,
    make_df,
    collect_as_map,
    make_trip,
    write_text_file,
    write_parquet,
)

TEN_O_CLOCK = datetime(2020, 3, 5, 10)
KAFKA_RECORD_SCHEMA = {
    "key": "binary",
    **MESSAGES,
    "partition": "int",
    "offset": "bigint",
}


@pytest.fixture
def topic(layout) -> FolderTopic:
    return FolderTopic(layout.messages, start=EARLIEST)


def make_message(
    message_id: int, value: bytes = make_message_value(), time=TEN_O_CLOCK
) -> dict:
    return {"message_id": message_id, "value": value, "timestamp": time}


def publish(spark, topic, batch_name: str, *messages: dict) -> None:
    topic.publish(make_df(spark, MESSAGES, messages), batch_name)


def crash_when_writing_to(table: FileTable, monkeypatch, start_query) -> None:
    """Run a stream that fails partway through a batch's writes, before the checkpoint commit."""
    method_name = "append" if isinstance(table, AppendTable) else "replace"
    original_write = getattr(type(table), method_name)

    def failing_write(self, *args):
        if self is table:
            raise OSError("disk full")
        original_write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(type(table), method_name, failing_write)
        start_query().awaitTermination()


def test_quarantines_invalid_messages_and_ignores_other_topics(spark, layout, topic):
    unknown_borough_value = make_message_value(puborough="West")
    publish(
        spark,
        topic,
        "a",
        make_message(1),
        make_message(2, b"\x8b\xfe"),
        make_message(3, unknown_borough_value),
    )
    publish(spark, FolderTopic(layout.messages, "smoke_test"), "b", make_message(4))

    start_scoring(spark, layout, topic).awaitTermination()

    assert collect_as_map(
        layout.stream_results.read(spark), "message_id", "prediction"
    ) == {1: 20.0}
    quarantined = collect_as_map(
        layout.unscored_messages.read(spark), "status", "value"
    )
    assert quarantined == {
        "unreadable": b"\x8b\xfe",
        "unknown_borough": unknown_borough_value,
    }


def test_empty_batch_writes_no_output(spark, layout, topic):
    publish(spark, topic, "nothing")
    start_scoring(spark, layout, topic).awaitTermination()
    assert not list(Path(layout.stream_results.path).glob("*"))
    assert read_message_outcomes(spark, layout).isEmpty()


@pytest.mark.parametrize("drop_repeats", [False, True])
def test_first_start_skips_backlog_and_restart_loses_no_messages(
    spark, layout, drop_repeats
):
    topic = FolderTopic(layout.messages)
    start_query = partial(
        start_scoring, spark, layout, topic, drop_repeats=drop_repeats
    )
    publish(spark, topic, "backlog", make_message(5), make_message(6, b"{oops"))
    start_query().awaitTermination()
    publish(
        spark,
        topic,
        "while-down",
        make_message(1, time=datetime(1999, 1, 1)),
        make_message(7, b""),
    )

    for _ in range(2):
        start_query().awaitTermination()

    statuses = collect_as_map(
        read_message_outcomes(spark, layout), "message_id", "status"
    )
    assert statuses == {1: "scored", 7: "unreadable"}
    assert column(topic.read(spark), "message_id") == [1, 5, 6, 7]


def test_first_start_on_empty_topic_persists_starting_position(spark, layout):
    topic = FolderTopic(layout.messages)
    start_scoring(spark, layout, topic).awaitTermination()
    publish(spark, topic, "first", make_message(1))
    start_scoring(spark, layout, topic).awaitTermination()
    assert column(layout.stream_results.read(spark), "message_id") == [1]


def test_skips_backlog_without_opening_files(spark, layout):
    write_text_file(f"{layout.messages}/unreadable.parquet", ["not Parquet"])
    start_scoring(spark, layout, FolderTopic(layout.messages)).awaitTermination()
    assert read_message_outcomes(spark, layout).isEmpty()


def test_stream_compacts_output_batches(spark, layout, topic):
    for i in range(3):
        publish(
            spark, topic, f"delivery-{i}", make_message(i), make_message(10 + i, b"")
        )
        start_scoring(spark, layout, topic, compact_every=2).awaitTermination()

    assert column(read_message_outcomes(spark, layout), "message_id") == [
        0,
        1,
        2,
        10,
        11,
        12,
    ]
    for table in (layout.stream_results, layout.unscored_messages):
        assert len(list(Path(table.path).glob("batch=*"))) == 1


def test_retraining_retains_model_used_by_interrupted_batch(
    spark, layout, topic, monkeypatch
):
    old_model, new_model = ModelStore(spark, layout.models).load_all()
    layout.models = f"{layout.base}/own_models"
    store = ModelStore(spark, layout.models)
    start_query = partial(start_scoring, spark, layout, topic)
    store.save(old_model, model_id=1)
    publish(spark, topic, "before", make_message(1))
    crash_when_writing_to(layout.stream_results, monkeypatch, start_query)
    store.save(new_model, model_id=2)

    for _ in range(2):
        start_query().awaitTermination()
    store.retire()

    assert collect_as_map(
        layout.stream_results.read(spark), "message_id", "model_id"
    ) == {1: 1}
    assert store.model_ids() == [2]


def test_restart_uses_latest_model_without_rescoring(spark, layout, topic):
    publish(
        spark,
        topic,
        "before",
        make_message(1),
        make_message(2, make_message_value(puborough="East")),
    )
    start_scoring(spark, layout, topic, model_id=1).awaitTermination()
    publish(spark, topic, "meanwhile", make_message(3))

    for _ in range(2):
        start_scoring(spark, layout, topic).awaitTermination()

    assert collect_as_map(
        layout.stream_results.read(spark), "message_id", "model_id"
    ) == {1: 1, 3: 2}


def test_interrupted_batch_replays_with_original_model(
    spark, layout, topic, monkeypatch
):
    new_borough_value = make_message_value(puborough="East")
    publish(spark, topic, "before", make_message(1), make_message(2, new_borough_value))
    start_with_old_model = partial(start_scoring, spark, layout, topic, model_id=1)
    crash_when_writing_to(layout.unscored_messages, monkeypatch, start_with_old_model)
    publish(spark, topic, "meanwhile", make_message(3, new_borough_value))

    start_scoring(spark, layout, topic).awaitTermination()

    outcomes_df = read_message_outcomes(spark, layout)
    assert collect_as_map(outcomes_df, "message_id", "model_id") == {
        1: 1,
        2: None,
        3: 2,
    }


def test_deduplicates_across_crash_and_restart(spark, layout, topic, monkeypatch):
    def start_query():
        return start_scoring(spark, layout, topic, drop_repeats=True)

    publish(
        spark,
        topic,
        "first",
        make_message(1),
        make_message(1),
        make_message(2, b"{oops"),
    )
    crash_when_writing_to(layout.unscored_messages, monkeypatch, start_query)
    publish(
        spark,
        topic,
        "weeks-later",
        make_message(1),
        make_message(2, b"{oops"),
        make_message(3),
    )
    start_query().awaitTermination()

    statuses = collect_as_map(
        read_message_outcomes(spark, layout), "message_id", "status"
    )
    assert statuses == {1: "scored", 2: "unreadable", 3: "scored"}
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_routes_posts_exactly_once_despite_crash(spark, layout, topic, monkeypatch):
    def start_routing():
        return intake.start_post_routing(spark, layout, topic)

    form_fields = {name: str(value) for name, value in DEFAULT_INPUTS.items()}
    posts = [
        {
            "post_id": post_id,
            "endpoint": endpoint,
            "received_at": TEN_O_CLOCK,
            **form_fields,
        }
        for post_id, endpoint in enumerate(
            ["/predict", "/predict_streaming", "/Predict"]
        )
    ]
    write_parquet(f"{layout.form_posts}/a.parquet", FORM_POSTS, posts)

    crash_when_writing_to(layout.stray_posts, monkeypatch, start_routing)
    start_scoring(spark, layout, topic).awaitTermination()
    start_routing().awaitTermination()
    start_scoring(spark, layout, topic).awaitTermination()

    assert column(layout.request_store.read(spark), "request_id") == [0]
    assert column(layout.stream_results.read(spark), "message_id") == [1]
    assert column(layout.stray_posts.read(spark), "post_id") == [2]


def test_each_trip_file_is_read_once(spark, layout):
    write_text_file(layout.zone_file, ["1,North,,", "3,South,,"])
    for file_name in ("a.csv", "b.csv"):
        write_text_file(
            f"{layout.trip_files}/{file_name}",
            ["VendorID,...", VALID_CSV_LINE, "cut,short"],
        )
        intake.start_trip_features(spark, layout).awaitTermination()

    assert column(layout.streamed_features.read(spark), "file_name") == [
        "a.csv",
        "b.csv",
    ]
    assert column(layout.streamed_bad_lines.read(spark), "line") == ["cut,short"] * 2


def test_reads_trip_file_with_old_modification_time(spark, layout):
    write_text_file(layout.zone_file, ["1,North,,", "3,South,,"])
    for file_name, year in (("new.csv", 2020), ("restored.csv", 2018)):
        write_text_file(f"{layout.trip_files}/{file_name}", [VALID_CSV_LINE])
        os.utime(
            f"{layout.trip_files}/{file_name}", (datetime(year, 1, 1).timestamp(),) * 2
        )
        intake.start_trip_features(spark, layout).awaitTermination()

    assert column(layout.streamed_features.read(spark), "file_name") == [
        "new.csv",
        "restored.csv",
    ]


def test_duplicate_burst_is_partially_deduplicated_before_shuffle(spark, layout, topic):
    publish(spark, topic, "storm", *[make_message(1)] * 5000, make_message(2))

    query = start_scoring(spark, layout, topic, drop_repeats=True)
    query.awaitTermination()

    assert column(layout.stream_results.read(spark), "message_id") == [1, 2]
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.customMetrics["numDroppedDuplicateRows"]
        < spark.sparkContext.defaultParallelism
    )


def test_streams_support_forest_too_large_to_broadcast(
    spark, layout, topic, monkeypatch
):
    large_forest = replace(
        ModelStore(spark, layout.models).load(),
        limits=TraversalLimits(broadcast_bytes=0),
    )
    monkeypatch.setattr(ModelStore, "load", lambda *_: large_forest)
    publish(spark, topic, "a", make_message(1), make_message(2, b""))
    initial_scratch_dirs = os.listdir(get_shared_folder(spark))

    start_scoring(spark, layout, topic).awaitTermination()
    monitors.start_request_health(spark, layout, topic).awaitTermination()

    assert collect_as_map(
        layout.stream_results.read(spark), "message_id", "prediction"
    ) == {1: 20.0}
    assert layout.hourly_health.read(spark).collect() == [
        (TEN_O_CLOCK, 2, 1, 1, 20.0, 20.0)
    ]
    assert sorted(os.listdir(get_shared_folder(spark))) == sorted(initial_scratch_dirs)


def test_connector_table_completes_partially_written_batch(spark, tmp_path):
    table = ConnectorTable("orc", STREAM_RESULTS, {"path": str(tmp_path)})
    results = [{"message_id": message_id} for message_id in (1, 1, 2)]
    for batch_name, rows in (
        ("a", results[:1]),
        ("a", results),
        ("a", results),
        ("b", results[:1]),
    ):
        table.append(make_df(spark, STREAM_RESULTS, rows), batch_name)

    assert column(table.read(spark), "message_id") == [1, 1, 1, 2]


def test_replayed_batch_is_counted_once(spark, layout, topic, monkeypatch):
    def start_query():
        return monitors.start_request_health(spark, layout, topic)

    publish(spark, topic, "first", make_message(1))
    start_query().awaitTermination()
    publish(spark, topic, "second", make_message(2))
    crash_when_writing_to(layout.hourly_health, monkeypatch, start_query)
    start_query().awaitTermination()

    assert column(layout.hourly_health.read(spark), "messages") == [2]


def test_late_message_updates_its_hourly_window(spark, layout, topic):
    later_timestamp = datetime(2021, 1, 1)
    batches = {
        "first": [make_message(1), make_message(2, b"", later_timestamp)],
        "late": [
            make_message(
                3, make_message_value(trip_distance=9), datetime(2020, 3, 5, 10, 59, 59)
            )
        ],
    }
    for batch_name, messages in batches.items():
        publish(spark, topic, batch_name, *messages)
        monitors.start_request_health(spark, layout, topic).awaitTermination()

    assert sorted(layout.hourly_health.read(spark).collect()) == [
        (TEN_O_CLOCK, 2, 2, 0, 30.0, 40.0),
        (later_timestamp, 1, 0, 1, None, None),
    ]


def test_late_ride_updates_its_seven_sliding_windows(spark, zones, layout):
    for ride in (
        make_trip(1, 17 * 60, datetime(2018, 3, 11)),
        make_trip(2, 24 * 60, datetime(2018, 3, 5)),
    ):
        write_parquet(
            f"{layout.finished_rides}/{ride['trip_id']}.parquet", TRIPS, [ride]
        )
        monitors.start_model_error(zones, layout).awaitTermination()

    mae_by_window = collect_as_map(
        layout.weekly_errors.read(spark), "window_start", "mae"
    )
    assert len(mae_by_window) == 13
    assert [mae_by_window[date(2018, 3, day)] for day in (4, 5, 6)] == [4.0, 3.5, 3.0]


def test_kafka_fallback_ids_differ_across_partitions(spark):
    records = [
        {"partition": partition, "offset": 5, "key": b"no id"}
        for partition in (0, 1, 1)
    ]
    messages_df = convert_kafka_records(
        make_df(spark, KAFKA_RECORD_SCHEMA, records).drop("message_id")
    )
    assert dict(messages_df.dtypes) == MESSAGES
    assert column(messages_df, "message_id") == [-(2**48) - 6, -(2**48) - 6, -6]


def test_deduplicates_kafka_records_by_key(spark, layout, tmp_path):
    records = [
        make_message(None) | {"key": b"42", "partition": 0, "offset": offset}
        for offset in range(2)
    ]
    write_parquet(tmp_path / "log" / "a.parquet", KAFKA_RECORD_SCHEMA, records)
    records_df = stream_table(spark, str(tmp_path / "log"), KAFKA_RECORD_SCHEMA).drop(
        "message_id"
    )
    topic = SimpleNamespace(
        name="requests", read_stream=lambda _: convert_kafka_records(records_df)
    )

    start_scoring(spark, layout, topic, drop_repeats=True).awaitTermination()

    assert column(read_message_outcomes(spark, layout), "message_id") == [42]
