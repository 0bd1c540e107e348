"""Tests for model retention, batch compaction and snapshot replacement, including failure recovery."""

from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ridecast.models.store import ModelStore
from ridecast.schemas import STREAM_RESULTS
from ridecast.sources import folders
from ridecast.sources.compaction import CompactingTable
from ridecast.sources.stores import SnapshotTable
from tests.support import column, make_df

STREAM_ID = uuid4()


@pytest.fixture
def forest(spark, layout):
    return ModelStore(spark, layout.models).load(1)


@pytest.fixture
def table(tmp_path) -> CompactingTable:
    return CompactingTable(str(tmp_path / "results"), STREAM_RESULTS)


def simulate_new_run(monkeypatch) -> None:
    monkeypatch.setattr(folders, "_made_by_this_run", set())


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def append(
    spark, table: CompactingTable, batch_id: int, days_by_id: dict[int, int | None]
) -> None:
    rows = [
        {"message_id": message_id, "timestamp": day and datetime(2020, 3, day)}
        for message_id, day in days_by_id.items()
    ]
    table.append(make_df(spark, STREAM_RESULTS, rows), f"{STREAM_ID}-{batch_id}")


def test_save_retains_only_latest_and_in_use_versions(spark, forest, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    store.save(forest, model_id=1)
    with store.serving("slow run") as served_model:
        for _ in range(3):
            store.save(forest, keep=2)
        store.write_trees(forest)
        assert store.model_ids() == [1, 3, 4] and served_model.nodes.count() == 3

    store.retire()

    assert (
        store.model_ids() == [4]
        and len(list((tmp_path / "store/versions").iterdir())) == 1
    )


def test_version_slots_from_previous_runs_are_reused_not_deleted(
    spark, forest, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path / "store"))
    for depth in (1, 1, 1, 0):
        simulate_new_run(monkeypatch)
        latest_id = store.save(forest.pruned(depth))

    assert store.model_ids() == [latest_id] and store.load().nodes.count() == 1
    assert len({path.parent for path in list_data_files(tmp_path / "store")}) == 2


def test_compaction_preserves_rows_and_ignores_replayed_batch(spark, table):
    for batch_id in (8, 9, 10):
        append(spark, table, batch_id, {1: 4, batch_id: 5, 20 + batch_id: None})
    assert table.compact(spark) == []
    compacted_files = list_data_files(table.path)
    assert len(compacted_files) == 3

    append(spark, table, 10, {1: 4, 10: 5, 30: None})
    table.compact(spark)
    assert list_data_files(table.path) == compacted_files

    append(spark, table, 11, {11: 5})
    table.compact(spark)
    assert {
        path.parent.name for path in compacted_files ^ list_data_files(table.path)
    } == {"ds=2020-03-05"}
    assert len(list_data_files(table.path)) == 3
    assert column(table.read(spark), "message_id") == [
        1,
        1,
        1,
        8,
        9,
        10,
        11,
        28,
        29,
        30,
    ]


@pytest.mark.parametrize("step", ["commit_text", "remove_if_own"])
def test_interrupted_compaction_can_be_retried(spark, table, monkeypatch, step):
    def raise_os_error(*_):
        raise OSError("stopped")

    append(spark, table, 0, {1: 4, 2: 5})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, step, raise_os_error)
        table.compact(spark)
    assert column(table.read(spark), "message_id") == [1, 2]

    append(spark, table, 1, {3: 5})
    table.compact(spark)
    assert (
        column(table.read(spark), "message_id") == [1, 2, 3]
        and len(list_data_files(table.path)) == 2
    )


def test_batches_from_previous_run_are_compacted_and_reported_but_not_deleted(
    spark, table, monkeypatch
):
    append(spark, table, 0, {1: 4})
    simulate_new_run(monkeypatch)
    (stale_dir,) = table.compact(spark)
    assert list_data_files(stale_dir) and column(table.read(spark), "message_id") == [1]


def test_large_partition_is_split_by_file_size_even_with_identical_rows(spark, table):
    single_row_df = make_df(
        spark, STREAM_RESULTS, [{"message_id": 1, "timestamp": datetime(2020, 3, 5)}]
    )
    table.append(
        single_row_df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4_000)))),
        "flood",
    )
    table.compact(spark, file_bytes=16_000)
    assert len(list_data_files(table.path)) == 4 and table.read(spark).count() == 4_000


def test_snapshot_replacement_is_atomic(spark, tmp_path):
    snapshot = SnapshotTable(str(tmp_path), {"id": "bigint"})
    assert snapshot.read(spark).isEmpty()
    for size in range(1, 5):
        previous_df = snapshot.read(spark)
        snapshot.replace(spark.range(size))
        assert (previous_df.count(), snapshot.read(spark).count()) == (size - 1, size)

    with pytest.raises(Exception, match="stopped"):
        snapshot.replace(
            spark.range(1).select(F.raise_error("stopped").cast("bigint").alias("id"))
        )
    assert snapshot.read(spark).count() == 4
