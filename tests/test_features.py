"""Tests for deriving features from trips and incrementally updating the feature table."""

from datetime import datetime
from pathlib import Path

import pytest

from ridecast.jobs import features
from ridecast.operators import joins
from ridecast.operators.features import FeatureRules, ZoneLookup, build_features
from ridecast.plans.inputs import load_feature_rows
from ridecast.schemas import FEATURES, FILE_FEATURES, TRIPS
from ridecast.session import session_settings
from ridecast.sources.workspace import write_table
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_as_map,
    get_physical_plan,
    make_trip,
    write_text_file,
)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_drops_only_trips_that_are_too_long_or_lack_timestamps_or_zones(spark, lookup):
    seconds = [198, -3600, 0, 7199.9, 7200, None]
    trips = [make_trip(i, secs) for i, secs in enumerate(seconds)]
    trips += [
        make_trip(10, pickup=None),
        make_trip(11, dolocationid=99),
        make_trip(12, pulocationid=None),
    ]
    features_df = build_features(make_df(spark, TRIPS, trips), lookup)
    assert collect_as_map(features_df, "trip_id", "duration") == {
        0: 3.3,
        1: -60.0,
        2: 0.0,
        3: 7199 / 60,
    }


def test_rules_configure_min_duration_and_holiday_years(spark, lookup):
    christmas = datetime(2019, 12, 25, 9)
    trips_df = make_df(
        spark, TRIPS, [make_trip(1, 59, christmas), make_trip(2, 60, christmas)]
    )
    rules = FeatureRules(min_minutes=1, holiday_years=None)
    assert collect_as_map(
        build_features(trips_df, lookup), "trip_id", "is_holiday"
    ) == {1: 0, 2: 0}
    assert collect_as_map(
        build_features(trips_df, lookup, rules), "trip_id", "is_holiday"
    ) == {2: 1}


def test_change_borough_is_null_when_a_borough_is_missing(spark, lookup):
    trips_df = make_df(
        spark,
        TRIPS,
        [make_trip(zone_id, dolocationid=zone_id) for zone_id in (2, 3, 4)],
    )
    assert collect_as_map(
        build_features(trips_df, lookup), "trip_id", "change_borough"
    ) == {2: 0, 3: 1, 4: None}


def test_zone_lookup_rejects_duplicate_ids(zones):
    with pytest.raises(ValueError, match="locationid 3 more than once"):
        ZoneLookup(zones.union(zones.filter("locationid = 3")))


def test_feature_plan_avoids_shuffle_and_prunes_fare_column(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(load_feature_rows(spark, sample_dir).select(*FEATURES))
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan
    assert "fare_amount" not in plan


def test_shuffle_join_fallback_matches_broadcast_join(spark, sample_dir, monkeypatch):
    expected = load_feature_rows(spark, sample_dir).select(*FILE_FEATURES).collect()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = load_feature_rows(spark, sample_dir).select(*FILE_FEATURES)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
        assert_same_rows(shuffled_df.collect(), expected)


def test_refresh_overwrites_only_partitions_of_incoming_files(spark, zones, layout):
    names = ["kept.csv", "redone.csv", "emptied 50%=a/b.csv", ""]
    first_batch = [make_trip(i, source_file=name) for i, name in enumerate(names)]
    too_long = [
        make_trip(i, 9000, source_file=name) for i, name in enumerate(names[2:], 5)
    ]
    second_batch = [make_trip(4, source_file=names[1]), *too_long]
    features.refresh_file_features(make_df(spark, TRIPS, first_batch), zones, layout)
    assert column(layout.file_features.read(spark), "source_file") == sorted(names)
    unchanged_files = list_data_files(f"{layout.file_features.path}/part=of-kept.csv")

    for _ in range(2):
        features.refresh_file_features(
            make_df(spark, TRIPS, second_batch), zones, layout
        )

    stored_df = layout.file_features.read(spark)
    assert collect_as_map(stored_df, "trip_id", "source_file") == {
        0: "kept.csv",
        4: "redone.csv",
    }
    assert unchanged_files and unchanged_files <= list_data_files(
        layout.file_features.path
    )


def test_zone_upsert_matches_full_rebuild_and_is_idempotent(spark, zones, layout):
    trips_df = make_df(
        spark,
        TRIPS,
        [make_trip(zone_id, dolocationid=zone_id) for zone_id in range(1, 8)],
    )
    features.refresh_file_features(trips_df, write_table(zones, layout.zones), layout)
    zone_updates = [
        "1,North,renamed,",
        "2,,,",
        "4,West,,",
        "5,A,,",
        "5,B,,",
        "6,South,,",
    ]
    write_text_file(layout.zone_file, zone_updates)

    changes_df = features.upsert_zones(trips_df, layout)

    assert collect_as_map(changes_df, "trip_id", "action") == {
        2: "update",
        4: "update",
        6: "insert",
    }
    assert column(features.read_rejected_zone_lines(spark, layout), "locationid") == [
        5,
        5,
    ]
    rebuilt_df = build_features(
        trips_df, ZoneLookup(features.read_zones(spark, layout))
    )
    stored_df = layout.file_features.read(spark)
    assert_same_rows(stored_df.collect(), rebuilt_df.select(*FILE_FEATURES).collect())
    assert features.upsert_zones(trips_df, layout).isEmpty()
