"""Tests for reading trip and zone CSV files from a directory. Malformed lines are synthetic."""

import pytest

from ridecast.jobs import features
from ridecast.schemas import TRIP_RECORD
from ridecast.session import session_settings
from ridecast.sources import trip_files
from tests.odd_rows import VALID_CSV_LINE, make_csv_line
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_as_map,
    get_physical_plan,
    write_text_file,
)

HEADER = "VendorID,tpep_pickup_datetime,and so on"
ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    "1,North,a,x",
    "3,South,b,x",
]


def test_parse_lines_assigns_status_to_each_line(spark):
    expected = {
        "": "skipped",
        HEADER: "skipped",
        VALID_CSV_LINE: "good",
        "," * 16: "good",
        make_csv_line(4, "-.5e-3"): "good",
        make_csv_line(6, '"quoted'): "good",
        make_csv_line(7, "3000000000"): "good",
        " ": "wrong_width",
        VALID_CSV_LINE + ",": "wrong_width",
        VALID_CSV_LINE.replace(",", ";"): "wrong_width",
        VALID_CSV_LINE * 500: "wrong_width",
        make_csv_line(0, "3000000000"): "bad_value",
        make_csv_line(1, "2018-02-30 10:00:00"): "bad_value",
        make_csv_line(2, "2018-03-05"): "bad_value",
        make_csv_line(3, "1.0"): "bad_value",
        make_csv_line(3, " 1"): "bad_value",
        make_csv_line(4, "9" * 50_000 + "mi"): "bad_value",
        make_csv_line(16, "$12.50"): "bad_value",
    }
    lines_df = make_df(spark, {"line": "string"}, [{"line": line} for line in expected])
    assert (
        collect_as_map(trip_files.parse_lines(lines_df), "line", "status") == expected
    )


def test_parsing_preserves_file_names_and_quarantines_malformed_lines(spark, layout):
    bad_line = make_csv_line(10, "free")
    write_text_file(
        f"{layout.trip_files}/march+april 50%.csv",
        [HEADER, "", VALID_CSV_LINE, bad_line],
        "\r\n",
    )
    write_text_file(
        f"{layout.trip_files}/may.csv", [HEADER, VALID_CSV_LINE, HEADER, VALID_CSV_LINE]
    )

    parsed_df = features.parse_trip_files(spark, layout, features.RIDE_FIELDS)

    valid_df = trip_files.select_valid_records(parsed_df)
    assert column(valid_df, "file_name") == [
        "march+april 50%.csv",
        "may.csv",
        "may.csv",
    ]
    rejected_df = spark.read.parquet(f"{layout.parsed_lines}/status=bad_value")
    assert collect_as_map(rejected_df, "file_name", "line") == {
        "march+april 50%.csv": bad_line
    }


def test_filter_does_not_duplicate_regex_evaluation(spark, layout):
    write_text_file(f"{layout.trip_files}/a.csv", [VALID_CSV_LINE])
    parsed_df = trip_files.parse_lines(trip_files.read_lines(spark, layout.trip_files))
    assert (
        get_physical_plan(trip_files.select_valid_records(parsed_df)).count("RLIKE")
        == 1
    )


def test_zone_load_deduplicates_ids_and_reports_rejected_lines(spark, layout):
    conflicting = ["7,East,a,x", "7,East,a,"]
    malformed = ["tbd,East,a,x", "8,East", "9,a,b,c,d", '10,"open,b,c']
    valid = ['4,"Hill, ""Old""", b ,', '"+04","Hill, ""Old"""," b ",""', "5,,,"]
    write_text_file(
        layout.zone_file, [*ZONE_LINES[:1], *conflicting, *malformed, *valid, ""]
    )

    zones_df = features.load_zone_file(spark, layout)

    assert_same_rows(
        zones_df.collect(), [(4, 'Hill, "Old"', " b ", None), (5, None, None, None)]
    )
    assert collect_as_map(
        features.read_rejected_zone_lines(spark, layout), "line", "status"
    ) == (
        dict.fromkeys(conflicting, "conflicting_id")
        | dict.fromkeys(malformed, "bad_line")
    )


def test_feature_job_overwrites_existing_table(spark, layout):
    write_text_file(layout.zone_file, ZONE_LINES)
    write_text_file(f"{layout.trip_files}/a.csv", [VALID_CSV_LINE] * 3)
    features.features_from_files(spark, layout)
    write_text_file(
        f"{layout.trip_files}/a.csv",
        [VALID_CSV_LINE, VALID_CSV_LINE, make_csv_line(8, "2")],
    )

    rows = features.features_from_files(spark, layout).collect()

    assert rows == [(1, 2.5, 10.0, "North", "South", 1, 2, 10, 3, 0)] * 2


def test_reordered_extra_and_quoted_columns_give_the_same_features(spark, layout):
    def reorder_and_quote(line: str) -> str:
        return ",".join(
            f'"{field}"' for field in ['a, ""b""', *reversed(line.split(","))]
        )

    header = ",".join(TRIP_RECORD)
    bad_line = make_csv_line(3, "two")
    lines = [
        header,
        "",
        *[VALID_CSV_LINE] * 30,
        header,
        make_csv_line(10, "free"),
        bad_line,
    ]
    write_text_file(layout.zone_file, ZONE_LINES)
    write_text_file(
        f"{layout.trip_files}/plain.csv",
        ["\ufeff" + header.upper(), *lines[1:]],
        "\r\n",
    )
    write_text_file(
        f"{layout.trip_files}/quoted.csv", list(map(reorder_and_quote, lines))
    )
    write_text_file(
        f"{layout.trip_files}/short.csv",
        [header.replace("trip_distance", "km"), VALID_CSV_LINE],
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = features.features_by_header(spark, layout).collect()

    ride = (1, 2.5, 10.0, "North", "South", 1, 2, 10, 3, 0)
    assert_same_rows(rows, [("plain.csv", *ride), ("quoted.csv", *ride)] * 31)
    rejected_df = spark.read.parquet(f"{layout.parsed_lines}/status=bad_value")
    assert column(rejected_df, "line") == sorted(
        [bad_line, reorder_and_quote(bad_line), header]
    )
    reasons = collect_as_map(
        spark.read.parquet(layout.unusable_files), "file_name", "reason"
    )
    assert reasons == {"short.csv": "not named exactly once: trip_distance"}


@pytest.mark.parametrize(
    "job", [features.features_from_files, features.features_by_header]
)
def test_job_without_valid_records_raises_and_preserves_existing_table(
    spark, layout, job
):
    write_text_file(layout.zone_file, ZONE_LINES)
    write_text_file(
        f"{layout.trip_files}/a.csv", [",".join(TRIP_RECORD), VALID_CSV_LINE]
    )
    job(spark, layout)
    write_text_file(
        f"{layout.trip_files}/a.csv",
        [",".join(TRIP_RECORD), f"new column,{VALID_CSV_LINE}"],
    )

    with pytest.raises(ValueError, match="no feature rows"):
        job(spark, layout)

    assert features.read_features(spark, layout).count() == 1
