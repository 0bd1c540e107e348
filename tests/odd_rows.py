"""Synthetic edge-case rows to append to the sample tables. Some are deliberately malformed."""

import json
import math
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from ridecast.operators.messages import JSON_KEYS
from ridecast.sources.tables import TABLES
from tests.support import DEFAULT_INPUTS, make_request, make_trip, write_tables

VALID_CSV_LINE = (
    "2,2018-03-05 10:11:12,2018-03-05 10:21:12,1,2.5,1,N,1,3,1,9.5,0,0.5,0,0,0.3,10.3"
)


def make_csv_line(field_index: int, value: str) -> str:
    """Return ``VALID_CSV_LINE`` with one field replaced."""
    fields = VALID_CSV_LINE.split(",")
    fields[field_index] = value
    return ",".join(fields)


def make_message_value(**overrides) -> bytes:
    """Serialize the default inputs, with any overrides, as a JSON message payload."""
    inputs = DEFAULT_INPUTS | overrides
    return json.dumps({key: inputs[name] for name, key in JSON_KEYS.items()}).encode()


def copy_with_edge_cases(sample_dir: str, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir`` with edge-case rows added and return its path."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    borough = tables["saved_models"][0]["pu_labels"][0]
    known_boroughs = {"puborough": borough, "doborough": borough}
    zone_id = next(
        row["locationid"] for row in tables["zones"] if row["borough"] == borough
    )

    tables["zones"] += [
        {"locationid": -7, "borough": ""},
        {"locationid": 2**40, "borough": 'it\'s \\ "odd" > 🚕'},
    ]
    tables["zone_lines"] += [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(
            [
                '"+900","A ""b"", c",,""',
                "901, padded ,x,y",
                '902,"open,x,y',
                "903,a,b,c,d",
            ],
            1000,
        )
    ]
    tables["trips"] += _edge_case_trips(zone_id)
    tables["trip_lines"] += _edge_case_trip_lines() + _reordered_file_lines()
    tables["ride_requests"] += _edge_case_requests(known_boroughs)
    tables["request_arrivals"] += map(
        _add_arrival_time, _edge_case_requests(known_boroughs)
    )
    tables["request_messages"] += _edge_case_messages(known_boroughs)
    tables["form_posts"] += _edge_case_posts(known_boroughs)
    return write_tables(output_dir, **tables)


def _edge_case_trips(zone_id: int) -> list[dict]:
    cases = [
        {"seconds": 7200},
        {"seconds": 7199.9},
        {"seconds": 0},
        {"seconds": -86400 * 400},
        {"seconds": None},
        {"pickup": None},
        {"pickup": datetime(1969, 12, 31, 23, 59, 59, 500000), "seconds": 0.6},
        {"pickup": datetime(2018, 3, 11, 1, 50), "seconds": 1800},
        {"pickup": datetime(2018, 11, 4, 1, 50), "seconds": 1800},
        {"pickup": datetime(2021, 12, 31, 8)},
        {"trip_distance": math.nan},
        {"trip_distance": math.inf},
        {"trip_distance": -math.inf},
        {"trip_distance": -0.0},
        {"trip_distance": None},
        {"passenger_count": None},
        {"passenger_count": -(2**31)},
        {"pulocationid": None},
        {"dolocationid": 123456},
        {"pulocationid": -7, "dolocationid": 2**40},
        {"source_file": "late rides=50%/b.csv"},
    ]
    default_locations = {"pulocationid": zone_id, "dolocationid": zone_id}
    return [
        make_trip(i, **default_locations | case) for i, case in enumerate(cases * 2)
    ]


def _edge_case_trip_lines() -> list[dict]:
    lines = [
        VALID_CSV_LINE,
        VALID_CSV_LINE,
        "," * 16,
        " ",
        make_csv_line(0, "2147483648"),
        make_csv_line(1, "2018-02-30 10:00:00"),
        make_csv_line(2, "2018-03-05 24:00:00"),
        make_csv_line(3, "+007"),
        make_csv_line(4, "1e3"),
        make_csv_line(6, ' "any" text '),
        make_csv_line(7, "9223372036854775808"),
        make_csv_line(10, "NaN"),
        make_csv_line(16, "10.3 "),
    ]
    ids = count()
    return [
        {"line_id": next(ids), "file_name": name, "line_no": line_no, "line": line}
        for name in ("no month+1=50%.csv", "007", "x_2018_03_2019_04.csv")
        for line_no, line in enumerate(lines, 1)
    ]


def _reordered_file_lines() -> list[dict]:
    header = 'note,"DOLocationID",PULOCATIONID,trip_distance,passenger_count,'
    header += "tpep_dropoff_datetime,tpep_pickup_datetime,last"
    times = '2018-03-05 10:21:12,"2018-03-05 10:11:12"'
    records = [
        f'"a, ""b""",3,"1",2.5,"",{times}',
        f'"never closed,3,1,2.5,1,{times.replace('"', "")},x,beyond,"the header',
        f",3,1,2.5,1.0,{times}",
        ",3,1",
        header,
        "",
    ]
    files = {
        "rearranged.csv": [header, *records],
        "named twice.csv": [f"{header},Trip_Distance", *records],
        "": [header, *records],
    }
    return [
        {"line_id": -1, "file_name": name, "line_no": 7 + 600_000 * i, "line": line}
        for name, lines in files.items()
        for i, line in reversed(list(enumerate(lines)))
    ]


def _add_arrival_time(stored: dict) -> dict:
    """Build an arrival record at the next midnight, or one microsecond earlier for odd IDs."""
    timestamp = stored["timestamp"] or datetime(2020, 3, 5)
    next_midnight = datetime.fromordinal(timestamp.toordinal() + 1)
    offset = timedelta(microseconds=stored["request_id"] % 2)
    return {"request_id": stored["request_id"], "stored_at": next_midnight - offset}


def _edge_case_requests(known_boroughs: dict) -> list[dict]:
    cases = [
        {"time": None},
        {"time": "2020-03-05 00:00:00"},
        {"time": "2020-03-05 23:59:59.999999"},
        {"time": "2020-03-06 00:00:00"},
        {"time": "2020-03-08 02:30:00"},
        {"time": "2021-07-01 12:00", "puborough": None},
        dict.fromkeys(DEFAULT_INPUTS),
        {"trip_distance": math.nan},
        {"trip_distance": math.inf},
        {"trip_distance": -math.inf},
        {"trip_distance": -0.0},
        {"pickup_time": 0},
        {"pickup_time": 23},
        {"pickup_time": 2**31 - 1, "passenger_count": -(2**31)},
        {"doborough": known_boroughs["doborough"].upper(), "change_borough": 0},
        {"puborough": "", "change_borough": 2},
    ]
    return [
        make_request(i, **known_boroughs | case) for i, case in enumerate(cases * 2)
    ]


def _edge_case_messages(known_boroughs: dict) -> list[dict]:
    valid_payload = make_message_value(**known_boroughs)
    values = [
        valid_payload,
        b" \n" + valid_payload + b"\r\n",
        valid_payload + b" and more",
        valid_payload + valid_payload,
        valid_payload[:-1],
        b"[" + valid_payload + b"]",
        valid_payload[:-1] + b', "month": "late"}',
        valid_payload[:-1] + b', "note": "\xff"}',
        make_message_value(**known_boroughs, trip_distance="Infinity"),
        make_message_value(**known_boroughs, trip_distance="+INF"),
        make_message_value(**known_boroughs, passenger_count=2**31),
        b"{}",
        None,
    ]
    timestamp = datetime(2020, 3, 8, 2, 30)
    rows = [
        {
            "message_id": i,
            "topic": "duration_requests",
            "value": value,
            "timestamp": timestamp,
        }
        for i, value in enumerate(values)
    ]
    return rows * 3


def _edge_case_posts(known_boroughs: dict) -> list[dict]:
    cases = [
        {"passenger_count": "\x0b05\x0c", "trip_distance": "-nAn"},
        {"passenger_count": "٣", "trip_distance": "+INFINITY"},
        {"passenger_count": "1_000", "trip_distance": "1d"},
        {"month": "-2147483648", "trip_distance": "0x10"},
        {"month": "2147483648", "trip_distance": " 1"},
        {"puborough": 'a "b"\\\n\x00}'},
        dict.fromkeys(DEFAULT_INPUTS),
    ]
    defaults = {
        name: str(value) for name, value in (DEFAULT_INPUTS | known_boroughs).items()
    }
    ids = count()
    return [
        {
            "post_id": next(ids),
            "endpoint": path,
            "received_at": datetime(2020, 3, 8, 2, 30),
        }
        | defaults
        | case
        for path in ("/predict", "/predict_streaming", "")
        for case in cases
    ]
