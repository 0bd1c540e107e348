"""Shared helpers for building test data and comparing results."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.plans.inputs import complete_rows
from ridecast.schemas import (
    BOROUGH_INPUTS,
    DROPOFF,
    MODEL_INPUTS,
    PICKUP,
    Fields,
    to_ddl,
)
from ridecast.sources.tables import TABLES

MONDAY_NOON = datetime(2018, 3, 5, 12)

ZONES = [
    {"locationid": 1, "borough": "North"},
    {"locationid": 2, "borough": "North"},
    {"locationid": 3, "borough": "South"},
    {"locationid": 4, "borough": None},
    {"locationid": 5, "borough": "East"},
]

DEFAULT_INPUTS = {
    "passenger_count": 1,
    "trip_distance": 2.0,
    "puborough": "North",
    "doborough": "South",
    "change_borough": 1,
    "day_of_week": 2,
    "month": 3,
    "pickup_time": 12,
    "is_holiday": 0,
}


def make_trip(
    trip_id: int, seconds: float | None = 600, pickup=MONDAY_NOON, **overrides
) -> dict:
    """Build a trip record that goes from North to South by default."""
    return {
        "trip_id": trip_id,
        PICKUP: pickup,
        DROPOFF: (
            None
            if seconds is None
            else (pickup or MONDAY_NOON) + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 3,
        "source_file": "trips_2018_03_000.csv",
        **overrides,
    }


def make_request(
    request_id: int, time: str | None = "2020-03-05 10:00", **overrides
) -> dict:
    """Build a request record whose default inputs can be scored by the small test models."""
    timestamp = time and datetime.fromisoformat(time)
    return {
        "request_id": request_id,
        **DEFAULT_INPUTS,
        "timestamp": timestamp,
        **overrides,
    }


def make_random_rides(count: int) -> list[dict]:
    """Generate feature rows whose duration depends on distance, hour and pickup borough."""
    rng = random.Random(5)
    delays = {"North": 9, "South": 0, "East": 8, "West": 1}
    rides = []
    for _ in range(count):
        borough = rng.choices(list(delays), [4, 3, 2, 1])[0]
        miles = float(rng.randrange(8))
        hour = rng.randrange(4)
        minutes = 2 * miles + hour + delays[borough] + rng.gauss(0, 2)
        inputs = {"puborough": borough, "trip_distance": miles, "pickup_time": hour}
        rides.append(DEFAULT_INPUTS | inputs | {"duration": minutes})
    return rides


def make_arrow_table(schema: Fields, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: Fields, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_parquet(path: Path | str, schema: Fields, rows: Iterable[dict]) -> None:
    """Write the rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_text_file(path: str, lines: list[str], line_end: str = "\n") -> None:
    """Write the lines to a text file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + line_end for line in lines).encode())


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", TABLES[name], rows)
    return str(data_dir)


def make_small_models() -> dict[str, list[dict]]:
    """Build two single-tree models: ``10 * model_id`` minutes up to 3 miles, double that above.

    Only model 1 has the pickup label "West", and only model 2 has "East".
    """
    models, trees = [], []
    for model_id, extra_label in ((1, "West"), (2, "East")):
        models.append(
            {
                "model_id": model_id,
                "trained_at": datetime(2017, 12, model_id),
                "pu_labels": ["North", "South", extra_label],
                "do_labels": ["South", "North"],
                "input_order": list(MODEL_INPUTS),
            }
        )
        split = {
            "input_no": 3,
            "threshold": 3.0,
            "left_no": 1,
            "right_no": 2,
            "gain": 25.0,
        }
        nodes = [
            {"node_no": 0, "mean_duration": 15.0 * model_id, "row_count": 20, **split},
            {"node_no": 1, "mean_duration": 10.0 * model_id, "row_count": 10},
            {"node_no": 2, "mean_duration": 20.0 * model_id, "row_count": 10},
        ]
        trees.append({"tree_id": 100 + model_id, "model_id": model_id, "nodes": nodes})
    return {"saved_models": models, "model_trees": trees}


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a sorted list."""
    return sorted(value for (value,) in df.select(name).collect())


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns as a dictionary, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def get_scorable_ids(requests_df: DataFrame, data_dir: str) -> list[int]:
    """Return the sorted IDs (first column) that a model trained on ``data_dir`` must score."""
    training_rows = collect_records(complete_rows(requests_df.sparkSession, data_dir))
    known_labels = {
        name: {ride[name] for ride in training_rows} for name in BOROUGH_INPUTS
    }
    return sorted(
        row[0]
        for row in requests_df.dropna(subset=list(MODEL_INPUTS)).collect()
        if all(row[name] in labels for name, labels in known_labels.items())
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            if Path(f"{data_dir}/{name}.parquet").exists():
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
