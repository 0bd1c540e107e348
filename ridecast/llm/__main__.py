"""Run a corpus query on a data directory: ``python -m ridecast.llm QUERY DATA_DIR OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridecast.llm import queries
from ridecast.session import build_session
from ridecast.sources.workspace import scratch_space

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the query name, data directory and output directory."""
    parser = argparse.ArgumentParser(
        prog="ridecast.llm", description="Run a corpus query."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data_dir", help="a folder with one NAME.parquet per table")
    parser.add_argument("out", help="a new folder for the result, as Parquet")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the query result as Parquet and clean up its intermediate tables."""
    with scratch_space(spark):
        QUERIES[args.name](spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session(f"ridecast {arguments.name}") as session:
        run(session, arguments)
