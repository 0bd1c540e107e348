"""Tests for running a corpus query by name from the CLI."""

import os

from ridecast.llm.__main__ import QUERIES, parse_arguments, run
from ridecast.sources.workspace import get_shared_folder


def test_query_writes_output_and_removes_intermediate_tables(
    spark, sample_dir, tmp_path
):
    entries_before = set(os.listdir(get_shared_folder(spark)))
    run(
        spark, parse_arguments(["url_verdicts", sample_dir, str(tmp_path / "verdicts")])
    )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == pages.count()
    assert (
        set(os.listdir(get_shared_folder(spark))) == entries_before
        and len(QUERIES) == 10
    )
