"""Test corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from ridecast.llm import queries
from ridecast.llm.sql import get_query_sql


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.near_duplicate_groups, queries.url_verdicts],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(get_query_sql(query.__name__))
        actual = query(spark, corpus_dir)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
