"""Brute-force DuckDB SQL reference implementations of selected corpus queries, used in tests."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL statement for the named query."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
