"""Independent DuckDB SQL reference implementations that tests compare query results against.

Each file is named after its query. A first line such as ``-- with: features AS asked, scored``
lists files in ``shared`` to prepend as common table expressions (CTEs). CTEs that apply the saved
models read from whichever table is aliased as ``asked``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def load_statement(name: str) -> str:
    """Return the full SQL statement for the named query, including its shared CTEs."""
    ctes: dict[str, str] = {}
    body = _read(f"{name}.sql", ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH RECURSIVE {definitions}\nSELECT * FROM (\n{body})"


def load_all_statements() -> dict[str, str]:
    """Return all SQL statements, keyed by query name."""
    filenames = sorted(
        entry.name for entry in _SQL_FOLDER.iterdir() if entry.name.endswith(".sql")
    )
    return {
        name: load_statement(name)
        for name in (name.removesuffix(".sql") for name in filenames)
    }


def _read(path: str, ctes: dict[str, str]) -> str:
    """Return a SQL file's text, recursively adding its dependencies to ``ctes``."""
    sql = _SQL_FOLDER.joinpath(path).read_text(encoding="utf-8")
    directive = re.match(r"-- with: (.*)", sql)
    for dependency in directive[1].split(", ") if directive else []:
        shared_name, _, alias = dependency.partition(" AS ")
        ctes.setdefault(alias or shared_name, _read(f"shared/{shared_name}.sql", ctes))
    return sql
