"""Reference DuckDB SQL that defines each query's expected result. Not designed to scale.

The statements are stored in ``sql/`` by query name and expect the tables as views. Tests compare
the Spark results against them. A ``{{name}}`` include expands to the contents of ``sql/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def equivalent_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: equivalent_sql(match[1]), template)


def queries_with_sql() -> list[str]:
    """Return the names of the queries that have an exact SQL equivalent."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
