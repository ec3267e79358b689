"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The statements favour clarity over speed: they compare all pairs and sort whole groups. They serve
as an executable specification to test the Spark jobs against. A `${name}` placeholder expands to
the common table expressions in `parts/name.sql`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    file_names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's SQL with all placeholders expanded."""
    return expand_placeholders(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with the contents of `parts/name.sql`."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_query_sql(f"parts/{match[1]}"), sql.strip()
    )
