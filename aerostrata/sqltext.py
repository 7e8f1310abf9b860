"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each is stored in a ``.sql`` file next to the equivalent Spark code, and the tests compare their
results. A statement includes another as a subquery with a ``$name`` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement with its subquery placeholders expanded."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the named subquery."""
    return re.sub(r"\$([a-z]\w+)", lambda match: f"(\n{load_sql(match[1])})", sql)
