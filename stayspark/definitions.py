"""Reference SQL definitions of the job results.

Each package stores its queries in its ``sql`` directory. They run on DuckDB over views of the input
tables, are not optimized for scale, and serve as documentation and as an independent check.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a result has a SQL definition. ML and estimated results have none."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named query, recursively inlining each ``{{other}}`` placeholder as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
