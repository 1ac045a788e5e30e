"""Reference SQL (DuckDB dialect) that defines each job's expected output in terms of the input tables.

The files live in the ``sql`` directories next to the jobs, and tests compare job output against them. Within a file,
``${name}`` includes another file as a subquery. A file that is reused with different inputs reads from relations named
``given_...``, which the including file defines.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FILES = {
    entry.name.removesuffix(".sql"): entry
    for package in ("plumecast.plans", "plumecast.streaming")
    for entry in files(package).joinpath("sql").iterdir()
}


def has_definition(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a SQL file as a self-contained statement, recursively expanding its includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
