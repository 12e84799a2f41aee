"""Load the reference ``.sql`` files that define each query's expected result in DuckDB's dialect.

A file may use ``{{name}}`` to include the contents of ``plans/sql/shared/<name>.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def expand_includes(sql: str) -> str:
    """Recursively replace each ``{{name}}`` include with its shared SQL fragment."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: expand_includes(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )


def load_equivalent_sql(query: Callable) -> str | None:
    """Load a query function's SQL from the ``sql`` folder next to its module, or return None if there is none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_includes(path.read_text("utf-8")) if path.exists() else None
