"""Reference DuckDB SQL statements for validating the results of the Spark queries.

Each statement is in the ``sql`` directory next to its query, reads the input tables by name and
favours readability over performance. ``{{name}}`` expands to the named subquery in ``sql/parts``.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent


def load_sql_statements() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    subqueries = {
        path.stem: path.read_text("utf-8") for path in _ROOT.glob("*/sql/parts/*.sql")
    }

    def render(sql: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(subqueries[match[1]])})", sql
        )

    sql_files = sorted(_ROOT.glob("*/sql/*.sql"))
    return {path.stem: render(path.read_text("utf-8")) for path in sql_files}
