"""Loader for the DuckDB queries that validate job output.

Each `.sql` file is a single SELECT over the input tables. A `{{name}}` placeholder references the
result of `name.sql`, so each rule is defined only once. `{{rerun name}}` inlines that query as a
subquery, re-evaluating it against any inputs that the enclosing WITH clause has redefined.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_RERUN_PATTERN = re.compile(r"\{\{rerun (\w+)\}\}")


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def check_sql(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as CTEs."""
    queries: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in queries:
            sql = sql_files()[cte_name].read_text(encoding="utf-8")
            for dependency in _REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            queries[cte_name] = _RERUN_PATTERN.sub(
                lambda match: f"({check_sql(match[1])})",
                _REFERENCE_PATTERN.sub(r"\1", sql),
            )

    add_cte(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
