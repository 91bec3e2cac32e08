"""Reference SQL definitions for validating query results with DuckDB.

Each package stores its statements in `sql/<name>.sql`. They express the rules as literally as
possible and are not meant to scale. Besides the input tables, a statement may select from the
dependencies listed in its `-- uses: a, b` header. A `-- swaps: a for b` header replaces `a` with
`b` in the statement and all of its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_header_list(statement: str, keyword: str) -> list[str]:
    lines = re.findall(rf"^-- {keyword}: (.+)$", statement, re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]


def build_standalone_sql(statement: str) -> str:
    """Return `statement` with all of its dependencies prepended as CTEs."""
    overrides = dict(
        item.split(" for ") for item in _parse_header_list(statement, "swaps")
    )
    ctes = {new: definition(new) for new in overrides.values()}
    ctes |= {old: f"SELECT * FROM {new}" for old, new in overrides.items()}

    def add_dependencies(query_sql: str) -> None:
        for name in _parse_header_list(query_sql, "uses"):
            if name in ctes:
                continue
            if _parse_header_list(_load_statements()[name], "swaps"):
                ctes[name] = definition(name)
            else:
                add_dependencies(_load_statements()[name])
                ctes[name] = _load_statements()[name]

    add_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def definition(name: str) -> str:
    """Return standalone reference SQL for query `name` that depends only on the input tables."""
    return build_standalone_sql(_load_statements()[name])


def has_definition(name: str) -> bool:
    return name in _load_statements()
