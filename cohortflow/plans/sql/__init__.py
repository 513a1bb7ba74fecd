"""Reference implementations of the named queries for the sample studio, in plain DuckDB SQL.

The statements are written for clarity rather than scale, and the tests validate the Spark jobs against them.
They select from views named after the input tables. A file's ``-- uses:`` line lists the files that it
depends on; ``x as y`` aliases file or table x as y, unless y is already defined. Files on an
``-- apart:`` line are expanded as self-contained subqueries, so their CTE names do not collide.
"""

from __future__ import annotations

import re
from pathlib import Path


def _sql_path(name: str) -> Path:
    return Path(__file__).with_name(f"{name}.sql")


def has_statement(name: str) -> bool:
    return _sql_path(name).exists()


def load_statement(name: str) -> str:
    """Build a runnable statement from the named SQL file, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_path(cte_name).read_text(encoding="utf-8")
        uses_directive = "".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", uses_directive):
            if (alias or dependency) in ctes:
                continue
            if has_statement(dependency):
                add_cte(dependency)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
        for subquery_name in re.findall(
            r"\w+", "".join(re.findall(r"^-- apart: (.+)$", sql, re.MULTILINE))
        ):
            ctes[subquery_name] = f"{load_statement(subquery_name)}\n"
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
