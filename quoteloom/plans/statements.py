"""Reference DuckDB SQL queries for the jobs, used as an independent check on the Spark code.

``<name>.sql`` defines the expected result of the job or shared step ``name``. The directive
``-- uses: a, b`` includes other statements as common table expressions (CTEs). The directive
``-- replaces: a with b`` substitutes ``b`` for ``a`` throughout the statement's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_statements()


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained query over views named after the input tables.

    ``overrides`` maps dependency names to SQL that replaces their statements.
    """
    body = _load_statements()[name]
    replacements = dict(
        re.findall(r"^-- replaces: (\w+) with (\w+)$", body, re.MULTILINE)
    )
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dep in dependencies.split(", "):
                cte_sql = (
                    overrides.get(dep) or _load_statements()[replacements.get(dep, dep)]
                )
                collect_ctes(cte_sql)
                ctes.setdefault(dep, f"{dep} AS MATERIALIZED (\n{cte_sql}\n)")

    collect_ctes(body)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{body}\n)"
        if ctes
        else body
    )
