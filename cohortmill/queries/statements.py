"""Build DuckDB statements from the files in the `sql` directory.

Each file is one SELECT over the input tables. A `-- uses: a, b` line declares dependencies on the queries `a` and `b`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query `name`."""
    return with_dependencies(_read_sql(name))


def with_dependencies(query: str) -> str:
    """Prepend the transitive dependencies of `query` as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(_read_sql(name))
                    dependencies[name] = _read_sql(name)

    collect_dependencies(query)
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql}\n)"
        for name, sql in {**dependencies, "answer": query}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
