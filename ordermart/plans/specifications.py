"""Reference implementations of the jobs, written in plain DuckDB SQL over the raw tables.

Each file in `sql/` defines a table of the same name and may reference the others. A directive such as
`-- given: bronze_rows = combined_bronze` evaluates a file with one table substituted for another.
The queries favor readability over performance; the tests compare each job's output with its query's.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def load_specification(name: str) -> str:
    """Return a self-contained query for the table `name`."""
    return compose_query(f"SELECT * FROM {name}")


def compose_query(query: str, **overrides: str) -> str:
    """Prepend the dependencies of `query` as CTEs. `overrides` maps table names to queries that replace their files."""
    known_tables, ctes = names(), {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in known_tables and name not in ctes:
                body = overrides.get(name) or (_SQL_DIR / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                if directive := re.search(
                    r"^-- given: (\w+) = (\w+)$", body, re.MULTILINE
                ):
                    body = compose_query(
                        body, **{directive[1]: f"SELECT * FROM {directive[2]}"}
                    )
                else:
                    resolve_dependencies(body)
                ctes[name] = f"{name} AS (\n{body}\n)"

    resolve_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}" if ctes else query
