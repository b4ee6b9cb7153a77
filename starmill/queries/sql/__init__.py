"""Reference implementations of the built-in queries in DuckDB SQL over the source tables.

Tests compare each query with its reference SQL. The SQL deliberately takes a different approach:
loads merge incrementally, while the SQL derives all versions at once with window functions.

Each file contains one SELECT. Its `-- uses:` line lists the files it depends on, mostly in
`shared/`. A name such as `runs.daily` selects one of several definitions of the relation `runs`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def _read_sql(name: str) -> str:
    path = _SQL_DIR / f"{name}.sql"
    return (path if path.is_file() else _SQL_DIR / "shared" / f"{name}.sql").read_text(
        "utf-8"
    )


def build_statement(name: str, **ctes: str) -> str:
    """Build the complete SQL statement, with its dependencies as CTEs.

    A SELECT passed as a keyword argument overrides the shared relation of the same name.
    """

    def collect_dependencies(sql: str) -> None:
        for dependency_list in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependency_list.split(", "):
                definition = _read_sql(dependency)
                collect_dependencies(definition)
                ctes.setdefault(dependency.split(".")[0], definition)

    body = _read_sql(name)
    collect_dependencies(body)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{definition})" for cte_name, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"
