"""Reference SQL (DuckDB dialect) for validating the results of the exact queries.

Each statement is stored in the ``sql`` directory next to its query. An optional first line ``-- uses: a, b`` declares
the statements it depends on and reads as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement over a data directory's tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8").strip()
        if sql.startswith(_USES_PREFIX):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
