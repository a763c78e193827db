"""DuckDB SQL reference implementations of the exact queries, over views named after the landing tables.

They serve as an executable specification, and the tests compare each query with its SQL statement. A
statement can select from any other SQL file in this package by file name. Unlike the library, DuckDB keeps
the first occurrence of a duplicate JSON key and parses numbers as doubles, so the statements assume payloads
without duplicate keys and amounts of at most 15 digits.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}

SQL_QUERY_NAMES = sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, inlining its dependencies as CTEs."""
    sql_by_cte: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _SQL_FILES and source not in sql_by_cte:
                add_cte(source)
        sql_by_cte[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_cte.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
