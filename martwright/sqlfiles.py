"""Load the DuckDB ``.sql`` reference queries, which define expected results independently of the Spark code.

Each file is a single ``SELECT`` over the feed tables. It may also reference another file's result by file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


def load_sql(name: str, *extra_folders: Path) -> str:
    """Return the query in ``<name>.sql``, with its dependencies prepended as common table expressions."""
    sql_files = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8").strip()
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if (
                dependency in sql_files
                and dependency != query_name
                and dependency not in statements
            ):
                add_with_dependencies(dependency)
        statements[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
