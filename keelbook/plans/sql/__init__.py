"""DuckDB reference queries that define each job's expected output from the source tables.

The tests compare the Spark jobs against these queries. They are written for clarity, with
cross joins and unpartitioned windows, and are not meant for large datasets. A query can read
another file's result by using that file's name as a table.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def reference_sql(name: str, *extra_folders: Path) -> str:
    """Return the query in `<name>.sql`, with its dependencies prepended as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME.findall(query):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = query

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
