"""DuckDB reference SQL that the tests use to validate the Spark query results.

`NAME.sql` defines the expected result of `NAME`. Lines like `-- uses: a, b` declare dependencies on
other definitions, which are included as CTEs; `a as b` substitutes `a` for `b` throughout the statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

# Regex fragments for the placeholders in the SQL files. RE2 has no lookahead, so the last one enumerates
# every continuation other than 'st', 'nd', 'rd' or 'th'.
_PATTERNS = {
    "{volume}": r"(?:vol\.?|vols\.?|volume|volumes)",
    "{volume_or_part}": r"(?:vol\.?|vols\.?|volume|volumes|part|parts)",
    "{number}": r"(\d+(?:\.\d+)?)",
    "{not_ordinal}": r"\s*(?:$|[^\ssnrt]|s(?:$|[^t])|[nr](?:$|[^d])|t(?:$|[^h]))",
}


def has_reference_sql(query_name: str) -> bool:
    return query_name in _SQL_FILES


def build_reference_sql(query_name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        file_stem, _, alias = reference.partition(" as ")
        if (alias or file_stem) not in ctes:
            sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[alias or file_stem] = sql

    add_cte(query_name)
    statement = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    for placeholder, pattern in _PATTERNS.items():
        statement = statement.replace(placeholder, pattern)
    return f"WITH {statement}\nSELECT * FROM {query_name}"
