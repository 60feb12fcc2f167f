"""DuckDB reference queries that define the jobs' expected output, for comparison in tests."""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job ``name`` has a reference query. Estimates and models have none."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query over the input tables.

    Other SQL files that it references by name are inlined as common table expressions.
    """
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = sorted(
        set(_RELATION_PATTERN.findall(query)) & _find_sql_files().keys()
    )
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_statement(cte_name)})" for cte_name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
