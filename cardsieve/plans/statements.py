"""Reference SQL (DuckDB dialect) for the deterministic jobs. Tests compare job output against it.

`sql/<job>.sql` defines one job's expected result, and `sql/parts` holds shared subqueries. A query references
another by using its name as a table.
"""

import re
from functools import cache
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    return sorted(_read_sql_files("sql"))


def build_sql_query(job: str) -> str:
    """Build a self-contained query over the input tables, with all of the job's dependencies as CTEs."""
    sql_by_name = _read_sql_files("sql") | _read_sql_files("sql/parts")
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = f"{name} AS MATERIALIZED (\n{sql_by_name[name]})"

    add_cte(job)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {job}"


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    entries = files(__package__).joinpath(folder).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }
