"""Reference queries in plain DuckDB SQL, used as readable specifications to test the jobs against.

Each query is stored next to its job as ``<job>.sql``. The queries favour readability over speed, for example
by using correlated subqueries. A ``-- uses: a, b`` line declares a query's dependencies on other queries.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"

_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the job has a reference query. Jobs based on a trained model or a sketch cannot have one."""
    return name in _SQL_FILES


def build_plain_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _parse_dependencies(current)
        pending += [dep for dep in graph[current] if dep not in graph]
    cte_names = TopologicalSorter(graph).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _parse_dependencies(name: str) -> list[str]:
    lines = _SQL_FILES[name].read_text().splitlines()
    return [
        dep.strip()
        for line in lines
        if line.startswith(DEPENDENCY_PREFIX)
        for dep in line.removeprefix(DEPENDENCY_PREFIX).split(",")
    ]
