"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each ``sql/<name>.sql`` file defines a result as simply as possible, without optimizing for scale, so it serves
as an independent check of the corresponding Spark plan. A ``-- uses:`` line lists its dependencies.
All definitions assume the default settings.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    lines = re.findall(
        r"^-- uses: (.+)$", _load_definitions()[name], flags=re.MULTILINE
    )
    return [dependency for line in lines for dependency in line.split(", ")]


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over the source tables for the named definition, with dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        node = pending.pop()
        graph[node] = _get_dependencies(node)
        pending += [dependency for dependency in graph[node] if dependency not in graph]
    ctes = [
        f"{node} AS (\n{_load_definitions()[node]})"
        for node in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
