"""Reference SQL for the queries, which the tests run in DuckDB to get the expected results.

Each statement is a `<name>.sql` file next to the query's code and reads the input tables by name. A
`-- uses: a, b` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _dependencies(name: str) -> dict[str, list[str]]:
    header = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    graph = {name: header[1].split(", ") if header else []}
    for dependency in graph[name]:
        graph |= _dependencies(dependency)
    return graph


def build_statement(name: str) -> str:
    """Build runnable SQL for the named statement, with its transitive dependencies as CTEs."""
    cte_names = TopologicalSorter(_dependencies(name)).static_order()
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_sql_files()
