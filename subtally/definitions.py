"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each `sql/<name>.sql` file specifies a query's expected result, favoring clarity over scalability.
The definitions document the business rules, and the tests validate the Spark jobs against them.
A definition selects from the raw tables or references other definitions by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    inputs = [
        table
        for table in _TABLE_NAME.findall(_load_definitions()[name])
        if table in _load_definitions()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for table in inputs
                    for dependency in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def compile_definition(name: str) -> str:
    """Compile the definition `name` into a self-contained SELECT over the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
