"""Reference SQL definitions of the query results.

Each domain package has one DuckDB statement per query in its `sql` folder. The statements
prioritize clarity over performance, and the tests validate the Spark jobs against them.
A statement can depend on others by listing them in a `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition; randomized and ML-based queries do not."""
    return name in _load_statements()


def build_definition(name: str) -> str:
    """Build the SQL for `name` with its dependencies inlined as CTEs.

    Input tables must be registered under their own names.
    """
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = re.findall(
            r"\w+", " ".join(_USES_PATTERN.findall(statements[current]))
        )
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    ctes = [
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
