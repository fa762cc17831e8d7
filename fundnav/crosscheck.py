"""Independent reference implementations of the jobs, in plain DuckDB SQL.

Each package has one file per result in its ``sql`` directory. The queries read the input tables as views of
the same name, and favour readability over scalability. Tests compare job output against them; the jobs
themselves never use them.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive ``-- uses:`` dependencies of ``name`` in topological order, followed by ``name``."""
    match = _USES_PATTERN.search(_load_statements()[name])
    dependencies = [
        dep
        for direct in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct)
    ]
    return [*dict.fromkeys(dependencies), name]


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_crosscheck(name: str) -> bool:
    return name in _load_statements()
