"""Independent DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each package stores its statements in ``sql/<name>.sql``. They read the snapshot's tables by name, and a
``-- uses: a, b`` line makes other statements available as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in [*_resolve_dependencies(dep), dep]
        )
    )


def has_statement(name: str) -> bool:
    """Return whether the named query has a SQL implementation."""
    return name in _texts()


def statement(name: str) -> str:
    """Return executable SQL for the named statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
