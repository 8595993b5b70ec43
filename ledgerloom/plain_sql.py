"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each statement is stored in ``sql/<name>.sql`` next to the code it verifies. A ``-- uses: a, b`` line
makes the statements ``a`` and ``b`` available to it as common table expressions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build the statement ``name`` with its dependencies as CTEs. It expects views named after the source tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
