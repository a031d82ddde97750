"""Independent reference implementations of the named queries in plain DuckDB SQL.

The SQL favours clarity over performance, and the tests compare the Spark jobs against it.
Each file references store tables by name and lists the files it depends on in its ``-- uses:``
line. Dates match the named queries' defaults.
"""

from __future__ import annotations

import re
from importlib import resources


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    direct_deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained statement for query ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
