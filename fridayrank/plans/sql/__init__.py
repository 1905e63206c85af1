"""Reference DuckDB SQL implementations that the tests use to verify each job's output.

``<name>.sql`` reads the input tables as views. A ``-- uses: a, b`` line declares dependencies on
``a.sql`` and ``b.sql``, making their results available as CTEs.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """List the names of all SQL statements, covering both jobs and shared steps."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
