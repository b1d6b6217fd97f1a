"""Reference SQL for each job, written in DuckDB's dialect against views named after the tables.

The queries favour clarity over performance, and the tests validate the Spark jobs against them. A line such as
``-- uses: flat_events`` declares dependencies on other definitions, which are inlined as CTEs. Timestamps are
timezone-naive UTC.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def _resolve_dependencies(query: str) -> list[str]:
    """Return the query's transitive dependencies in topological order."""
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_SQL_FILES[name].read_text()), name)
        )
    )


def inline_dependencies(query: str) -> str:
    """Return the query with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_SQL_FILES[name].read_text()})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def has_sql_definition(job_name: str) -> bool:
    return job_name in _SQL_FILES


def load_sql_definition(job_name: str) -> str:
    return inline_dependencies(_SQL_FILES[job_name].read_text())
