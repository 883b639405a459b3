"""Load the DuckDB queries that define each job's expected result.

Queries reference the input tables by name. The first line may declare dependencies from ``sql/shared``,
as in ``-- uses: health_lines``, which are included as common table expressions (CTEs). A dependency with
a ``$source`` placeholder is declared with the table to substitute: ``published_health=health_lines``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files("pulselake.queries") / "sql"
_USES_DIRECTIVE = "-- uses:"


def _read_with_dependencies(file: Traversable, ctes: dict[str, str]) -> str:
    """Return the file's SQL statement and recursively add its dependencies to ``ctes`` in topological order."""
    statement = file.read_text(encoding="utf-8")
    if statement.startswith(_USES_DIRECTIVE):
        dependencies, _, statement = statement.removeprefix(_USES_DIRECTIVE).partition(
            "\n"
        )
        for dependency in dependencies.replace(",", " ").split():
            name, _, source = dependency.partition("=")
            if name not in ctes:
                ctes[name] = _read_with_dependencies(
                    _SQL_DIR / "shared" / f"{name}.sql", ctes
                ).replace("$source", source)
    return statement


def expected_sql(job_name: str) -> str:
    """Return a self-contained SQL query for the expected result of ``job_name``."""
    ctes: dict[str, str] = {}
    statement = _read_with_dependencies(_SQL_DIR / f"{job_name}.sql", ctes)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def jobs_with_sql() -> list[str]:
    """Return the sorted names of jobs that have an expected-result query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
