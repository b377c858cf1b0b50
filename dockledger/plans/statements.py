"""Reference SQL implementations of the jobs, in DuckDB's dialect.

The statements favor clarity over scalability and share no code with the operators, so they serve
as an independent check. Each is a file in ``sql/`` named after what it computes. A
``-- uses: a, b`` directive declares the other statements that it references as tables.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all statements, including both jobs and shared steps."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _resolve_dependencies(dependency.strip(), resolved)
    resolved.setdefault(name, sql)
    return resolved


def build_query(name: str) -> str:
    """Build a query with its dependencies as CTEs. Input tables must be registered by name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
