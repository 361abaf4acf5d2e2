"""Load the DuckDB reference queries that tests check job results against, from the `sql/` directories beside the jobs.

A SQL file can declare dependencies on other files in its first line: `-- uses: a, b`.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def list_definition_files() -> dict[str, Path]:
    """Return the SQL file paths keyed by result name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _parse_dependencies(sql: str) -> list[str]:
    first_line = sql.lstrip().partition("\n")[0]
    return (
        first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )


def inline_dependencies(sql: str) -> str:
    """Inline the transitive dependencies of `sql` as CTEs, so the query references only raw tables."""
    files, ctes = list_definition_files(), {}

    def add_ctes(names: list[str]) -> None:
        for name in names:
            dependency_sql = files[name].read_text(encoding="utf-8")
            add_ctes(_parse_dependencies(dependency_sql))
            ctes.setdefault(name, f"{name} AS MATERIALIZED (\n{dependency_sql})")

    add_ctes(_parse_dependencies(sql))
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )


def load_sql_definition(name: str) -> str:
    """Load the named query with its dependencies inlined."""
    return inline_dependencies(
        list_definition_files()[name].read_text(encoding="utf-8")
    )
