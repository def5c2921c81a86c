"""Loader for the reference SQL definitions stored alongside the jobs.

Each defines a result in plain DuckDB SQL, over views named after the input tables. The tests compare the Spark
jobs' output against them. A first line of ``-- uses: a, b`` declares dependencies on other definitions.
"""

from collections.abc import Sequence
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str, search_dirs: Sequence[Path] = (PACKAGE_DIR,)) -> str:
    """Load ``<name>.sql`` as a single statement, with its transitive dependencies inlined as CTEs."""
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(definition_name: str) -> None:
        sql = sql_files[definition_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                load_with_dependencies(dependency.strip())
        sql_by_name.setdefault(definition_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
