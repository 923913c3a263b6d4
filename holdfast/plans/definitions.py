"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored next to its query as ``<query>.sql``. They are written for clarity rather than scale, share
no code with the operators, and provide the expected results in tests. A definition can reference
others as tables by declaring them as dependencies in a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    paths, statements = find_definition_files(), {}

    def add_with_dependencies(definition_name: str) -> None:
        sql = paths[definition_name].read_text()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(definition_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
