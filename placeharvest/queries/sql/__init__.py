"""DuckDB SQL equivalents of the queries, run against views named after the input tables.

A statement declares its dependencies on other statements in a ``-- uses:`` line.
"""

import re
from importlib import resources

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    return prepend_dependency_ctes(
        resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def prepend_dependency_ctes(sql: str) -> str:
    dependencies = [
        name for line in _USES_DIRECTIVE.findall(sql) for name in line.split(", ")
    ]
    ctes = ",\n".join(f"{name} AS (\n{load_statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n" if dependencies else sql
