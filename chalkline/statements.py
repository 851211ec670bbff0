"""Reference SQL statements for the job outputs, in the DuckDB dialect.

Each statement is a `.sql` file next to the job's code, written independently of it and not tuned
for scale. Analysts can use them to verify a result on an extract, and the tests compare the jobs
against them. A statement may reference source tables and, by file name, other statements.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_statement_names() -> set[str]:
    """Return the names of all statements, including helpers."""
    return set(_load_sql_files())


def build_statement(name: str, /, **replaced: str) -> str:
    """Build self-contained SQL for the statement `name`; see `prepend_dependency_ctes`."""
    return prepend_dependency_ctes(_load_sql_files()[name], **replaced)


def prepend_dependency_ctes(sql: str, /, **replaced: str) -> str:
    """Prepend the statements that `sql` depends on, directly or transitively, as CTEs.

    `replaced` overrides the SQL of individual statements by name.
    """
    sql_by_name = _load_sql_files() | replaced
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_statements(sql)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_referenced_statements(sql_by_name[name])
            pending.extend(dependencies[name])
    if not dependencies:
        return sql
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})" for name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _find_referenced_statements(sql: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & list_statement_names()
    )
