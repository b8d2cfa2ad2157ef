"""Reference SQL statements, stored alongside the queries, that define their expected results.

They run on DuckDB against the input tables and favor simplicity over scalability, so that
they share no optimizations with the Spark code they are used to test.
"""

import re
from functools import cache
from importlib.resources import files

from careerrank.config import DEFAULTS

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN)\s+(\w+)")
_FIRST_LOAD_PREFIX = "first_load_"


@cache
def definitions() -> dict[str, str]:
    """Return statements keyed by file name, plus ``first_load_<name>`` variants that exclude late pulls.

    Statements can reference each other by name.
    """
    return _read_sql_files() | {
        f"{_FIRST_LOAD_PREFIX}{name}": restrict_to_first_load(sql)
        for name, sql in _read_sql_files().items()
    }


@cache
def _read_sql_files() -> dict[str, str]:
    folders = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for folder in folders
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        name
        for _, name in _TABLE_REFERENCE_PATTERN.findall(sql)
        if name in definitions()
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_get_definition_dependencies(dep), dep)
        )
    )


def with_definitions(sql: str) -> str:
    """Prepend a statement's dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{definitions()[name]})"
        for name in resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the named definition as a standalone statement that depends only on the input tables."""
    return with_definitions(definitions()[name])


def restrict_to_first_load(sql: str) -> str:
    """Rewrite a statement to read only feed rows from the initial load."""

    def rewrite_table_reference(match: re.Match) -> str:
        keyword, name = match.groups()
        if name.endswith("_feed"):
            return f"{keyword} (FROM {name} WHERE pulled_at < TIMESTAMPTZ '{DEFAULTS.first_load_end.isoformat()}')"
        return (
            f"{keyword} {_FIRST_LOAD_PREFIX}{name}"
            if name in _read_sql_files()
            else match[0]
        )

    return _TABLE_REFERENCE_PATTERN.sub(rewrite_table_reference, sql)


@cache
def _get_definition_dependencies(name: str) -> list[str]:
    return resolve_dependencies(definitions()[name])
