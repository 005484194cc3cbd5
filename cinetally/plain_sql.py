"""Reference SQL that defines the expected result of each query.

The statements live in the ``sql`` directory next to each query and are not designed to scale. They
are written for DuckDB, over views named after the tables, and the tests validate the Spark jobs
against them. Estimates and models only have reference SQL for their underlying exact values.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SHARED_VIEWS_DIR = files("cinetally.sources") / "sql" / "views"


def plain_sql(query: Callable, name: str | None = None) -> str | None:
    """Load a query's reference SQL, or the statement ``name`` in its package; None if missing.

    Any shared views it references are prepended as CTEs, so the statement is self-contained.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{name or query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text()
    ctes = ",\n".join(
        f"{view} AS (\n{body})"
        for view, body in _find_referenced_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _find_referenced_views(statement: str) -> dict[str, str]:
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        sql_file = _SHARED_VIEWS_DIR / f"{name}.sql"
        if sql_file.is_file():
            body = sql_file.read_text()
            views |= _find_referenced_views(body) | {name: body}
    return views
