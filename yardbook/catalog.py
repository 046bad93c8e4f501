"""Registry of runnable jobs and the reference SQL queries used to validate their results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("yardbook.plans", "yardbook.models", "yardbook.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job that can be run by name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_jobs.items()))


def get_expected_sql(name: str) -> str | None:
    """Return a job's self-contained DuckDB reference query, or ``None`` if it has none.

    Queries are stored in each job package's ``sql`` directory. A query can declare others as
    dependencies in a ``-- uses:`` line, and these are inlined as CTEs. An ``a as b`` entry
    substitutes ``a`` for the table ``b`` in the queries that follow it.
    """
    candidates = (
        resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    sql_file = next((file for file in candidates if file.is_file()), None)
    if sql_file is None:
        return None
    query = sql_file.read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(query)
    if not uses_match:
        return query
    for dependency in reversed(uses_match[1].split(", ")):
        table, _, alias = dependency.partition(" as ")
        cte_query = get_expected_sql(table) or f"FROM {table}"
        query = f"WITH {alias or table} AS (\n{cte_query})\nSELECT * FROM (\n{query})\n"
    return query
