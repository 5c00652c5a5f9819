"""Catalog of named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]
"""A function that takes a session, an archive directory and optional keyword parameters."""

_QUERY_PACKAGES = (
    "starmart.plans.warehouse",
    "starmart.plans.analyses",
    "starmart.plans.quality",
    "starmart.plans.weather",
    "starmart.plans.traffic",
    "starmart.plans.incremental",
    "starmart.plans.estimates",
    "starmart.plans.models",
    "starmart.streaming",
)
_SQL_PACKAGES = ("starmart.sources", *_QUERY_PACKAGES)
_USES_DIRECTIVE = "-- uses:"


def get_all_queries() -> dict[str, Query]:
    """Return all queries that run on an archive directory, keyed by name."""
    queries = {}
    for module in (import_module(f"{package}.queries") for package in _QUERY_PACKAGES):
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and "data_dir" in inspect.signature(member).parameters
            ):
                queries[name] = member
    return queries


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL defining its exact result."""
    return _read_sql_file(name) is not None


def get_reference_sql(name: str) -> str:
    """Return the query's reference implementation as a DuckDB statement over the archive tables.

    A SQL file declares its dependencies in a ``-- uses:`` directive; they are inlined as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_sql_file(cte_name)
        if sql is None:
            raise LookupError(f"no SQL is named {cte_name!r}")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _read_sql_file(name: str) -> str | None:
    candidates = (resources.files(package) / f"{name}.sql" for package in _SQL_PACKAGES)
    return next(
        (file.read_text(encoding="utf-8") for file in candidates if file.is_file()),
        None,
    )
