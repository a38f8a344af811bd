"""Discovers the library's built-in queries and their reference SQL.

A built-in query is a function ``query_<name>(spark, data_dir)``. If its result can be expressed in SQL, the package
that defines it contains ``sql/<name>.sql`` in DuckDB's dialect. That SQL is written for clarity rather than speed, and
the tests compare the two results. A ``${other}`` placeholder expands to the contents of ``other.sql``.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGES = (
    "reports",
    "plans",
    "ingest",
    "audit",
    "quality",
    "analysis",
    "models",
    "streaming",
)
_ROOT = Path(__file__).parent


@cache
def ready_made_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    modules = (
        importlib.import_module(f"{__package__}.{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules([str(_ROOT / package)])
    )
    return {
        name.removeprefix("query_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("query_") and function.__module__ == module.__name__
    }


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.glob("*/sql/*.sql")}


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has none. The SQL reads views named after the tables."""
    if name not in _sql_files():
        return None
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + get_query_sql(match[1]), template
    )
