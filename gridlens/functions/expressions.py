"""General expression helpers: aliases, literals, null checks and window clauses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(**expressions: str) -> Column:
    """Build columns for ``select`` that are evaluated exactly once per row.

    The optimiser inlines a regular column's expression into every downstream filter and lambda that references it,
    so an expensive one is re-evaluated, possibly once per array element. A generator acts as an optimisation barrier.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return expr(f"inline(array(named_struct({fields})))")


def literal(value: str | int | date | datetime | None) -> str:
    """Format a string, integer, date, datetime (as ``TIMESTAMP_NTZ``) or None as a SQL literal."""
    if value is None or isinstance(value, int):
        return "NULL" if value is None else str(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def all_not_null(*columns: str) -> str:
    """Check whether all of the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def over(
    partition_by: Sequence[str] = (), order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {', '.join(order_by)}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def has_multiple_values(value: str) -> str:
    """Check whether a group has more than one distinct value, counting null as a value."""
    return f"(count({value}) > 0 AND (count({value}) < count(*) OR min({value}) < max({value})))"
