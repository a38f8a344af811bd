"""Exact quantiles for arbitrarily large groups.

The built-in ``percentile`` holds every distinct value of a group in a single task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from gridlens.functions.expressions import aliased_columns, over
from gridlens.functions.numbers import signed_log
from gridlens.operators.sequences import PRECEDING_ROWS_FRAME
from gridlens.operators.sizing import with_join_hint
from gridlens.sources.scratch import materialize

# Bins are about 0.4% wide on a logarithmic scale, so all finite doubles fall into fewer than 400,000 of them.
_BINS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame,
    *,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    sums: Mapping[str, str] | None = None,
    size: str | None = None,
) -> DataFrame:
    """Compute each group's row count (``points``), the requested ``sums`` and the bounds of its ``quantiles``.

    For n sorted values, quantile q is at zero-based position q * (n - 1). Its column is a struct of the values
    ``below`` and ``above`` that position and the ``weight`` of the upper one; see ``interpolated``. Keys and values
    must not be null. Non-numeric values require ``size``, a numeric expression that is non-decreasing in the value.

    The first pass builds a fine-grained histogram to find the bin containing each target position. The second pass
    sorts only the distinct values in those bins, which avoids sorting an entire group.
    """
    sums = sums or {}
    binned = df.selectExpr(
        "*", f"CAST({signed_log(size or value)} * {_BINS_PER_LOG_UNIT} AS INT) AS _bin"
    )

    def rank_numerator(q: Fraction) -> str:
        return f"(points - 1) * {q.numerator}"

    lower_ranks = {
        name: f"{rank_numerator(q)} DIV {q.denominator}"
        for name, q in quantiles.items()
    }
    upper_ranks = {
        name: f"({rank_numerator(q)} + {q.denominator - 1}) DIV {q.denominator}"
        for name, q in quantiles.items()
    }
    target_bins = materialize(
        binned.groupBy(*keys, "_bin")
        .agg(
            *aliased_columns(
                _size="count(*)",
                **{name: f"sum({expr})" for name, expr in sums.items()},
            )
        )
        .select(
            *keys,
            "_bin",
            "_size",
            *aliased_columns(
                _start=f"coalesce(sum(_size) {over(keys, ['_bin'], PRECEDING_ROWS_FRAME)}, 0)",
                points=f"sum(_size) {over(keys)}",
                **{name: f"sum({name}) {over(keys)}" for name in sums},
            ),
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN _start AND _start + _size - 1"
                for rank in [*lower_ranks.values(), *upper_ranks.values()]
            )
        )
    )

    quantile_bounds = {
        name: (
            f"named_struct('below', min({value}) FILTER (WHERE _end > {lower_ranks[name]}),"
            f" 'above', min({value}) FILTER (WHERE _end > {upper_ranks[name]}),"
            f" 'weight', {rank_numerator(q)} % {q.denominator} / {q.denominator})"
        )
        for name, q in quantiles.items()
    }
    return (
        binned.join(with_join_hint(target_bins), [*keys, "_bin"], "left_semi")
        .groupBy(*keys, "_bin", value)
        .agg(*aliased_columns(_copies="count(*)"))
        .join(target_bins, [*keys, "_bin"])
        .selectExpr(
            "*", f"_start + sum(_copies) {over([*keys, '_bin'], [value])} AS _end"
        )
        .groupBy(*keys, "points")
        .agg(
            *aliased_columns(
                **{name: f"max({name})" for name in sums}, **quantile_bounds
            )
        )
    )


def interpolated(quantile: str) -> str:
    """Return a SQL expression that linearly interpolates between a quantile's bounds from ``exact_quantiles``."""
    return f"({quantile}.below + ({quantile}.above - {quantile}.below) * {quantile}.weight)"
