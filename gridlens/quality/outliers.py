"""Detects monthly price outliers, since a single spike or typo can determine a report's maximum."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.amounts import (
    amount,
    to_amount,
    as_double,
    amount_sort_key,
    holds,
    subtract_amounts,
)
from gridlens.functions.dates import month_number
from gridlens.functions.expressions import evaluate_once, aliased_columns, all_not_null
from gridlens.operators.quantiles import exact_quantiles
from gridlens.operators.sizing import with_join_hint
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import materialize

_GROUP_KEYS = ["area_id", "series", "month"]

# Fits a price with 15 decimal places halved twice, with headroom for the comparison within Spark's 38-digit precision.
_DECIMAL_TYPE = "DECIMAL(33, 17)"


def _to_exact_amount(price: str) -> str:
    return to_amount(price, "DECIMAL(32, 17)")


def _midpoint(lower: str, upper: str) -> str:
    mean_expr = f"(CAST({lower}.exact AS {_DECIMAL_TYPE}) + CAST({upper}.exact AS {_DECIMAL_TYPE})) * 0.5"
    return amount(
        f"CAST({mean_expr} AS {_DECIMAL_TYPE})",
        f"{lower}.beyond / 2 + {upper}.beyond / 2",
    )


def _deviation(price: str) -> str:
    return subtract_amounts(_to_exact_amount(price), "median_price")


def _abs_deviation(deviation: str) -> str:
    return f"greatest({amount_sort_key(deviation)}, {amount_sort_key(deviation, '-')})"


def _median_bounds(values: str) -> tuple[str, str]:
    return f"{values}[(size({values}) - 1) DIV 2]", f"{values}[size({values}) DIV 2]"


def _with_stats_in_memory(df: DataFrame, spreads: int) -> DataFrame:
    """Add each group's ``points``, ``median_price`` and ``spread`` in a single shuffle. For small groups only.

    A double-precision prefilter drops rows that are strictly within ``spreads`` median absolute deviations.
    """
    median_expr = as_double("median_price")
    inlier_threshold = (
        f"({spreads} * 0.999 * {as_double('spread')} - 1e-12 * abs({median_expr}))"
    )
    lower_bound, upper_bound = (
        f"{median_expr} {sign} {inlier_threshold}" for sign in "-+"
    )
    candidates_expr = "filter(members, member -> member.price_eur_mwh <= low OR member.price_eur_mwh >= high)"
    return (
        df.groupBy(*_GROUP_KEYS)
        .agg(*aliased_columns(members="collect_list(struct(id, day, price_eur_mwh))"))
        .select(
            "*",
            evaluate_once(
                points="size(members)", ascending="sort_array(members.price_eur_mwh)"
            ),
        )
        .select(
            "*",
            evaluate_once(
                median_price=_midpoint(
                    *map(_to_exact_amount, _median_bounds("ascending"))
                )
            ),
        )
        .selectExpr(
            "*", f"transform(ascending, price -> {_deviation('price')}) AS deviations"
        )
        .select(
            "*",
            evaluate_once(
                distances=f"sort_array(transform(deviations, own -> {_abs_deviation('own')}))"
            ),
        )
        .select("*", evaluate_once(spread=_midpoint(*_median_bounds("distances"))))
        .select("*", evaluate_once(low=lower_bound, high=upper_bound))
        .selectExpr(
            *_GROUP_KEYS,
            "points",
            "median_price",
            "spread",
            f"inline({candidates_expr})",
        )
    )


def _with_stats_by_selection(df: DataFrame, group_count: int) -> DataFrame:
    """Add ``points``, ``median_price`` and ``spread`` to every row. Handles any group size but takes several passes."""

    def compute_median_bounds(
        source_df: DataFrame, value: str, size: str | None = None
    ) -> DataFrame:
        return exact_quantiles(
            source_df,
            keys=_GROUP_KEYS,
            value=value,
            size=size,
            quantiles={"half": Fraction(1, 2)},
        )

    median_expr = _midpoint(
        _to_exact_amount("half.below"), _to_exact_amount("half.above")
    )
    medians = compute_median_bounds(df, "price_eur_mwh").select(
        *_GROUP_KEYS, *aliased_columns(median_price=median_expr)
    )
    with_median_df = df.join(
        with_join_hint(materialize(medians), group_count), _GROUP_KEYS
    )
    deviations = with_median_df.select(
        *_GROUP_KEYS, evaluate_once(deviation=_deviation("price_eur_mwh"))
    )
    abs_deviations = deviations.select(
        *_GROUP_KEYS, evaluate_once(distance=_abs_deviation("deviation"))
    )
    mad_df = compute_median_bounds(abs_deviations, "distance", "distance.size").select(
        *_GROUP_KEYS,
        "points",
        *aliased_columns(spread=_midpoint("half.below", "half.above")),
    )
    return with_median_df.join(
        with_join_hint(materialize(mad_df), group_count), _GROUP_KEYS
    )


def price_outliers(
    prices: DataFrame,
    *,
    spreads: int = 8,
    min_points: int = 24,
    max_rows_in_memory: int = 100_000,
) -> DataFrame:
    """Return prices more than ``spreads`` median absolute deviations from the median of their area, series and month.

    Both medians are exact. A group normally has at most a few thousand rows and is sorted in memory. Groups are
    counted first, and any with more than ``max_rows_in_memory`` rows uses distributed selection instead.
    """
    df = prices.filter(all_not_null("day", "series", "price_eur_mwh")).selectExpr(
        "area_id",
        "series",
        f"{month_number('day')} AS month",
        "id",
        "day",
        "price_eur_mwh",
    )
    large_groups = materialize(
        df.groupBy(*_GROUP_KEYS).count().filter(f"count > {max_rows_in_memory}")
    )
    if large_group_count := large_groups.count():
        large_groups = with_join_hint(large_groups, large_group_count)
        stats_df = _with_stats_in_memory(
            df.join(large_groups, _GROUP_KEYS, "left_anti"), spreads
        ).unionByName(
            _with_stats_by_selection(
                df.join(large_groups, _GROUP_KEYS, "left_semi"), large_group_count
            )
        )
    else:
        stats_df = _with_stats_in_memory(df, spreads)
    is_outlier = holds(
        lambda deviation, mad: f"{mad} > 0 AND abs({deviation}) > {spreads} * {mad}",
        "deviation",
        "spread",
    )
    deviations = stats_df.filter(f"points >= {min_points}").select(
        "*", evaluate_once(deviation=_deviation("price_eur_mwh"))
    )
    return deviations.filter(is_outlier).select(
        "id",
        "area_id",
        "series",
        "day",
        "price_eur_mwh",
        *aliased_columns(
            median_price=as_double("median_price"),
            spread=as_double("spread"),
            score=f"{as_double('deviation')} / {as_double('spread')}",
        ),
    )


def query_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are outliers relative to their monthly median."""
    return price_outliers(read_table(spark, data_dir, PRICES))
