"""Historical price analysis: volatility, the price shock index, robust quantiles and stratified sampling for charts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import BASE_YEAR, PEAK_YEAR
from gridlens.functions.expressions import aliased_columns, over, all_not_null
from gridlens.functions.numbers import percent
from gridlens.operators.quantiles import exact_quantiles
from gridlens.operators.sequences import PRECEDING_ROWS_FRAME
from gridlens.operators.series import daily_spot_prices
from gridlens.operators.sizing import split_by_bloom_filter
from gridlens.schema import PRICES
from gridlens.sources.folders import read_table

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def price_volatility(prices: DataFrame) -> DataFrame:
    """Compute overall, intraday and day-over-day price volatility per area, series and year.

    The yearly variance is pooled from daily means and variances, so the prices are scanned once.
    """
    previous_day_window = over(
        ["area_id", "series"], ["day"], "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    year_window = over(["area_id", "series", "year"])
    return (
        prices.filter(all_not_null("day", "series", "price_eur_mwh"))
        .groupBy("area_id", "series", "day")
        .agg(
            *aliased_columns(
                year="year(day)",
                points="count(*)",
                mean="avg(price_eur_mwh)",
                variance="var_pop(price_eur_mwh)",
                daily_range="max(price_eur_mwh) - min(price_eur_mwh)",
            )
        )
        .selectExpr("*", f"abs(mean - max(mean) {previous_day_window}) AS move")
        .selectExpr(
            "*",
            f"sum(mean * points) {year_window} / sum(points) {year_window} AS year_mean",
        )
        .groupBy("area_id", "series", "year")
        .agg(
            *aliased_columns(
                days="CAST(count(*) AS INT)",
                stddev_price="sqrt(try_divide(sum(points * (variance + pow(mean - year_mean, 2))), sum(points) - 1))",
                avg_daily_range="avg(daily_range)",
                moves="CAST(count(move) AS INT)",
                avg_move="avg(move)",
                max_move="max(move)",
            )
        )
    )


def price_shock_index(
    prices: DataFrame, *, base_year: int = BASE_YEAR, peak_year: int = PEAK_YEAR
) -> DataFrame:
    """Compare each area's monthly spot price with the same month of the base and peak years, and its running maximum.

    The monthly price is the mean of the daily means, so the switch to quarter-hourly data doesn't affect weighting.
    """

    def same_month_price_expr(year: int) -> str:
        return f"max(IF(year = {year}, avg_price, NULL)) {over(['area_id', 'month'])}"

    return (
        daily_spot_prices(prices)
        .groupBy("area_id", *aliased_columns(year="year(day)", month="month(day)"))
        .agg(*aliased_columns(days="CAST(count(*) AS INT)", avg_price="avg(price)"))
        .selectExpr(
            "*", f"max(avg_price) {over(['area_id'], ['year', 'month'])} AS record"
        )
        .selectExpr(
            "* EXCEPT (record)",
            f"{percent('avg_price', same_month_price_expr(base_year))} AS pct_of_base",
            f"{percent('avg_price', same_month_price_expr(peak_year))} AS pct_of_peak",
            f"{percent('avg_price', 'record')} AS pct_of_record",
        )
    )


def approx_price_quantiles(
    prices: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
    *,
    accuracy: int = 4000,
) -> DataFrame:
    """Compute price quantiles per area and year, and per year across all areas (null ``area_id``).

    Each quantile is an observed price with a relative rank error of at most 1 / ``accuracy``. Per-area quantiles
    use mergeable sketches. A whole year's sketches would all be merged in a single task, so the all-area quantiles
    use count-based selection instead.
    """
    valid_prices = prices.filter(all_not_null("day", "price_eur_mwh")).selectExpr(
        "area_id", "year(day) AS year", "price_eur_mwh"
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    by_area = valid_prices.groupBy("area_id", "year").agg(
        *aliased_columns(
            points="count(*)",
            price=f"percentile_approx(price_eur_mwh, array({fractions}), {accuracy})",
        )
    )
    quantiles = {
        f"p{percentile}": Fraction(percentile, 100) for percentile in percentiles
    }
    by_year = exact_quantiles(
        valid_prices, keys=["year"], value="price_eur_mwh", quantiles=quantiles
    ).selectExpr(
        "year",
        "points",
        f"array({', '.join(f'p{percentile}.below' for percentile in percentiles)}) AS price",
    )
    return (
        by_area.unionByName(by_year, allowMissingColumns=True)
        .selectExpr("*", f"array({', '.join(map(str, percentiles))}) AS pct")
        .selectExpr("area_id", "year", "points", "inline(arrays_zip(pct, price))")
        .select("area_id", "year", "pct", "points", "price")
    )


def price_sample(prices: DataFrame, *, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` prices uniformly per area and year, with weights that sum to each stratum's row count.

    The rows with the lowest id hashes are selected, so the sample is independent of row order and partitioning.
    Hashes are first counted in buckets that double in width. Only the lowest buckets needed to fill a stratum's
    sample are sorted, and each task keeps only its local bottom-k rows before the shuffle.
    """
    stratum_keys = ["area_id", "year"]
    hash_expr = f"xxhash64(id, {seed})"
    bucket_expr = f"floor(log2(shiftright({hash_expr}, 32) + {2**31 + 1}))"
    bucketed_prices = prices.filter(all_not_null("day", "price_eur_mwh")).selectExpr(
        "*", "year(day) AS year", f"{bucket_expr} AS _band"
    )
    bucket_counts = bucketed_prices.groupBy(*stratum_keys, "_band").agg(
        *aliased_columns(band_rows="count(*)")
    )
    preceding_count_expr = f"coalesce(sum(band_rows) {over(stratum_keys, ['_band'], PRECEDING_ROWS_FRAME)}, 0)"
    required_buckets = bucket_counts.selectExpr(
        "*", f"{preceding_count_expr} AS lower_rows"
    ).filter(f"lower_rows < {size}")
    _, candidates = split_by_bloom_filter(
        bucketed_prices, required_buckets.select(*stratum_keys, "_band")
    )
    ranked = candidates.selectExpr(
        "*", f"row_number() {over(stratum_keys, [hash_expr, 'id'])} AS lot"
    )
    return (
        ranked.filter(f"lot <= {size}")
        .selectExpr(
            *stratum_keys,
            f"row_number() {over(stratum_keys, ['id'])} AS draw",
            "id",
            "day",
            "series",
            "price_eur_mwh",
        )
        .join(
            bucketed_prices.groupBy(*stratum_keys).agg(
                *aliased_columns(stratum_rows="count(*)")
            ),
            stratum_keys,
        )
        .selectExpr("*", f"stratum_rows / least(stratum_rows, {size}) AS weight")
    )


def query_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday and day-over-day price volatility per year."""
    return price_volatility(read_table(spark, data_dir, PRICES))


def query_price_shock_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spot prices relative to the base year, the peak year and the running maximum."""
    return price_shock_index(read_table(spark, data_dir, PRICES))


def query_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per area and year, and across all areas."""
    return approx_price_quantiles(read_table(spark, data_dir, PRICES))


def query_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 100 prices per area and year."""
    return price_sample(read_table(spark, data_dir, PRICES))
