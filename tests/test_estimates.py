"""Test that sketches and samples stay within their error bounds and that both exact median implementations agree."""

import math

import numpy as np
import pandas as pd
import pytest

from gridlens.analysis.price_history import approx_price_quantiles, price_sample
from gridlens.catalog import get_query_sql
from gridlens.plans.dashboard import estimate_covered_days, extend_coverage_sketches
from gridlens.quality.outliers import price_outliers
from gridlens.schema import PRICES
from gridlens.sources.folders import read_facts, read_table
from tests.compare import assert_same_rows, run_sql, collect_sorted


@pytest.fixture(scope="module")
def prices(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), PRICES)


@pytest.fixture(scope="module")
def priced(data_root):
    prices_pdf = pd.read_parquet(data_root / "sf0.01" / "prices.parquet").dropna(
        subset=["day", "price_eur_mwh"]
    )
    return prices_pdf.assign(year=pd.to_datetime(prices_pdf.day).dt.year)


def test_approximate_quantiles_are_observed_prices_within_rank_error(prices, priced):
    groups = {(None, year): group for year, group in priced.groupby("year")}
    groups.update(iter(priced.groupby(["area_id", "year"])))
    result = collect_sorted(approx_price_quantiles(prices.repartition(16)))
    assert len(result) == 7 * len(groups)
    for area, year, pct, point_count, price in result:
        values = groups[area, year].price_eur_mwh
        min_rank = (values < price).sum() + 1
        max_rank = (values <= price).sum()
        assert point_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - (point_count / 1000 + 1)
            <= point_count * pct / 100
            <= max_rank + (point_count / 1000 + 1)
        )


def test_stratified_sample_is_complete_unbiased_and_independent_of_partitioning(
    prices, priced
):
    sample = price_sample(prices).toPandas()
    assert sorted(sample.id) == [
        row_id
        for (row_id,) in collect_sorted(price_sample(prices.repartition(7)), "id")
    ]

    strata = priced.groupby(["area_id", "year"]).id.agg(["size", "median"])
    sample_by_stratum = sample.sort_values("id").groupby(["area_id", "year"])
    assert (
        sample_by_stratum.size().to_dict() == strata["size"].clip(upper=100).to_dict()
    )
    assert (
        sample_by_stratum.cumcount() + 1
    ).sort_index().tolist() == sample.draw.tolist()
    assert sample.weight.sum() == pytest.approx(len(priced))
    assert len(
        sample.merge(priced, on=["id", "area_id", "day", "series", "price_eur_mwh"])
    ) == len(sample)

    downsampled = sample[sample.stratum_rows > 100].join(strata, on=["area_id", "year"])
    assert abs(
        np.mean(downsampled.id <= downsampled["median"]) - 0.5
    ) < 2.5 / math.sqrt(len(downsampled))


def test_incremental_sketches_estimate_distinct_area_days(spark, output, data_root):
    data_dir = data_root / "sf0.1"
    for parity in (0, 1):
        batch = {
            table: df.where(f"id % 2 = {parity}")
            for table, df in read_facts(spark, str(data_dir)).items()
        }
        sketches = extend_coverage_sketches(batch, output)
    exact_sql = f"""
        SELECT coalesce(table_name, 'all'), year(day), count(*), count(DISTINCT (area_id, day))
        FROM ({get_query_sql("fact_rows")}) WHERE day IS NOT NULL GROUP BY CUBE (table_name, year(day))"""
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=2)
        for row in run_sql(exact_sql, data_dir)[1]
    }
    assert {
        row[:3]: row[3] for row in collect_sorted(estimate_covered_days(sketches))
    } == expected


def test_covered_days_estimate_is_independent_of_duplicates_and_partitioning(
    spark, store, output, data_root
):
    prices = read_table(spark, str(data_root / "sf0.1"), PRICES)
    baseline = estimate_covered_days(
        extend_coverage_sketches({PRICES: prices.coalesce(1)}, store)
    )
    with_duplicates = estimate_covered_days(
        extend_coverage_sketches({PRICES: prices.union(prices).repartition(5)}, output)
    )
    assert collect_sorted(baseline.drop("row_count")) == collect_sorted(
        with_duplicates.drop("row_count")
    )


def test_large_group_outliers_match_reference_sql(prices, data_root):
    _, expected = run_sql(get_query_sql("price_outliers"), data_root / "sf0.01")
    assert expected
    assert_same_rows(
        collect_sorted(price_outliers(prices, max_rows_in_memory=190)), expected
    )
