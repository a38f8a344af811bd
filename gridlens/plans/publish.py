"""Publishes the coverage summary, the four reports and their headline metrics.

Each output folder is a separate store. A publication replaces the previous one in an atomic commit, so readers
never see a mix of the two and a failed run leaves the previous one intact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF
from gridlens.functions.dates import TARIFF_BANDS
from gridlens.functions.expressions import literal, literals
from gridlens.operators.stacking import union_all
from gridlens.plans.runs import run_concurrently
from gridlens.reports import headlines
from gridlens.reports.annual import annual_breakdown
from gridlens.reports.coverage import coverage
from gridlens.reports.exchanges import exchange_balance
from gridlens.reports.markdown import render_markdown_page
from gridlens.reports.prices import (
    band_matrix_of_totals,
    monthly_matrix_of_totals,
    price_totals,
)
from gridlens.schema import (
    DEMAND,
    EXCHANGES,
    FACT_NAMES,
    GENERATION,
    PRICES,
    Facts,
    Table,
)
from gridlens.sources.folders import read_facts, read_tables
from gridlens.sources.scratch import Scratch, new_folder
from gridlens.sources.store import Change, Snapshot, Store

COVERAGE = "coverage_refresh"

# Maps each report to the headline metrics derived from it.
REPORTS = {
    "annual_breakdown": "generation_headlines",
    "monthly_price_matrix": "price_headlines",
    "band_price_matrix": "peak_valley_headlines",
    "exchange_balance": "exchange_headlines",
}
RESULTS = (*REPORTS, *REPORTS.values())


def create_output_store(spark: SparkSession) -> Store:
    """Create an output store in a new folder under the shared folder."""
    return Store(spark, new_folder(spark, "output"))


def publish(output: Store, tables: Mapping[Table, DataFrame]) -> Snapshot:
    """Overwrite the given tables of an output store in a single commit."""
    base = output.snapshot()
    return base.commit(
        run_concurrently(
            output.spark,
            (partial(base.stage_replacement, *item) for item in tables.items()),
        )
    )


def publish_table(output: Store, name: str, df: DataFrame, **layout) -> DataFrame:
    """Overwrite one table of an output store with ``df``, and return the committed table."""
    return publish(output, {Table.like(name, df, **layout): df}).read(name)


def _stage_result(
    base: Snapshot, name: str, df: DataFrame, run_time: datetime
) -> Change:
    with_run_time = df.selectExpr("*", f"{literal(run_time)} AS run_time")
    return base.stage_replacement(Table.like(name, with_run_time), with_run_time)


def stage_coverage(base: Snapshot, facts: Facts, run_time: datetime) -> Change:
    return _stage_result(
        base, COVERAGE, coverage(facts, run_time.date()).coalesce(1), run_time
    )


def refresh_coverage(facts: Facts, output: Store, run_time: datetime) -> DataFrame:
    """Publish the coverage summary with its run time, and return the committed summary."""
    base = output.snapshot()
    return (
        base.commit([stage_coverage(base, facts, run_time)])
        .read(COVERAGE)
        .drop("run_time")
    )


def stage_results(base: Snapshot, facts: Facts, run_time: datetime) -> list[Change]:
    """Stage the reports, sorting yearly ones newest first, and the headline metrics computed from the staged rows."""

    def stage_report(
        name: str,
        report: DataFrame,
        compute_headlines: Callable[[DataFrame], DataFrame],
    ) -> list[Change]:
        sorted_report = report.coalesce(1).sortWithinPartitions(
            "id", ascending="year" not in report.columns
        )
        change = _stage_result(base, name, sorted_report, run_time)
        return [
            change,
            _stage_result(
                base,
                REPORTS[name],
                compute_headlines(base.staged_rows(change).coalesce(1)),
                run_time,
            ),
        ]

    def stage_annual() -> list[Change]:
        report = annual_breakdown(facts[GENERATION], facts[DEMAND], facts[EXCHANGES])
        return stage_report(
            "annual_breakdown",
            report,
            partial(headlines.generation_headlines, year=run_time.year),
        )

    def stage_balance() -> list[Change]:
        return stage_report(
            "exchange_balance",
            exchange_balance(facts[EXCHANGES]),
            headlines.exchange_headlines,
        )

    def stage_monthly_matrix(totals: DataFrame) -> list[Change]:
        compute_headlines = partial(headlines.price_headlines, year=run_time.year)
        return stage_report(
            "monthly_price_matrix", monthly_matrix_of_totals(totals), compute_headlines
        )

    def stage_band_matrix(totals: DataFrame) -> list[Change]:
        compute_headlines = partial(headlines.peak_valley_headlines, year=run_time.year)
        return stage_report(
            "band_price_matrix", band_matrix_of_totals(totals), compute_headlines
        )

    def stage_prices() -> list[Change]:
        with Scratch(base.spark) as scratch:
            totals = scratch.table(
                price_totals(facts[PRICES], by_month=True, bands=TARIFF_BANDS)
            ).coalesce(1)
            monthly_changes, band_changes = run_concurrently(
                base.spark,
                [
                    partial(stage_monthly_matrix, totals),
                    partial(stage_band_matrix, totals),
                ],
            )
        return monthly_changes + band_changes

    annual_changes, price_changes, balance_changes = run_concurrently(
        base.spark, [stage_annual, stage_prices, stage_balance]
    )
    return annual_changes + price_changes + balance_changes


def read_published_cells(
    snapshot: Snapshot, names: Iterable[str] = RESULTS
) -> DataFrame:
    """Unpivot published results to one row per cell, with numbers in one column and text or dates in another."""

    def unpivot_result(name: str) -> DataFrame:
        df = snapshot.read(name)
        if name == COVERAGE:
            row_id_expr = f"CAST(array_position(array({literals(FACT_NAMES)}), table_name) AS INT)"
        else:
            row_id_expr = "id" if "id" in df.columns else "1"
        stack_rows = [
            (
                f"'{column}', CAST(NULL AS DOUBLE), CAST(`{column}` AS STRING)"
                if dtype in ("string", "date")
                else f"'{column}', CAST(`{column}` AS DOUBLE), CAST(NULL AS STRING)"
            )
            for column, dtype in df.dtypes
            if column not in ("id", "table_name", "run_time")
        ]
        return df.selectExpr(
            f"'{name}' AS report",
            f"{row_id_expr} AS row_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, number_value, text_value)",
        )

    return union_all(map(unpivot_result, names))


def render_published_page(snapshot: Snapshot) -> DataFrame:
    """Render the published results as numbered Markdown lines, with each report below its headline metrics."""
    ordered_names = [
        *(
            name
            for report_name, headline_name in REPORTS.items()
            for name in (headline_name, report_name)
        ),
        COVERAGE,
    ]
    results = {
        name: snapshot.read(name) for name in ordered_names if name in snapshot.tables
    }
    if not results:
        raise FileNotFoundError(
            f"no results have been published to {snapshot.store.root}"
        )
    (run_time,) = next(iter(results.values())).select("run_time").first()
    title = f"Electricity system results as of {run_time:%Y-%m-%d %H:%M}"
    return render_markdown_page(
        title, {name: df.drop("run_time") for name, df in results.items()}
    )


def refresh_results(facts: Facts, output: Store, run_time: datetime) -> DataFrame:
    """Publish the four reports and all headline metrics with their run time, and return the committed cells.

    Each fact table is scanned once.
    """
    base = output.snapshot()
    return read_published_cells(base.commit(stage_results(base, facts, run_time)))


def refresh_all(facts: Facts, output: Store, run_time: datetime) -> Snapshot:
    """Publish coverage, reports and headline metrics in one commit."""
    base = output.snapshot()
    coverage_change, result_changes = run_concurrently(
        output.spark,
        [
            partial(stage_fn, base, facts, run_time)
            for stage_fn in (stage_coverage, stage_results)
        ],
    )
    return base.commit([coverage_change, *result_changes])


def query_coverage_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish each fact table's row count, date range and number of rows loaded today."""
    return refresh_coverage(
        read_facts(spark, data_dir), create_output_store(spark), as_of
    )


def query_results_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the four reports and all headline metrics."""
    tables = (GENERATION, DEMAND, PRICES, EXCHANGES)
    return refresh_results(
        dict(zip(tables, read_tables(spark, data_dir, *tables))),
        create_output_store(spark),
        as_of,
    )


def query_results_page(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish coverage, reports and headline metrics, and render them as the lines of a Markdown page."""
    return render_published_page(
        refresh_all(read_facts(spark, data_dir), create_output_store(spark), as_of)
    )
