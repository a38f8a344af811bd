"""Turns data quality findings into inputs for other jobs: refetch requests and label corrections."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.defaults import AS_OF, HISTORY_START
from gridlens.functions.dates import request_bounds, window_start
from gridlens.functions.expressions import literal, literals, aliased_columns, over
from gridlens.operators.edits import ROW_KEY, get_stored_images
from gridlens.operators.sequences import with_offsets
from gridlens.operators.stacking import summarise_facts, union_all
from gridlens.plans.editing import EDIT_LEDGER
from gridlens.quality.completeness import check_price_day_completeness
from gridlens.quality.consistency import normalise_fact_labels
from gridlens.schema import FACT_NAMES, GENERATION, PRICES, ROW_UPDATES, Facts
from gridlens.sources.files import exists
from gridlens.sources.folders import read_facts, read_table, table_path
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Store

REFETCH_REASONS = ("missing", "skipped", "provisional", "incomplete")


def build_refetch_plan(facts: Facts, today: date) -> DataFrame:
    """Return the minimal set of requests that covers exactly the days a daily load will never repair.

    A past day is ``missing`` if it falls in a gap in the area's history, ``provisional`` if it was last loaded before
    it ended, and otherwise ``incomplete`` if a row has a null measure or a price series has too few points. A daily
    load uses the area's last generation day as its watermark, so the days by which another table lags behind it are
    ``skipped``. Consecutive days are merged into one request, but no request extends beyond the calendar window in
    which the feed serves its table.
    """
    quality_flags = {
        "is_provisional": "CAST(max(loaded_at) AS DATE) <= day",
        "is_incomplete": "any(measure IS NULL)",
    }
    daily_summary = summarise_facts(
        facts, "area_id", "day", where="day IS NOT NULL", **quality_flags
    )
    incomplete_days = check_price_day_completeness(facts[PRICES]).filter(
        "points < expected_points"
    )
    # Each table and area gets a sentinel row with a null day, which carries the area's generation watermark.
    watermarks = (
        facts[GENERATION].groupBy("area_id").agg(*aliased_columns(mark="max(day)"))
    )
    partition_keys = ["table_name", "area_id"]
    stored_days = (
        union_all(
            [
                daily_summary,
                incomplete_days.selectExpr(
                    f"'{PRICES.name}' AS table_name",
                    "area_id",
                    "day",
                    "true AS is_incomplete",
                ),
                watermarks.selectExpr(
                    "*", f"explode(array({literals(FACT_NAMES)})) AS table_name"
                ),
            ]
        )
        .groupBy(*partition_keys, "day")
        .agg(
            *aliased_columns(
                mark="max(mark)",
                flaw="CASE WHEN any(is_provisional) THEN 'provisional' WHEN any(is_incomplete) THEN 'incomplete' END",
            )
        )
        .select(
            "*",
            *aliased_columns(
                next_day=f"lead(day) {over(partition_keys, ['day'])}",
                due=f"max(mark) {over(partition_keys)}",
            ),
        )
        .filter("day IS NOT NULL OR next_day IS NULL")
        .selectExpr(
            "* EXCEPT (day)",
            f"coalesce(day, date_sub({literal(HISTORY_START)}, 1)) AS day",
        )
    )
    gap_length = f"greatest(datediff(least(coalesce(date_sub(next_day, 1), due, day), {literal(today)}), day), 0)"
    reason_expr = "CASE WHEN n = 0 THEN flaw WHEN next_day IS NULL THEN 'skipped' ELSE 'missing' END"
    window_cases = " ".join(
        f"WHEN '{table.name}' THEN {window_start('day', table.window)}"
        for table in facts
    )
    return (
        stored_days.selectExpr("*", f"explode(sequence(0, {gap_length})) AS n")
        .selectExpr(
            *partition_keys, "date_add(day, n) AS day", f"{reason_expr} AS reason"
        )
        .filter(
            f"reason = 'skipped' OR (reason IS NOT NULL AND day < {literal(today)})"
        )
        # Gaps and islands: the day minus its row number is constant across consecutive days.
        .selectExpr(
            "*", f"date_sub(day, row_number() {over(partition_keys, ['day'])}) AS run"
        )
        .groupBy(
            *partition_keys,
            "run",
            *aliased_columns(window=f"CASE table_name {window_cases} END"),
        )
        .agg(
            *aliased_columns(
                window_start="min(day)",
                window_end="max(day)",
                **request_bounds("min(day)", "max(day)"),
                **{
                    f"{reason}_days": f"CAST(count_if(reason = '{reason}') AS INT)"
                    for reason in REFETCH_REASONS
                },
            )
        )
        .selectExpr("table_name AS dataset", "* EXCEPT (table_name, run, window)")
    )


def label_corrections(
    facts: Facts, updates: DataFrame, issued_at: datetime, store: Store | None = None
) -> DataFrame:
    """Generate edits for ``apply_audited_updates`` that normalise each label to its most frequent spelling.

    Update ids continue from the highest id in the pending ``updates`` and the ``store``'s edit ledger. Rows with a
    pending edit are skipped, because an edit replaces the whole row and would overwrite the pending change.
    """
    ledger = store.snapshot().read(EDIT_LEDGER) if store else updates.limit(0)
    (last_update_id,) = (
        union_all([updates, ledger])
        .selectExpr("coalesce(max(update_id), 0)")
        .collect()[0]
    )
    updates = updates.join(ledger.select("update_id"), "update_id", "left_anti")
    scratch = Scratch(updates.sparkSession)
    row_images = get_stored_images(
        {
            table: df.filter("respelled")
            for table, df in normalise_fact_labels(facts, scratch).items()
        }
    )
    corrections = scratch.table(
        row_images.join(updates.select(*ROW_KEY).distinct(), list(ROW_KEY), "left_anti")
    )
    return with_offsets(corrections, scratch, order=ROW_KEY).selectExpr(
        f"{last_update_id} + offset + 1 AS update_id",
        *ROW_KEY,
        f"{literal(issued_at)} AS issued_at",
        "image.*",
    )


def query_refetch_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the requests needed to backfill missing, skipped, provisional and incomplete days."""
    return build_refetch_plan(read_facts(spark, data_dir), as_of.date())


def query_label_corrections(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return edits that replace every label variant with its most frequent spelling."""
    store = Store(spark, data_dir)
    has_pending = exists(spark, table_path(data_dir, ROW_UPDATES))
    pending_updates = (
        read_table(spark, data_dir, ROW_UPDATES)
        if has_pending
        else store.snapshot().read(ROW_UPDATES)
    )
    return label_corrections(read_facts(spark, data_dir), pending_updates, as_of, store)
