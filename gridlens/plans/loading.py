"""Steps shared by all loaders: parsing responses once, assigning row ids, overwriting date ranges and logging loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gridlens.functions.expressions import literal, literals, aliased_columns
from gridlens.operators.replacement import (
    get_last_overwrite_per_day,
    filter_live_points,
)
from gridlens.operators.responses import (
    FETCH_ORDER,
    IS_REJECTED,
    parse_responses,
    to_fact_rows,
)
from gridlens.operators.sequences import with_offsets
from gridlens.operators.sizing import with_join_hint, semi_join
from gridlens.plans.rewriting import Deletion, stage_rewrite
from gridlens.plans.runs import Run, run_concurrently
from gridlens.schema import FACT_TABLES, PAYLOADS, FactTable, Table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Change, Snapshot

logger = logging.getLogger(__name__)

# Rejected responses, stored in full with their validation verdict.
QUARANTINE = Table(
    name="quarantine",
    columns={**PAYLOADS.columns, "verdict": "STRING"},
    dated_by="fetched_at",
)

# The outcome of each pending response in each loader run.
LOAD_LOG = Table(
    name="load_log",
    columns={
        "job": "STRING",
        "run_time": "TIMESTAMP_NTZ",
        "payload_id": "BIGINT",
        "dataset": "STRING",
        "area_id": "BIGINT",
        "window_start": "DATE",
        "resume_day": "DATE",
        "verdict": "STRING",
        "point_count": "BIGINT",
        "outcome": "STRING",
    },
    dated_by="run_time",
)

# The date range overwritten by each loaded response, across all jobs.
REPLACED_SPANS = Table(
    name="replaced_spans",
    columns={
        **{
            column: PAYLOADS.columns[column]
            for column in ("dataset", "area_id", *FETCH_ORDER)
        },
        "clear_from": "DATE",
        "clear_to": "DATE",
    },
    dated_by="fetched_at",
    sorted_by=FETCH_ORDER,
)


def parse_and_materialize(payloads: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse and materialize responses, so that later steps can read only the verdicts or only one table's points."""
    return scratch.table(parse_responses(payloads), split_by="feeds")


class NumberedPoints:
    """The points of the given steps' responses, numbered per table by fetch order, then by position in the body.

    Only the steps are sorted. A point's number is its response's offset plus its position.
    """

    def __init__(self, responses: DataFrame, steps: DataFrame, scratch: Scratch):
        self._responses = responses
        steps_with_offsets = with_offsets(
            steps.drop("months"),
            scratch,
            order=["dataset", *FETCH_ORDER],
            size="point_count",
        )
        self._steps = scratch.table(steps_with_offsets)
        self._counts = dict(self._steps.groupBy("dataset").sum("point_count").collect())

    def count(self, table: FactTable) -> int:
        return self._counts.get(table.name, 0)

    def rows(self, table: FactTable, last_id: int, run_time: datetime) -> DataFrame:
        """Return a table's points with their step's columns, consecutive ids after ``last_id`` and a load timestamp."""
        steps = self._steps.filter(f"dataset = '{table.name}'").drop(
            "dataset", "fetched_at", "point_count"
        )
        points = self._responses.filter(f"feeds = '{table.name}'").select(
            "payload_id", "points"
        )
        first_offset = sum(
            count for dataset, count in self._counts.items() if dataset < table.name
        )
        return to_fact_rows(
            points.join(steps, "payload_id"), table, *steps.columns
        ).select(
            "*",
            *aliased_columns(
                id=f"{last_id + 1 - first_offset} + offset + position",
                loaded_at=literal(run_time),
            ),
        )


def _claims(base: Snapshot, steps: DataFrame, newest_wins: bool) -> DataFrame:
    """Return the last overwrite per dataset, area and day, limited to months with stored rows or fetched points.

    With ``newest_wins``, exclude days that a previous load overwrote from the same or a later fetch.
    """
    step_months = steps.selectExpr("explode(months) AS month", "fetched_at")
    fetched_months, min_fetched_at = step_months.selectExpr(
        "collect_set(month)", "min(fetched_at)"
    ).collect()[0]
    months = set(fetched_months).union(*map(base.months, FACT_TABLES))
    overwrites = get_last_overwrite_per_day(steps, months)
    if not (newest_wins and min_fetched_at):
        return overwrites
    # When responses arrive in order, all previous loads have older fetch times, so the scan skips them.
    prior_spans = (
        base.read(REPLACED_SPANS, base.periods_since(REPLACED_SPANS, min_fetched_at))
        .filter(f"fetched_at >= {literal(min_fetched_at)}")
        .join(
            steps.select("dataset", "area_id").distinct(),
            ["dataset", "area_id"],
            "left_semi",
        )
    )
    prior_overwrites = get_last_overwrite_per_day(
        prior_spans.selectExpr("*", f"struct({', '.join(FETCH_ORDER)}) AS turn"), months
    )
    return (
        overwrites.join(
            prior_overwrites.withColumnRenamed("last_turn", "owner"),
            ["dataset", "area_id", "day"],
            "left",
        )
        .filter("owner IS NULL OR last_turn > owner")
        .drop("owner")
    )


def _clearings(base: Snapshot, overwrites: DataFrame) -> dict[FactTable, Deletion]:
    """Build a ``Deletion`` for each table with overwrites, reading only area and day from the affected partitions."""
    month_counts = (
        overwrites.groupBy("dataset", *aliased_columns(month="trunc(day, 'month')"))
        .agg(*aliased_columns(days="count(*)"))
        .collect()
    )

    def build_deletion(table: FactTable) -> Deletion:
        table_months = [row for row in month_counts if row.dataset == table.name]
        delete_keys = overwrites.filter(f"dataset = '{table.name}'").select(
            "area_id", "day"
        )
        key_count = sum(row.days for row in table_months)
        candidate_rows = base.read(
            table, {base.period_of(table, row.month) for row in table_months}
        )
        return Deletion(
            delete_keys,
            key_count,
            base.periods_of(table, semi_join(candidate_rows, delete_keys, key_count)),
        )

    tables = [
        table
        for table in FACT_TABLES
        if any(row.dataset == table.name for row in month_counts)
    ]
    return dict(
        zip(
            tables,
            run_concurrently(
                base.spark, (partial(build_deletion, table) for table in tables)
            ),
        )
    )


class RangeLoad:
    """Applies load steps to a store's fact tables. Each step deletes a date range, then inserts a response's points.

    Only partitions with deleted rows are rewritten, so loading new days just appends files. With ``newest_wins``, a
    step skips days that a previous load overwrote from the same or a later fetch.
    """

    def __init__(
        self,
        base: Snapshot,
        responses: DataFrame,
        steps: DataFrame,
        run_time: datetime,
        scratch: Scratch,
        newest_wins: bool = False,
    ):
        self._base = base
        self._run_time = run_time
        self._steps = steps

        def plan_overwrites() -> tuple[DataFrame, dict[FactTable, Deletion]]:
            overwrites = scratch.table(_claims(base, steps, newest_wins))
            return overwrites, _clearings(base, overwrites)

        self._points, (self._claims, self._clearings) = run_concurrently(
            base.spark,
            [partial(NumberedPoints, responses, steps, scratch), plan_overwrites],
        )

    def _stage(self, table: FactTable) -> Change:
        if table not in self._clearings:
            return Change(table)
        deletion = self._clearings[table]
        overwrites = self._claims.filter(f"dataset = '{table.name}'").drop("dataset")
        last_id = self._base.last_id(table)
        points = self._points.rows(table, last_id, self._run_time)
        inserts = filter_live_points(
            points, with_join_hint(overwrites, deletion.key_count)
        )
        return stage_rewrite(
            self._base, table, deletion, inserts, last_id + self._points.count(table)
        )

    def stage_all(self, tables: Sequence[FactTable] = FACT_TABLES) -> list[Change]:
        """Stage the load's changes to the given tables, and record the date ranges it overwrites in them."""
        spans = self._steps.filter(
            f"dataset IN ({literals(table.name for table in tables)})"
        )
        stage_spans = partial(self._base.stage, REPLACED_SPANS, spans)
        return run_concurrently(
            self._base.spark,
            [*(partial(self._stage, table) for table in tables), stage_spans],
        )


def stage_quarantine(base: Snapshot, responses: DataFrame) -> Change:
    """Stage the parsed responses that were rejected, skipping those already quarantined."""
    quarantined_ids = base.read(QUARANTINE).select("payload_id")
    return base.stage(
        QUARANTINE,
        responses.filter(f"feeds IS NULL AND {IS_REJECTED}").join(
            quarantined_ids, "payload_id", "anti"
        ),
    )


def stage_load_log(run: Run, outcomes: DataFrame) -> Change:
    """Stage each response's ``outcome`` in the load log, and log the counts, warning unless applied or superseded."""
    entries = outcomes.select(
        "*", *aliased_columns(job=literal(run.job), run_time=literal(run.run_time))
    )
    change = run.current.stage(LOAD_LOG, entries)
    counts = run.current.staged_rows(change).groupBy("outcome", "verdict").count()
    for outcome, verdict, count in sorted(counts.collect()):
        level = (
            logging.INFO if outcome in ("applied", "superseded") else logging.WARNING
        )
        logger.log(
            level,
            "%s: %d responses with verdict %s had the outcome %s",
            run.job,
            count,
            verdict,
            outcome,
        )
    return change


def read_load_log(run: Run) -> DataFrame:
    """Read the load log entries for one run."""
    period = run.current.period_of(LOAD_LOG, run.run_time)
    return run.current.read(LOAD_LOG, [period]).filter(
        f"job = '{run.job}' AND run_time = {literal(run.run_time)}"
    )
