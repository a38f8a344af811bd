"""Retains the landed responses needed to rebuild the fact tables and archives the rest.

Requests overlap and are repeated, so most landed responses no longer affect any stored row. Loading only the retained
responses produces the same tables as loading all of them. Landed files are never modified; once a run has finished,
its input files can be passed to a retention job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns
from gridlens.operators.replacement import observed_steps, compute_live_coverage
from gridlens.operators.responses import (
    IS_REJECTED,
    POINT_KEY,
    deduplicate_payloads,
    parse_responses,
)
from gridlens.operators.sizing import with_join_hint, split_by_bloom_filter
from gridlens.operators.stacking import union_all
from gridlens.plans.publish import create_output_store, publish
from gridlens.schema import PAYLOADS, Table
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch
from gridlens.sources.store import Store

_STATE_COLUMNS = {"state": "STRING", "owned_days": "INT", "live_points": "BIGINT"}

# Shares the landing table's name, so any loader can use its folder as a drop-in replacement.
RETAINED_PAYLOADS = Table(
    name=PAYLOADS.name, columns={**PAYLOADS.columns, **_STATE_COLUMNS}
)
ARCHIVED_PAYLOADS = Table(name="archived_payloads", columns=RETAINED_PAYLOADS.columns)


def classify_responses(payloads: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per response with its ``state``, number of owned days and point count on those days.

    A valid response owns each day from its first through its last point unless a later one for the same table and
    area covers that day. It is ``live`` if it owns any day, even one without points, because it clears that day's
    rows. Otherwise it is ``superseded``. All other responses are ``empty`` or ``rejected``.
    """
    days_expr = f"transform(points, point -> {POINT_KEY['day']}) AS days"
    responses = scratch.table(
        parse_responses(payloads).selectExpr("* EXCEPT (body, points)", days_expr)
    )
    live_coverage = compute_live_coverage(
        observed_steps(responses),
        responses.selectExpr("payload_id", "explode(days) AS day"),
    )
    state_expr = f"""CASE
        WHEN {IS_REJECTED} THEN 'rejected'
        WHEN verdict = 'empty' THEN 'empty'
        WHEN owned_days > 0 THEN 'live'
        ELSE 'superseded' END"""
    return responses.join(live_coverage, "payload_id", "left").select(
        "payload_id",
        *aliased_columns(
            state=state_expr,
            owned_days="coalesce(owned_days, 0)",
            live_points="coalesce(live_points, 0)",
        ),
    )


def _join_response_states(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Inner-join responses to their materialised states.

    A Bloom filter reduces the shuffle when the states are too large to broadcast.
    """
    return split_by_bloom_filter(responses, states.select("payload_id"))[1].join(
        with_join_hint(states), "payload_id"
    )


def archive_responses(
    payloads: DataFrame, retained_store: Store, archive_store: Store
) -> DataFrame:
    """Retain live responses, archive the rest, and return a listing read back from both stores.

    Responses are deduplicated and written in full. Previously retained responses are reclassified together with
    ``payloads``, so each run needs only newly landed data. The archive is append-only, is committed first and skips
    responses it already holds, so a run interrupted at any point is safe to retry.
    """
    candidates = union_all(
        df.select(*PAYLOADS.columns)
        for df in (payloads, retained_store.snapshot().read(RETAINED_PAYLOADS))
    )
    responses = deduplicate_payloads(candidates)
    with Scratch(retained_store.spark) as scratch:
        states = scratch.table(classify_responses(candidates, scratch))
        base = archive_store.snapshot()
        archived_ids = base.read(ARCHIVED_PAYLOADS).select("payload_id")
        to_archive = scratch.table(
            states.filter("state <> 'live'").join(
                archived_ids, "payload_id", "left_anti"
            )
        )
        archive_snapshot = base.commit(
            [
                base.stage(
                    ARCHIVED_PAYLOADS, _join_response_states(responses, to_archive)
                )
            ]
        )
        retained_snapshot = publish(
            retained_store,
            {
                RETAINED_PAYLOADS: _join_response_states(
                    responses, states.filter("state = 'live'")
                )
            },
        )
    written = union_all(
        [
            retained_snapshot.read(RETAINED_PAYLOADS),
            archive_snapshot.read(ARCHIVED_PAYLOADS),
        ]
    )
    return written.select("payload_id", "dataset", "area_id", *_STATE_COLUMNS)


def query_landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the responses needed to rebuild the fact tables and archive the rest."""
    return archive_responses(
        read_table(spark, data_dir, PAYLOADS),
        create_output_store(spark),
        create_output_store(spark),
    )
