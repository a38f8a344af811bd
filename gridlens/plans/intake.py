"""Scans and validates landed responses before they are loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.expressions import aliased_columns
from gridlens.operators.responses import ENVELOPE_COLUMNS, parse_responses
from gridlens.operators.sizing import semi_join
from gridlens.plans.loading import stage_quarantine
from gridlens.plans.publish import create_output_store
from gridlens.schema import PAYLOADS, Table
from gridlens.sources.folders import read_table
from gridlens.sources.landing import (
    read_landing,
    filter_readable_responses,
    unreadable_lines,
    write_landing,
)
from gridlens.sources.scratch import Scratch, materialize, new_folder
from gridlens.sources.store import Change, Snapshot, Store

logger = logging.getLogger(__name__)

UNREADABLE_LINES = Table(name="unreadable_lines", columns={"unreadable_line": "STRING"})


def stage_unreadable(base: Snapshot, lines: DataFrame) -> Change:
    """Stage the landed lines that cannot be parsed as responses, skipping those already quarantined."""
    return base.stage(
        UNREADABLE_LINES, unreadable_lines(lines).subtract(base.read(UNREADABLE_LINES))
    )


def _quarantine_unreadable_lines(lines: DataFrame, store: Store) -> DataFrame:
    lines = materialize(lines)
    if not unreadable_lines(lines).isEmpty():
        logger.warning(
            "some landed lines are unreadable; see %s in %s",
            UNREADABLE_LINES.name,
            store.root,
        )
        base = store.snapshot()
        base.commit([stage_unreadable(base, lines)])
    return filter_readable_responses(lines)


class Landing:
    """A landing folder, scanned once for the ``envelopes`` of its responses without materializing their bodies.

    Malformed lines are quarantined in the store's ``unreadable_lines`` table.
    """

    def __init__(self, folder: str, store: Store):
        self._lines = read_landing(store.spark, folder)
        self.envelopes = _quarantine_unreadable_lines(self._lines.drop("body"), store)

    def responses(self) -> DataFrame:
        """Materialize all responses, for jobs that need the full set."""
        return materialize(filter_readable_responses(self._lines).drop("landed_at"))

    def pick(self, ids: DataFrame, scratch: Scratch) -> DataFrame:
        """Materialize the responses with the given ids, skipping files that landed before the earliest of them."""
        (min_landed_micros,) = (
            semi_join(self.envelopes, ids)
            .selectExpr("min(unix_micros(landed_at))")
            .collect()[0]
        )
        recent_lines = self._lines.filter(
            "false"
            if min_landed_micros is None
            else f"landed_at >= timestamp_micros({min_landed_micros})"
        )
        return scratch.table(
            semi_join(filter_readable_responses(recent_lines), ids).drop("landed_at")
        )


def scan_landing(folder: str, store: Store) -> DataFrame:
    """Return one row per response in a landing folder, with its delivery count, body size and body hash.

    Unreadable lines are quarantined as in ``Landing``. Bodies are neither shuffled nor materialized.
    """
    digest_exprs = {
        "body_bytes": "CAST(octet_length(body) AS BIGINT)",
        "body_sha256": "sha2(body, 256)",
    }
    lines = read_landing(store.spark, folder).select(
        *ENVELOPE_COLUMNS, "unreadable_line", *aliased_columns(**digest_exprs)
    )
    return (
        _quarantine_unreadable_lines(lines, store)
        .groupBy(*ENVELOPE_COLUMNS, *digest_exprs)
        .agg(*aliased_columns(deliveries="count(*)"))
        .select(*ENVELOPE_COLUMNS, "deliveries", *digest_exprs)
    )


def validate_responses(payloads: DataFrame, store: Store) -> DataFrame:
    """Return each response's validation verdict, and write rejected responses in full to the store's quarantine."""
    responses = materialize(parse_responses(payloads).drop("points"))
    base = store.snapshot()
    base.commit([stage_quarantine(base, responses)])
    return responses.selectExpr(
        "payload_id",
        "dataset",
        "verdict",
        "point_count AS points",
        "first_day",
        "last_day",
    )


def query_landed_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON Lines to a new landing folder, and scan it."""
    folder = new_folder(spark, "landing")
    write_landing(read_table(spark, data_dir, PAYLOADS), folder)
    return scan_landing(folder, create_output_store(spark))


def query_payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response, and quarantine the rejected ones in a new folder."""
    return validate_responses(
        read_table(spark, data_dir, PAYLOADS), create_output_store(spark)
    )
