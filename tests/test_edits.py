from datetime import date, datetime, timedelta

import pytest

from gridlens.audit.history import audit_trail_check, table_as_of
from gridlens.audit.pending import diff_versions
from gridlens.plans.editing import UNMATCHED_EDITS, apply_audited_updates
from gridlens.plans.runs import read_snapshot_facts
from gridlens.plans.upkeep import build_price_summary, deduplicate, update_price_summary
from gridlens.schema import AUDIT_LOG, DEMAND, PRICES, ROW_UPDATES
from tests.builders import RUN_TIME, edit, make_facts, seed_store, make_df
from tests.compare import collect_sorted
from tests.interruptions import stopping_after_commit, stopping_at_write_of

LOADED_AT = datetime(2024, 2, 1, 6)


@pytest.fixture
def edits(spark, store):
    """Seed the store and return two edits to one row with out-of-order IDs, one duplicated, plus an unmatched edit."""
    row = {
        "area_id": 7,
        "day": "2024-01-31",
        "series": "Demanda",
        "value_mwh": 0.1,
        "loaded_at": LOADED_AT,
    }
    seed_store(store, demand=[row, {**row, "day": "2024-03-01"}])
    later_edit = edit(1, DEMAND, 1, "2025-02-01", "Demanda", 12345678.9, minute=5)
    earlier_edit = edit(2, DEMAND, 1, "2024-01-31", "Demanda", 2.0)
    return make_df(
        spark, ROW_UPDATES, [later_edit, later_edit, earlier_edit, edit(3, DEMAND, 9)]
    )


def test_each_edit_is_logged_exactly_once_against_previous_row_version(store, edits):
    with stopping_at_write_of("audit_log"):
        apply_audited_updates(edits, store, RUN_TIME)
    with stopping_after_commit():
        apply_audited_updates(edits, store, RUN_TIME)
    changes = apply_audited_updates(edits, store, RUN_TIME)

    snapshot = store.snapshot()
    assert collect_sorted(changes, "update_id", "column_name") == [
        (1, "day"),
        (1, "value_mwh"),
        (2, "value_mwh"),
    ]
    assert collect_sorted(snapshot.read(AUDIT_LOG)) == [
        (1, "demand", 1, "value_mwh", "0.1", "2.0", RUN_TIME),
        (2, "demand", 1, "day", "2024-01-31", "2025-02-01", RUN_TIME),
        (3, "demand", 1, "value_mwh", "2.0", "1.23456789E7", RUN_TIME),
    ]
    assert collect_sorted(snapshot.read(DEMAND))[0] == (
        1,
        7,
        date(2025, 2, 1),
        "Demanda",
        12345678.9,
        LOADED_AT,
        None,
    )
    assert snapshot.periods(DEMAND) == {202403, 202502}
    assert collect_sorted(snapshot.read(UNMATCHED_EDITS), "update_id") == [(3,)]


def test_audit_log_is_consistent_and_restores_original_rows(store, edits):
    columns = ("id", *DEMAND.data_columns)
    original = collect_sorted(store.snapshot().read(DEMAND), *columns)
    apply_audited_updates(edits, store, RUN_TIME)
    snapshot = store.snapshot()
    audit_log = snapshot.read(AUDIT_LOG)
    assert audit_trail_check(audit_log, read_snapshot_facts(snapshot)).collect() == []
    restored = table_as_of(
        DEMAND, snapshot.read(DEMAND), audit_log, RUN_TIME - timedelta(seconds=1)
    )
    assert collect_sorted(restored, *columns) == original


def test_hidden_changes_are_applied_but_not_logged(spark, store):
    before = ("2024-01-01", 0, "+01:00", "spot", None)
    after = ("2024-01-01", 900, "+02:00", "SPOT", -1.0)
    seed_store(store, prices=[before])
    assert (
        apply_audited_updates(
            make_df(spark, ROW_UPDATES, [edit(1, PRICES, 1, *after)]), store, RUN_TIME
        ).collect()
        == []
    )
    changes = diff_versions(
        make_facts(spark, prices=[before]), read_snapshot_facts(store.snapshot())
    )
    assert collect_sorted(changes, "column_name", "hidden") == sorted(
        (column, True) for column in PRICES.data_columns[1:]
    )


def test_strict_audit_logs_hidden_changes(spark, store):
    seed_store(store, prices=[("2024-01-01", 0, "+01:00", "spot", None)])
    updates = make_df(
        spark,
        ROW_UPDATES,
        [edit(1, PRICES, 1, "2024-01-01", 900, "+01:00", "spot", -1.0)],
    )
    assert collect_sorted(
        apply_audited_updates(updates, store, RUN_TIME, strict=True),
        "column_name",
        "old_number",
        "new_number",
    ) == [
        ("price_eur_mwh", None, -1.0),
        ("second_of_day", 0.0, 900.0),
    ]


def test_diff_ignores_rows_present_in_only_one_version(spark):
    before = make_facts(spark, demand=[(None, "A", 1.0), (None, "A", 1.0)])
    after = make_facts(
        spark, demand=[(None, "B", 2.0), (None, "A", 1.0), (None, "C", 3.0)]
    )
    assert collect_sorted(diff_versions(before, after), "row_id", "column_name") == [
        (1, "series"),
        (1, "value_mwh"),
    ]


def test_price_summary_updates_when_edit_removes_maximum_or_empties_month(
    spark, output
):
    points = [
        ("2024-01-01", 1.0),
        ("2024-01-02", 99.0),
        ("2024-02-01", 5.0),
        ("2024-04-01", 7.0),
    ]
    prices = make_df(
        spark, PRICES, [(day, 0, "+01:00", "spot", price) for day, price in points]
    )
    updates = [
        edit(1, PRICES, 2, "2024-01-02", 0, "", "", 3.0),
        edit(2, PRICES, 3, "2024-03-01", 0, "", "", 5.0),
    ]
    build_price_summary(prices, output)
    summary = update_price_summary(prices, make_df(spark, ROW_UPDATES, updates), output)
    assert collect_sorted(summary, "month", "max_price", "touched") == [
        (202401, 3.0, True),
        (202403, 5.0, True),
        (202404, 7.0, False),
    ]


def test_deduplicate_saves_dropped_rows_and_rerun_drops_nothing(spark, output):
    points = [("+01:00", 1.0), ("+01:00", None), ("+02:00", 1.0)]
    rows = [("2024-10-27", 7200, offset, "spot", price) for offset, price in points]
    deduplicated = deduplicate(PRICES, make_df(spark, PRICES, [*rows, {}, {}]), output)
    assert collect_sorted(deduplicated, "id", "copies", "conflicting") == [
        (2, 2, True),
        (3, 1, False),
        (4, 1, False),
        (5, 1, False),
    ]
    assert collect_sorted(
        output.snapshot().read("prices_dropped"), "id", "kept_id"
    ) == [(1, 2)]
    assert deduplicate(PRICES, deduplicated, output).count() == 4
    assert output.snapshot().read("prices_dropped").isEmpty()
