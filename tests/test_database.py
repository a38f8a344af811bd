"""Tests for JDBC reads and writes against an embedded in-memory database."""

from datetime import datetime

import pytest
from gridlens.schema import DEMAND
from gridlens.sources.database import SETTINGS_PREFIX, Database, in_process_database
from tests.builders import RUN_TIME, make_df
from tests.compare import collect_sorted

LABELS = ["Eólica", "eólica", "Eólica ", "Eólica", "", None, "x" * 40_000]


@pytest.fixture
def database(spark):
    with in_process_database(spark) as db:
        yield db


@pytest.fixture
def rows(spark):
    values = {
        "day": "2024-02-29",
        "value_mwh": 0.1 + 0.2,
        "loaded_at": datetime(2026, 9, 6, 0, 30, 0, 999_999),
    }
    ids = range(1 - 3 * 2**60, 2**62, 2**60)
    return make_df(
        spark,
        DEMAND,
        [
            {"id": row_id, "series": label, **values}
            for row_id, label in zip(ids, LABELS)
        ],
    )


def test_write_round_trips_all_values_and_is_idempotent(spark, database, rows):
    for _ in range(2):
        database.write(DEMAND, rows)
    assert collect_sorted(database.read(spark, DEMAND)) == collect_sorted(rows)


def test_write_retries_when_target_has_extra_rows(database, rows, monkeypatch):
    row_counts = iter([len(LABELS) + 1, len(LABELS)])
    monkeypatch.setattr(Database, "_extent", lambda *_: (next(row_counts), None, None))
    database.write(DEMAND, rows)
    assert next(row_counts, None) is None


def test_database_can_be_configured_from_spark_conf(spark, database, rows):
    spark.conf.set(f"{SETTINGS_PREFIX}url", database.url)
    try:
        Database.from_settings(spark).write(DEMAND, rows)
    finally:
        spark.conf.unset(f"{SETTINGS_PREFIX}url")
    assert database.read(spark, DEMAND).count() == len(LABELS)


def test_missing_settings_fail_before_anything_is_written(spark):
    with pytest.raises(ValueError, match="url"):
        Database("")
    # The URL and username are dummy values.
    with pytest.raises(ValueError, match="password"):
        Database(
            "jdbc:postgresql://db.example/energy", {"user": "someone", "password": ""}
        )

    assert Database.from_settings(spark) is None
    spark.conf.set(f"{SETTINGS_PREFIX}user", "someone")
    try:
        with pytest.raises(ValueError, match="url"):
            Database.from_settings(spark)
    finally:
        spark.conf.unset(f"{SETTINGS_PREFIX}user")


def test_reads_externally_written_table(spark, database):
    demand_df = make_df(
        spark,
        DEMAND,
        [
            {
                "day": "2024-02-29",
                "series": "Demanda",
                "value_mwh": 1.5,
                "loaded_at": RUN_TIME,
            }
        ],
    )
    demand_df.drop("payload_id").write.jdbc(database.url, DEMAND.name)
    assert collect_sorted(database.read(spark, DEMAND)) == collect_sorted(demand_df)
