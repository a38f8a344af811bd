"""Tests for fact table curation. All rows are synthetic, with deliberate data quality issues."""

import pytest
from gridlens.operators import sizing
from gridlens.plans.curation import curate, quarantine_table_name
from gridlens.schema import EXCHANGES, GENERATION, PRICES
from tests.builders import RUN_TIME, make_df
from tests.compare import collect_sorted
from tests.interruptions import stopping_at_write_of
from tests.metering import count_shuffled_rows

WIND_ROWS = [
    ("2024-01-01", "Eólica", 1.0),
    ("2024-01-01", "EOLICA ", 2.0),
    ("2024-01-01", "eólica", None),
    ("2024-01-02", "Eólica", -1.0),
    (None, "Eólica", None),
    ("2024-01-02", "  ", 8.0),
    {
        "area_id": 2,
        "day": "2024-01-01",
        "source": "Eólica",
        "value_mwh": 16.0,
        "loaded_at": RUN_TIME,
    },
]


@pytest.mark.parametrize("broadcast_rows", [sizing.MAX_BROADCAST_ROWS, 0])
def test_each_row_gets_first_matching_outcome(
    spark, output, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    summary = curate({GENERATION: make_df(spark, GENERATION, WIND_ROWS)}, output)
    assert collect_sorted(summary.drop("table_name")) == [
        (1, 202401, "bad_key", 1, 0, 6, 6, 8.0),
        (1, 202401, "kept", 2, 1, 2, 4, 1.0),
        (1, 202401, "no_measure", 1, 1, 3, 3, None),
        (1, 202401, "superseded", 1, 0, 1, 1, 1.0),
        (1, None, "bad_key", 1, 0, 5, 5, None),
        (2, 202401, "kept", 1, 0, 7, 7, 16.0),
    ]
    snapshot = output.snapshot()
    curated_rows = collect_sorted(
        snapshot.read(GENERATION), "id", "source", "loaded_at"
    )
    assert curated_rows == [
        (2, "Eólica", None),
        (4, "Eólica", None),
        (7, "Eólica", RUN_TIME),
    ]
    quarantined_rows = collect_sorted(
        snapshot.read(quarantine_table_name(GENERATION)), "id", "source", "kept_id"
    )
    assert quarantined_rows == [
        (1, "Eólica", 2),
        (3, "eólica", 2),
        (5, "Eólica", None),
        (6, "  ", None),
    ]


def test_dedup_key_includes_time_offset_and_country(spark, output):
    valid_times = [(0, "+01:00"), (0, "+02:00"), (86399, "-00:30")]
    invalid_times = [(second, "+01:00") for second in (-1, 86400, None)]
    invalid_times += [(0, offset) for offset in ("00", "+01:00\n", "+٠١:00", None)]
    prices = [
        ("2024-10-27", second, offset, "spot", 1.0)
        for second, offset in valid_times + invalid_times
    ]
    flows = [
        ("Francia", "saldo"),
        ("francia", "SALDO"),
        ("Andorra", "saldo"),
        ("", "saldo"),
    ]
    exchanges = [("2024-10-27", country, flow, 1.0) for country, flow in flows]
    summary = curate(
        {
            PRICES: make_df(spark, PRICES, prices),
            EXCHANGES: make_df(spark, EXCHANGES, exchanges),
        },
        output,
    )
    assert collect_sorted(
        summary, "table_name", "outcome", "row_count", "respelled_rows", "max_id"
    ) == [
        ("exchanges", "bad_key", 1, 0, 4),
        ("exchanges", "kept", 2, 1, 3),
        ("exchanges", "superseded", 1, 0, 1),
        ("prices", "bad_key", 7, 0, 10),
        ("prices", "kept", 3, 0, 3),
    ]


def test_run_overwrites_previous_output_atomically(spark, output):
    curate({GENERATION: make_df(spark, GENERATION, WIND_ROWS)}, output)
    new_inputs = {GENERATION: make_df(spark, GENERATION, WIND_ROWS[:1])}
    with stopping_at_write_of(quarantine_table_name(GENERATION)):
        curate(new_inputs, output)
    assert collect_sorted(output.snapshot().read(GENERATION), "id") == [
        (2,),
        (4,),
        (7,),
    ]
    assert collect_sorted(curate(new_inputs, output), "outcome", "max_id") == [
        ("kept", 1)
    ]


def test_finds_all_duplicates_without_shuffling_unique_rows(spark, output):
    unique_df = spark.range(20_000).selectExpr(
        "id", "DATE '1960-01-01' + int(id) AS day"
    )
    duplicate_rows = [
        (20_000 + n, day_offset)
        for n, day_offset in enumerate([4, 5_000, 5_000, 9_000, 9_000, 9_000])
    ]
    duplicates_df = spark.createDataFrame(
        duplicate_rows, "id BIGINT, nth INT"
    ).selectExpr("id", "DATE '1960-01-01' + nth")
    generation_df = unique_df.union(duplicates_df).selectExpr(
        "*", "1L AS area_id", "'Eólica' AS source", "1D AS value_mwh"
    )
    assert (
        count_shuffled_rows(spark, lambda: curate({GENERATION: generation_df}, output))
        < 2_000
    )
    quarantined_rows = collect_sorted(
        output.snapshot().read(quarantine_table_name(GENERATION)), "id", "kept_id"
    )
    assert dict(quarantined_rows) == {
        4: 20_000,
        5_000: 20_002,
        20_001: 20_002,
        9_000: 20_005,
        20_003: 20_005,
        20_004: 20_005,
    }
    assert output.snapshot().read(GENERATION).count() == 20_000
