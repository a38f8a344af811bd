from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gridlens.plans import setup
from gridlens.plans.housekeeping import compact, list_unreferenced_folders
from gridlens.plans.runs import latest
from gridlens.plans.setup import create_tables, import_rows, setup_store
from gridlens.schema import DEMAND
from gridlens.sources.folders import read_table
from gridlens.sources.scratch import Scratch, new_folder
from gridlens.sources.store import ConcurrentCommitError
from tests.builders import seed_store, make_df
from tests.compare import collect_sorted

ROWS = [("2024-01-31", "Demanda", 1.0), ("2024-02-01", "", None), (None, None, -1.0)]


def test_import_preserves_all_values(spark, store, messy_dir):
    snapshot = setup_store(store, str(messy_dir))
    for table in setup.STORE_TABLES:
        assert collect_sorted(snapshot.read(table)) == collect_sorted(
            read_table(spark, str(messy_dir), table)
        )


def test_create_tables_preserves_existing_rows(spark, store):
    seed_store(store, demand=ROWS)
    create_tables(store)
    assert read_table(spark, store.root, DEMAND).count() == 3


def test_rows_are_appended_by_column_name(spark, store):
    reordered_df = spark.createDataFrame(
        [("Demanda", 7, 9)], ["series", "area_id", "id"]
    )
    snapshot = import_rows(create_tables(store), {DEMAND: reordered_df})
    assert collect_sorted(snapshot.read(DEMAND), "id", "area_id", "series", "day") == [
        (9, 7, "Demanda", None)
    ]
    assert snapshot.last_id(DEMAND) == 9
    with pytest.raises(ValueError, match="no columns"):
        import_rows(
            snapshot, {DEMAND: reordered_df.withColumnRenamed("series", "serie")}
        )


@pytest.mark.parametrize(
    "ids", [[None], [-70, -70], [3]], ids=["null", "repeated", "already stored"]
)
def test_null_or_duplicate_id_aborts_entire_import(spark, store, ids):
    base = seed_store(store, demand=ROWS)
    with pytest.raises(ValueError, match="null or repeated id"):
        import_rows(
            base,
            {
                DEMAND: make_df(
                    spark, DEMAND, [{"id": row_id} for row_id in [100, *ids]]
                )
            },
        )
    assert store.snapshot().read(DEMAND).count() == 3


def test_staged_rows_are_invisible_and_old_versions_stay_readable(spark, store):
    base = seed_store(store, demand=ROWS)
    change = base.stage(
        DEMAND, make_df(spark, DEMAND, [("2024-03-01", "new", 2.0)]), replaces=[202401]
    )
    assert store.snapshot().periods(DEMAND) == {0, 202401, 202402}
    assert base.commit([change]).periods(DEMAND) == {0, 202402, 202403}
    assert collect_sorted(store.snapshot(base.version).read(DEMAND)) == collect_sorted(
        make_df(spark, DEMAND, ROWS)
    )


def test_commit_from_stale_snapshot_fails(store):
    base = create_tables(store)
    base.commit([], {"first": 1})
    with pytest.raises(ConcurrentCommitError):
        base.commit([], {"second": 2})
    assert store.snapshot().marks == {"first": 1}


def test_missing_store_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError):
        latest(store)


def test_compaction_merges_folders_and_leaves_old_ones_unreferenced(spark, store):
    base = import_rows(
        seed_store(store, demand=ROWS),
        {DEMAND: make_df(spark, DEMAND, [{"id": 4, "day": "2024-01-02"}])},
    )
    compacted = compact(store)
    assert collect_sorted(compacted.read(DEMAND)) == collect_sorted(base.read(DEMAND))
    assert len(compacted.folders(DEMAND, [202401])) == 1
    assert compacted.folders(DEMAND, [202402]) == base.folders(DEMAND, [202402])

    first_write, second_write = base.folders(DEMAND, [202401])
    assert list_unreferenced_folders(store, keep_versions=2) == []
    assert list_unreferenced_folders(store, keep_versions=1) == sorted(
        [first_write, str(Path(second_write).parent)]
    )


def test_partition_grain_defaults_to_month_and_is_fixed_at_creation(
    store, output, messy_dir
):
    assert (
        setup_store(output, str(messy_dir), [DEMAND]).period_of(
            DEMAND, datetime(2026, 11, 3)
        )
        == 202611
    )
    setup_store(store, grain="year")
    assert seed_store(store, demand=ROWS).periods(DEMAND) == {0, 2024}
    assert (
        setup_store(store).layout(DEMAND).grain
        == compact(store).layout(DEMAND).grain
        == "year"
    )


def test_scratch_space_is_removed_after_use(spark):
    with Scratch(spark) as scratch:
        files = [
            Path(urlparse(file).path)
            for file in scratch.table(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "store")
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_folder(configured_spark, "store").startswith("hdfs:///shared/store-")
