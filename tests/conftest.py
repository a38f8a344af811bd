import os
from pathlib import Path

import pytest

from gridlens.session import build_session
from gridlens.sources.store import Store
from tests.messy_data import generate_messy_tables, write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a large UTC offset, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def output(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> Path:
    return write_data_folder(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that shuffle partitions stay separate, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
