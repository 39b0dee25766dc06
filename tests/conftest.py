import os
from pathlib import Path

import pytest

from cytotally.runtime import build_session
from cytotally.sources.store import Store
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # Disable AQE coalescing so that even small inputs span several partitions, as large data would.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def trial_dir(data_root) -> str:
    """Return the path to a trial dataset large enough for accuracy assertions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the path to a small trial dataset with frequent data quality issues of every kind."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_dirty_trial()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.generate_dirty_trial(), []),
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store whose merged tables have several buckets, as large tables would."""
    return Store(spark, tmp_path / "store", min_buckets=4)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
