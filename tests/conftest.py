import os

import pytest

from tests.hospital import generate_edge_case_tables, write_tables
from wardloom.session import build_session


def _sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    """Spark session whose time zone is neither the hospital's nor UTC, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with a few hundred synthetic patients."""
    return _sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample dataset with a few thousand synthetic patients, enough to evaluate model quality."""
    return _sample("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case dataset in which nearly every row is a tie, a duplicate or a boundary case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with only the vocabulary tables populated: no patients or events."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark settings for one test, and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
