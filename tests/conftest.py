import os
from pathlib import Path

import pytest

from subtally import build_session
from tests.messy import MessyDataGenerator
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_data_plans(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[tuple]]:
    return MessyDataGenerator(seed=7).tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy_rows)
