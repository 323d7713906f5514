import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordermart import session
from tests import made_up
from tests.settings import large_data_settings

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_session = session.start(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return made_up.write_raw_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_data_settings(spark):
        yield
