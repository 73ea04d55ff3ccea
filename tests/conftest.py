import os
from pathlib import Path

import pytest

from stallkeeper.session import build_session
from tests.odd_shop import EdgeCaseShop
from tests.shop import Shop
from tests.tuning import plans_for_large_data


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use only the C1 JIT compiler, which suits a process that runs thousands of small, distinct query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shop(spark, tmp_path) -> Shop:
    return Shop(spark, tmp_path)


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> Shop:
    """Return a shop populated with edge-case data. It is shared, so tests must not write to its warehouse."""
    shop = Shop(spark, tmp_path_factory.mktemp("odd_shop"))
    EdgeCaseShop(seed=1).fill(shop)
    return shop


@pytest.fixture
def large_data_plans(spark):
    with plans_for_large_data(spark):
        yield
