import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from metric_windows.cli import SPARK_SESSION_CONFIG
from tests.builders import make_non_default_session
from tests.odd_archive import write_archive, write_edge_case_archive

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=SPARK_SESSION_CONFIG)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unusual_spark(spark):
    return make_non_default_session(spark)


@pytest.fixture(scope="session")
def archives() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample archives")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def any_archive(request, odd_archive) -> str:
    return (
        odd_archive
        if request.param == "odd"
        else str(request.getfixturevalue("archives") / "sf0.01")
    )
