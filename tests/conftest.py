from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallycart.plans.skew import MIN_HOT_ROWS_SETTING
from tallycart.session import build_session
from tallycart.storage.scratch import SHARED_FOLDER_SETTING
from tests.shops import make_edge_case_tables, write_shop_dataset


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        # The tests run thousands of tiny jobs, for which the C2 JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes expressions that accidentally depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark) -> SparkSession:
    """Return a session that forces large-scale plans on small tables: no auto-broadcast and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_HOT_ROWS_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_shop_dataset(
        tmp_path_factory.mktemp("odd-shop"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop_dataset(tmp_path_factory.mktemp("empty-shop"))
