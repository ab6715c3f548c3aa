from __future__ import annotations

import os

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from reticent.session import build_session
from reticent.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import (
    with_plan_check,
    with_pickle_by_value_check,
    with_fault_injection,
    write_database,
)


@pytest.fixture(scope="session", autouse=True)
def guarded_writes():
    """Enable store fault injection, query plan checks and task pickling checks for all tests."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "write", with_fault_injection(Store.write))
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_check(DataFrame.checkpoint, lambda df: df),
        )
        checked_parquet = with_plan_check(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        patch.setattr(DataFrameWriter, "parquet", checked_parquet)
        checked_dumps = with_pickle_by_value_check(CloudPickleSerializer.dumps)
        patch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
        yield


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual offset to catch code that assumes a UTC session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """A session that mimics large tables by disabling partition coalescing and auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_database(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_database(tmp_path_factory.mktemp("empty"))
