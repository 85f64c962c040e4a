"""Shared Spark session and test dataset fixtures."""

import os
from contextlib import chdir

import pytest
from pyspark.sql import functions as F

from basketlab.scaling.limits import (
    MAX_LOCAL_ROWS,
    MAX_MODEL_CELLS,
    estimate_row_bytes,
    session_settings,
)
from basketlab.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import TREES, Tables, create_baskets_df


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated folders below TEST_DATA_DIR to test every analysis on",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a DST time zone and tiny Arrow batches. Workers cannot import the package."""
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        # On tiny tables the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with chdir(work_dir):
        session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return small edge-case tables with nulls, duplicates, hot keys and malformed text."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return Tables(str(folder))


@pytest.fixture(scope="session")
def tables(request, awkward):
    return awkward if request.param == "awkward" else _load_test_tables(request.param)


@pytest.fixture(scope="session")
def smallest():
    """Return the dataset with the smallest scale factor in `TEST_DATA_DIR`."""
    return _load_test_tables("sf0.001")


def _load_test_tables(name):
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def trees(spark):
    """Return `id, key, items` for eight baskets that can be checked by hand."""
    return create_baskets_df(spark, TREES)


@pytest.fixture
def stored_bytes(spark, monkeypatch):
    """Return a function that estimates the bytes checkpointed since it was last called."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    def measure_bytes():
        sizes = [
            df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
            for df in checkpointed_dfs
        ]
        checkpointed_dfs.clear()
        return sum(sizes)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return measure_bytes


@pytest.fixture(params=["within limits", "beyond limits"])
def either_size(request, spark):
    """Run a test twice: with the default collect and broadcast limits, and with both set to zero."""
    zero_limits = {MAX_LOCAL_ROWS: 0, MAX_MODEL_CELLS: 0}
    with session_settings(
        spark, zero_limits if request.param == "beyond limits" else {}
    ):
        yield
