from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orderwake.operators.hot_keys import MIN_SLICE_SETTING
from orderwake.schemas import TABLE_SCHEMAS
from orderwake.session import CHECKPOINT_SETTING, build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.restarts import JobHarness
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def slicing(spark):
    """Create a session with a low hot-key threshold, so that small tables exercise the skew-handling code."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: sample tables at two scale factors, small edge-case tables, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.001"),
        "larger": str(samples_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
        ),
    }


@pytest.fixture
def site(spark, tmp_path):
    return JobHarness(spark, tmp_path)


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an empty in-memory database in Spark's JVM, using the bundled Derby library."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module")
def ahead(request):
    """Precompute the slow part of parametrised tests in a thread pool, as one small Spark job leaves most cores idle.

    ``ahead(fixture, func)`` submits ``func(**params)`` for the module's selected tests that use ``fixture``, and
    returns a function that takes the same parameters and waits for the result.
    """
    executor = ThreadPoolExecutor(4)

    def submit_cases(fixture, func):
        items = [
            item
            for item in request.session.items
            if item.path == request.path and fixture in item.fixturenames
        ]
        cases = dict.fromkeys(frozenset(item.callspec.params.items()) for item in items)
        futures = {case: executor.submit(func, **dict(case)) for case in cases}
        return lambda **params: futures[frozenset(params.items())].result()

    yield submit_cases
    executor.shutdown(cancel_futures=True)
