"""Shared fixtures for the Spark session and the source table directories."""

import itertools
import os
from pathlib import Path

import pytest

from tallyhouse.session import settings, start_session
from tallyhouse.sources import files
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Short test runs are faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_folder(request):
    """Parametrize over the three datasets, using the large-data config for the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def frequent_merges(monkeypatch):
    for table_type in (AppendTable, KeyedTable):
        monkeypatch.setattr(table_type, "merge_every", 2)


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that fails the n-th upcoming write just before or after it commits."""
    original_move = files._move

    def inject_failure(n, stored):
        write_counter = itertools.count(1)

        def failing_move(spark, source, target):
            should_fail = "/_staging/" in source and next(write_counter) == n
            if stored or not should_fail:
                original_move(spark, source, target)
            if should_fail:
                raise OSError("stopped for the test")

        monkeypatch.setattr(files, "_move", failing_move)

    return inject_failure
