"""Sessions and books of inputs. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from creditloom.session import build_session
from tests.support.awkward import generate_edge_case_inputs
from tests.support.books import LoanBook
from tests.support.rows import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """A session that simulates large tables: no auto broadcast joins, no partition coalescing, tiny Arrow batches.

    Its time zone has daylight saving time, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    """A realistic loan book with 1,600 loans."""
    return LoanBook(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(spark, data_dir):
    """A loan book with enough defaults to evaluate models and estimates."""
    return LoanBook(spark, data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(scattered, tmp_path_factory):
    """A small loan book of edge cases: ties, missing data, duplicates and malformed values."""
    return LoanBook(
        scattered,
        write_inputs(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs(seed=7)
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A loan book in which every table is empty."""
    return LoanBook(spark, write_inputs(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session", autouse=True)
def head_start(request):
    """Start the jobs of tests parametrized by ``book_name`` and ``job`` early, so they overlap with other tests."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    if "TEST_DATA_DIR" not in os.environ:
        test_params = [
            params for params in test_params if params.get("book_name") != "sample"
        ]
    book_jobs = [
        (request.getfixturevalue(params["book_name"]), params["job"])
        for params in test_params
        if "book_name" in params
    ]
    for book, job in book_jobs:
        book.start(job)
    yield
    for book, _ in book_jobs:
        book.cancel()
