"""Spark session and sample corpus fixtures for the LLM tests."""

import pytest

from tests.llm.corpora import read_rows


@pytest.fixture(scope="package")
def session(spark):
    """A session with no auto broadcast joins and tiny Arrow batches, so small inputs span partitions and batches."""
    llm_session = spark.newSession()
    llm_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    llm_session.conf.set("spark.sql.shuffle.partitions", 3)
    llm_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return llm_session


@pytest.fixture(scope="package")
def folder(data_dir):
    """Path to a realistic corpus of 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="package")
def large_folder(data_dir):
    """Path to a corpus with enough labels to evaluate models."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="package")
def texts(folder):
    return [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
