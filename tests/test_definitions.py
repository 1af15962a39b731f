"""Run every job on each test dataset and check that its output matches its SQL definition, if it has one."""

import pytest

from creditloom.definitions import list_definitions
from creditloom.jobs import JOBS
from tests.support.compare import assert_same_rows

JOBS_WITH_DEFINITIONS = [job for job in JOBS if job in list_definitions()]

# Jobs that return one row per feature, table or column, regardless of the input data.
FIXED_ROW_COUNTS = {
    "approx_screening_report": 37,
    "bootstrap_accuracy_ratios": 37,
    "single_feature_logistic_fits": 37,
    "grade_sheet_screening": 4,
    "late_evidence_audit": 18,
    "full_batch_run": 9,
    "source_snapshot": 42,
}

parametrize_books = pytest.mark.parametrize("book_name", ["sample", "awkward", "empty"])


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
@parametrize_books
def test_job_matches_sql_definition(request, book_name, job):
    book = request.getfixturevalue(book_name)
    actual = book.result(job)
    expected = book.defined(job)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job not in JOBS_WITH_DEFINITIONS]
)
@parametrize_books
def test_job_without_sql_definition_has_expected_row_count(request, book_name, job):
    n_rows = request.getfixturevalue(book_name).result(job).num_rows
    if job in FIXED_ROW_COUNTS:
        assert n_rows == FIXED_ROW_COUNTS[job]
    else:
        assert (n_rows == 0) == (book_name == "empty")
