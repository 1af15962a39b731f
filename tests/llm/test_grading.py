"""Test the cumulative-link model against known parameters and held-out labels, and its training sample limits."""

from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from creditloom.llm import jobs
from creditloom.llm.grading import fit_grade_model, grade_documents
from creditloom.llm.learning import (
    SparseRows,
    fit_cumulative_link,
    build_training_sample,
)
from creditloom.sources.inputs import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.support.compare import index_by_key, to_records


def create_ratings_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, grade int")


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    values = rng.normal(size=(40_000, 3))
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    fitted_params = fit_cumulative_link(features, grades, 4, np.zeros(3), steps=100)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.05
    )
    sparse_weights, _ = fit_cumulative_link(
        features, grades, 4, np.full(3, 200), steps=100, sparse_positive=True
    )
    assert sparse_weights[0] > 1 and sparse_weights[1:] == pytest.approx(0, abs=0.01)


def test_training_sample_respects_row_and_byte_limits_without_truncation(session):
    docs_df = create_documents_df(
        session, [(n, "x" * 100) for n in range(50)] * 2 + [(50, "x" * 5000)]
    )
    labels_df = create_literal_df(
        session, [(n, 1) for n in range(500)], "doc_id bigint, label int"
    )
    for max_rows, max_bytes, expected_count in ((20, 10_000, 20), (60, 1050, 10)):
        sample = index_by_key(
            build_training_sample(docs_df, labels_df, max_rows, max_bytes), "doc_id"
        )
        assert len(sample) == expected_count and {
            len(row["text"]) for row in sample.values()
        } <= {100, 5000}


def test_grades_unseen_documents_by_noise_ratio(session):
    rows = [
        (n, generate_text(n, 40 + n % 4 * 20) + " ###" * (60 - n % 4 * 20))
        for n in range(100, 300)
    ]
    ratings = [
        *((n, n % 4) for n in range(100, 260)),
        (101, 0),
        (1, 0),
        (2, None),
        (3, 9),
        (None, 1),
        (999, 3),
    ]
    docs_df = create_documents_df(session, rows + EDGE_CASE_ROWS)
    model = fit_grade_model(docs_df, create_ratings_df(session, ratings), n_grades=4)
    assert (np.diff(model.thresholds) > 0).all()
    graded = to_records(grade_documents(docs_df, model, min_grade=2))
    assert [row["doc_id"] for row in graded] == [
        doc_id for doc_id, _ in rows + EDGE_CASE_ROWS
    ]
    for row in graded[160:200]:
        assert round(row["expected_grade"]) == row["doc_id"] % 4 and row["kept"] == (
            row["doc_id"] % 4 >= 2
        )
    assert [list(row.values())[1:] for row in graded[200:203]] == [[0, 0, False]] * 3
    assert graded[204] == graded[205] and graded[204]["kept"]


def test_grade_distribution_is_uniform_without_ratings(session):
    model = fit_grade_model(
        create_documents_df(session, []), create_ratings_df(session, []), n_grades=3
    )
    graded = grade_documents(
        create_documents_df(session, [(1, "anything")]), model
    ).first()
    assert graded[1:] == pytest.approx((1, 2 / 3, True), abs=0.01)
    assert grade_documents(create_documents_df(session, []), model).isEmpty()


def test_ranks_and_filters_held_out_documents_accurately(spark, large_folder):
    graded = index_by_key(jobs.quality_grades(spark, large_folder), "doc_id")
    labels = [
        row
        for row in read_rows(large_folder, "labels")
        if crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    held_out = [
        (row["quality"] * (2 - row["toxic"]), graded[row["doc_id"]]) for row in labels
    ]
    low_quality_mean, toxic_mean, clean_mean = (
        mean(row["expected_grade"] for grade, row in held_out if grade == n)
        for n in range(3)
    )
    assert low_quality_mean + 1 < toxic_mean < clean_mean - 0.1
    assert mean(row["kept"] for grade, row in held_out if grade) > 0.99
    assert mean(row["kept"] for grade, row in held_out if not grade) < 0.05
