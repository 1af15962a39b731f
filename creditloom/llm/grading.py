"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features produces a score, and ordered thresholds convert it to a probability
per grade. Documents can then be ranked by expected grade, or filtered by the probability of reaching a grade.
The model is fitted on a bounded sample and has a fixed size; inference is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.learning import (
    SparseRows,
    fit_cumulative_link,
    tail_probabilities,
    build_training_sample,
)
from creditloom.llm.texts import (
    WORD_AND_PUNCTUATION_CLASSES,
    factorize_rows,
    list_array,
    map_text_chunks,
    report,
    tokenize_texts,
    struct_array,
)

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 << 20
N_FEATURES = 1 << 16

_LAGS = (1, 2, 3)
_L2_PENALTY = 0.02
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression model with ``weights`` shared by all grades and increasing ``thresholds`` for grades >= 1."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> SparseRows:
    """Build a sparse feature matrix whose values are ``sqrt(feature count / token count)`` for each text.

    The features are hashed words and punctuation runs, plus repetition signals that unigrams cannot capture:
    tokens repeated at a short lag, and bigrams that occur more than once in the text.
    """
    tokens = tokenize_texts(texts, WORD_AND_PUNCTUATION_CLASSES)
    doc_idx = tokens.owners().astype(np.int64)
    token_ids = tokens.ids
    n_reserved = len(_LAGS) + 1
    bigram_ids = factorize_rows(
        np.c_[doc_idx[1:], doc_idx[:-1], token_ids[1:], token_ids[:-1]].astype(np.int32)
    )
    flat_indices = [
        doc_idx * N_FEATURES
        + n_reserved
        + (tokens.hashes() % np.uint64(N_FEATURES - n_reserved)).view(np.int64),
        doc_idx[1:][np.bincount(bigram_ids)[bigram_ids] > 1] * N_FEATURES,
        *(
            doc_idx[n:][
                (token_ids[n:] == token_ids[:-n]) & (doc_idx[n:] == doc_idx[:-n])
            ]
            * N_FEATURES
            + n
            for n in _LAGS
        ),
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, N_FEATURES)
    return SparseRows(
        len(texts),
        rows,
        columns,
        np.sqrt(counts / tokens.counts()[rows]).astype(np.float32),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _features(texts)
    entries = struct_array(feature=features.columns, value=features.values)
    return list_array(
        entries, np.searchsorted(features.rows, np.arange(len(texts) + 1))
    )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> GradeModel:
    """Fit a model on ``ratings`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``, higher is better).

    Trains on at most ``max_rows`` rated documents and ``max_bytes`` of text in total, sampled by a hash of the id.
    Ratings that are null, out of range or have no matching document are ignored. Multiple ratings for a document are
    deduplicated to the highest grade. With no ratings, every grade is equally likely.
    """
    if n_grades < 2:
        raise ValueError("a scale has at least two grades")
    labels_df = ratings.filter(f"grade BETWEEN 0 AND {n_grades - 1}").selectExpr(
        "doc_id", "int(grade) AS label"
    )
    features_col = map_text_chunks(
        _extract_feature_lists, "array<struct<feature: int, value: float>>"
    ).alias("entries")
    sample_df = build_training_sample(docs, labels_df, max_rows, max_bytes).select(
        "doc_id", "label", features_col
    )
    table = sample_df.toArrow().sort_by("doc_id")
    feature_lists = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    features = SparseRows(
        len(table),
        feature_lists.value_parent_indices().to_numpy(),
        columns.astype(np.int64),
        values,
    )
    penalties = np.full(N_FEATURES, _L2_PENALTY)
    return GradeModel(
        *fit_cumulative_link(
            features, table["label"].to_numpy(), n_grades, penalties, _MAX_ITERATIONS
        )
    )


def _grade_batch(model: GradeModel, min_grade: int, texts: pa.Array) -> pa.Array:
    features = _features(texts)
    tail_probs = tail_probabilities(features.times(model.weights), model.thresholds)
    tail_probs[np.bincount(features.rows, minlength=len(texts)) == 0] = 0
    return struct_array(
        expected_grade=tail_probs.sum(axis=1),
        tail_probability=tail_probs[:, min_grade - 1],
    )


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: int = 1, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept`` per row.

    ``kept`` is true when ``tail_probability >= min_probability``. Null and blank texts get grade 0 with probability 1,
    and long texts are not truncated. Rows are graded independently, regardless of their id.
    Empty input produces empty output, and other columns are ignored.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be 1 to {len(model.thresholds)}")
    graded_df = report(
        docs,
        map_text_chunks(
            partial(_grade_batch, model, min_grade),
            "expected_grade double, tail_probability double",
        ),
    )
    return graded_df.withColumn(
        "kept", graded_df["tail_probability"] >= min_probability
    )
