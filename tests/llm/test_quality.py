"""Test quality counts against a Python reference, and the likelihood ratio against unhashed counts and labels."""

import math
import random
import re
from collections import Counter
from statistics import mean

import pytest

from creditloom.llm import jobs
from creditloom.llm.quality import QualityThresholds, fit_log_ratios, evaluate_quality
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows, index_by_key, to_records


def test_counts_match_reference_and_empty_model_rejects_nothing(session):
    rng, fragments = random.Random(1), [
        "a ",
        "b\n",
        "é\t",
        "a b c\n",
        "<#> ",
        "\n",
        " \n",
        "\u00a0",
        "\x1c",
        "\r\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    # Boundary case for both thresholds: 50 words, 25 of which are in repeated windows.
    rows.append((11, "a " * 25 + " ".join(map(str, range(25)))))
    docs_df = create_documents_df(session, rows)
    empty_df = create_documents_df(session, [])
    expected = [
        {"doc_id": doc_id} | plain.compute_quality_counts(text) for doc_id, text in rows
    ]
    assert not expected[-1]["base_failed"]
    quality_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, empty_df), QualityThresholds(min_log_ratio=0)
    )
    assert_same_rows(
        quality_df,
        [row | {"kept": not row["base_failed"], "log_ratio": 0.0} for row in expected],
    )
    assert evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).isEmpty()


def test_score_is_mean_ngram_log_ratio(session):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + list(zip(tokens, tokens[1:]))

    rows = list(
        enumerate(["calm river. calm sea"] * 60 + ["BUY!! calm BUY!!"] * 30 + ["sea"])
    )
    raw_counts, trusted_counts = (
        Counter(ngram for _, text in corpus for ngram in extract_ngrams(text))
        for corpus in (rows, rows[:40])
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        mean(
            math.log((trusted_counts[g] + 10) / (raw_counts[g] * scale + 10))
            for g in extract_ngrams(text)
        )
        for _, text in rows
    ]
    docs_df = create_documents_df(session, rows)
    quality_df = evaluate_quality(
        docs_df,
        fit_log_ratios(docs_df, create_documents_df(session, rows[:40])),
        QualityThresholds(min_words=1),
    )
    assert [row["log_ratio"] for row in to_records(quality_df)] == pytest.approx(
        expected
    )
    assert [row["kept"] for row in to_records(quality_df)] == [True] * 60 + [
        False
    ] * 30 + [True]


def test_clean_corpus_keeps_all_documents(session):
    docs_df = create_documents_df(
        session, [(n, generate_text(n, 60)) for n in range(300)]
    )
    assert all(
        row.kept
        for row in evaluate_quality(
            docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 60"))
        ).collect()
    )


def test_quality_job_filters_low_quality_documents(session, folder, texts):
    results_by_id = index_by_key(jobs.quality_verdicts(session, folder), "doc_id")
    assert len(results_by_id) == len(texts)
    for doc_id, text in texts:
        assert (
            plain.compute_quality_counts(text).items() <= results_by_id[doc_id].items()
        )
    for label in read_rows(folder, "labels"):
        row = results_by_id[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])
