"""Quality filtering with count-based heuristics and a likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. The bucket counts define one multinomial for the
trusted target and one for the full raw corpus (following Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A document's score is its mean log-likelihood ratio per n-gram. A fixed threshold
replaces the resampling, so the filter decision depends only on the text and the two models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from creditloom.llm.learning import sample_labels
from creditloom.llm.texts import (
    NON_WHITESPACE_CLASSES,
    WORD_AND_PUNCTUATION_CLASSES,
    TokenizedTexts,
    compute_histogram,
    factorize_rows,
    splitmix64,
    map_text_chunks,
    report,
    tokenize_texts,
    struct_array,
    segment_sums,
)

N_BUCKETS = 1 << 16

# Additive smoothing: both distributions get this pseudocount per bucket, so rare buckets can't dominate a score.
_PRIOR_COUNT = 10
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet. All bounds are inclusive.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        min_log_ratio: Minimum score. The default is negative because scores in a clean corpus scatter around 0.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = tokenize_texts(texts, WORD_AND_PUNCTUATION_CLASSES)
    text_indices = tokens.owners()
    hashes = tokens.hashes()
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = (splitmix64(hashes[:-1]) + hashes[1:])[same_text]
    return np.r_[text_indices, text_indices[1:][same_text]], (
        np.r_[hashes, bigram_hashes] % np.uint64(N_BUCKETS)
    ).view(np.int64)


def sample_trusted_texts(
    docs: DataFrame, trusted_ids: DataFrame, max_rows: int
) -> DataFrame:
    """Return the documents for a hash-based sample of at most ``max_rows`` ``trusted_ids``, without shuffling text."""
    sampled_ids = sample_labels(
        docs, trusted_ids.selectExpr("doc_id", "1 AS label"), max_rows
    )
    return docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )


def fit_log_ratios(raw: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in ``trusted`` texts to its probability in ``raw`` texts.

    Both DataFrames are counted in full, including duplicate rows. If either has no tokens, all log ratios are 0.
    """
    raw_counts, trusted_counts = (
        compute_histogram(docs, lambda texts: _hash_ngrams(texts)[1], N_BUCKETS)
        for docs in (raw, trusted)
    )
    if not raw_counts.any() or not trusted_counts.any():
        return np.zeros(N_BUCKETS)
    # Scale both histograms to the same total so that smoothing affects them equally.
    total = min(raw_counts.sum(), trusted_counts.sum())
    trusted_smoothed, raw_smoothed = (
        counts * (total / counts.sum()) + _PRIOR_COUNT
        for counts in (trusted_counts, raw_counts)
    )
    return np.log(trusted_smoothed / raw_smoothed)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_indices, word_ids = words.owners(), words.ids
    trigram_ids = factorize_rows(
        np.c_[
            text_indices[:-2],
            text_indices[2:],
            word_ids[:-2],
            word_ids[1:-1],
            word_ids[2:],
        ]
    )
    starts = np.flatnonzero(
        (np.bincount(trigram_ids)[trigram_ids] > 1)
        & (text_indices[:-2] == text_indices[2:])
    )
    covered = np.zeros(len(word_ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return segment_sums(covered, words.bounds)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_quality_metrics(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    words, contents, (text_indices, buckets) = (
        tokenize_texts(texts, NON_WHITESPACE_CLASSES),
        texts.to_pylist(),
        _hash_ngrams(texts),
    )
    n_ngrams = np.bincount(text_indices, minlength=len(texts))
    return struct_array(
        n_words=words.counts(),
        word_chars=[
            len(text.translate(None, _SPACES_AND_CONTINUATIONS)) for text in contents
        ],
        n_symbols=[
            len(text) - len(text.translate(None, _SYMBOLS)) for text in contents
        ],
        n_dup_lines=[_count_repeated_lines(text) for text in contents],
        n_repeat_words=_count_repeated_words(words),
        log_ratio=np.bincount(text_indices, log_ratios.take(buckets), len(texts))
        / np.maximum(n_ngrams, 1),
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, counts, score and filter decision. Words are split on ASCII whitespace.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that
    occur more than once). ``base_failed`` is true if the counts violate a threshold, and ``kept`` is true if both the
    counts and ``log_ratio`` pass.

    Null and empty texts get 0 for all counts and the score, and long texts are not truncated. Rows are evaluated
    independently, regardless of id. Empty input gives empty output, and other columns are ignored.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return_type = ", ".join(
        [*(f"{name} bigint" for name in count_columns), "log_ratio double"]
    )
    base_failed = expr(
        f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    passed = ~base_failed & (col("log_ratio") >= thresholds.min_log_ratio)
    metrics = report(
        docs,
        map_text_chunks(partial(_compute_quality_metrics, log_ratios), return_type),
    )
    return metrics.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )
