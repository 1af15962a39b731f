"""Exact substring deduplication: use the passage index to remove long passages found in an earlier document."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, percentile_approx

from creditloom.llm.passage_index import MIN_LENGTH, PassageIndex
from creditloom.llm.texts import (
    apply_arrow_udf,
    lengths_to_offsets,
    list_array,
    merge_spans,
    report,
    struct_array,
    text_bytes,
)
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import (
    get_checkpoint_dir,
    stage_to_disk,
    make_unique_path,
)

N_BATCHES = 7

_WINDOW_BATCH_SIZE = 1 << 16


def _find_occurrences(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the offset of every occurrence in ``text`` of the ``length``-byte windows beginning at ``starts``."""
    windows = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
    targets = np.sort(windows[starts])
    occurrences = []
    for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = windows[offset : offset + _WINDOW_BATCH_SIZE]
        occurrences.append(
            offset
            + np.flatnonzero(
                targets.take(np.searchsorted(targets, batch), mode="clip") == batch
            )
        )
    return np.concatenate(occurrences)


def _remove_matches_batch(
    length: int, texts: pa.Array, match_lists: pa.Array
) -> pa.Array:
    all_starts, all_ends, all_recurs = (
        field.to_numpy(False) for field in match_lists.flatten().flatten()
    )
    cleaned_texts, spans = [], []
    for text, (lo, hi) in zip(
        texts,
        pairwise(
            lengths_to_offsets(match_lists.value_lengths().fill_null(0).to_numpy())
        ),
    ):
        text, starts, ends, recurs = (
            text.as_py(),
            all_starts[lo:hi],
            all_ends[lo:hi],
            all_recurs[lo:hi],
        )
        if recurs.any():
            # A match's first and last windows cover all of it, so searching for those two finds its other occurrences.
            occurrences = _find_occurrences(
                text, np.r_[starts[recurs], ends[recurs] - length], length
            )
            starts, ends = np.r_[starts, occurrences], np.r_[ends, occurrences + length]
        starts, ends = merge_spans(starts, ends)
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
        spans.append((starts, ends))
    starts, ends = map(np.concatenate, zip(*spans))
    removed = list_array(
        struct_array(start=starts, end=ends),
        lengths_to_offsets([len(span_starts) for span_starts, _ in spans]),
    )
    return struct_array(kept=pa.array(cleaned_texts, pa.binary()), removed=removed)


def remove_matches(
    docs: DataFrame, matches: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the ``matches`` returned by ``PassageIndex.add`` from ``docs``. See ``remove_repeated_passages``."""
    join_keys = ["doc_id", "checksum"]
    matches_by_text = stage_to_disk(
        aggregate(matches, join_keys, matches="collect_set(struct(start, end, recurs))")
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "checksum", crc32("text")
    )
    return_type = "kept binary, removed array<struct<start: bigint, end: bigint>>"
    result_col = apply_arrow_udf(
        partial(_remove_matches_batch, min_length), return_type, "text", "matches"
    )
    return report(salted_join(texts, matches_by_text, join_keys, "left"), result_col)


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, n_batches: int = N_BATCHES
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, the ``kept`` bytes and the maximal ``removed`` spans (end exclusive). A span may end inside a
    multi-byte character. Substrings are matched against the original input and never cross document boundaries. The
    corpus is added to a temporary index in ``n_batches`` id ranges; more batches lower peak shuffle space without
    changing the result.

    Null texts are treated as empty, and long texts are not truncated. Duplicates within one text, or among rows that
    share an id, are not removed; each such row gets its own result. Rows with a null id are neither modified nor used
    as match sources. Empty input gives empty output, and other columns are ignored.
    """
    if n_batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    n_bytes, quantiles = docs.select(
        F.sum(octet_length("text")), percentile_approx("doc_id", fractions)
    ).first()
    boundaries = sorted(set((quantiles or [])[:-1]))
    lower_filters = [lit(True), *(col("doc_id") > boundary for boundary in boundaries)]
    upper_filters = [*(col("doc_id") <= boundary for boundary in boundaries), lit(True)]
    index = PassageIndex.create(
        f"{get_checkpoint_dir(spark)}/{make_unique_path('passages')}",
        docs,
        n_bytes or 0,
        min_length,
    )
    try:
        matches = union_all(
            [
                index.add(docs.filter(lower & upper))
                for lower, upper in zip(lower_filters, upper_filters)
            ]
        )
    finally:
        index.release()
    return remove_matches(docs, matches, min_length)
