"""Benchmark decontamination with suffix arrays of the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then binary-searched in every shard, giving the longest exact matches and their positions. The
corpus is never shuffled. The benchmark is sent to the tasks in size-bounded blocks, with one pass per block.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match must be at least
``window`` words long, or cover the whole item if the item is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, desc, expr

from creditloom.llm.texts import (
    ALPHANUMERIC_CLASSES,
    TokenizedTexts,
    expand_ranges,
    list_array,
    merge_spans,
    map_text_chunks,
    tokenize_texts,
    struct_array,
    text_bytes,
)
from creditloom.operators.grouping import first_per_group
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import stage_to_disk

WINDOW = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20

_UNKNOWN_WORD_ID = -1
_SEARCH_RESULT_SCHEMA = (
    "n_words bigint, spans array<struct<start: bigint, end: bigint>>, "
    "matches array<struct<item_id: string, n_words: bigint, doc_word: bigint, item_word: bigint>>"
)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling. The last symbol must be unique."""
    suffix_array = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    indices = np.arange(len(symbols))
    keys = symbols[suffix_array]
    depth = 1
    while len(indices):
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffix_array[indices]] = np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        # Only re-sort suffixes that are still tied with a neighbour.
        indices = indices[~(is_group_start & np.r_[is_group_start[1:], True])]
        starts = suffix_array[indices]
        keys = rank[starts] * len(symbols) + rank[starts + depth]
        sort_order = np.argsort(keys)
        suffix_array[indices], keys, depth = (
            starts[sort_order],
            keys[sort_order],
            2 * depth,
        )
    return suffix_array


def _bisect(
    text: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array range whose symbol in ``text`` is at least the target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_less = text[suffix_array[middle]] < targets[active]
        low[active[is_less]], high[active[~is_less]] = (
            middle[is_less] + 1,
            middle[~is_less],
        )
    return low


def _find_maximal_matches(
    text: np.ndarray, query: np.ndarray, min_lengths: np.ndarray
) -> np.ndarray:
    """Return the ``text`` position, ``query`` position and length of every maximal exact match.

    All suffixes of ``query`` are searched together, narrowing their suffix array ranges by one word per step. A
    training suffix that leaves a range cannot be extended further, and is reported if it meets ``min_lengths``.
    """
    suffix_array = build_suffix_array(text)
    results = [np.empty((3, 0), np.int64)]
    active = np.flatnonzero(query != _UNKNOWN_WORD_ID)
    depth = 0
    low = np.zeros_like(active)
    high = np.full_like(active, len(text))
    while len(active):
        next_low = _bisect(text[depth:], suffix_array, low, high, query[active + depth])
        next_high = _bisect(
            text[depth:], suffix_array, next_low, high, query[active + depth] + 1
        )
        is_long_enough = depth >= min_lengths[active]
        # If the suffix starting one word earlier has the same occurrence count, its matches subsume this one's.
        has_same_count = (next_high - next_low)[:-1] == (high - low)[1:]
        is_subsumed = (
            is_long_enough & np.r_[False, (np.diff(active) == 1) & has_same_count]
        )
        should_emit = is_long_enough & ~is_subsumed
        for starts, ends in ((low, next_low), (next_high, high)):
            range_ids, indices = expand_ranges(starts[should_emit], ends[should_emit])
            matches = np.stack(
                [
                    suffix_array[indices],
                    active[should_emit][range_ids],
                    np.full(len(indices), depth),
                ]
            )
            results.append(matches[:, text[matches[0] - 1] != query[matches[1] - 1]])
        still_active = (next_low < next_high) & ~is_subsumed
        active = active[still_active]
        low = next_low[still_active]
        high = next_high[still_active]
        depth = depth + 1
    return np.concatenate(results, axis=1)


def _search_shard(
    item_ids: pa.Array, items: TokenizedTexts, window: int, texts: pa.Array
) -> pa.Array:
    words = tokenize_texts(texts, ALPHANUMERIC_CLASSES, lower=True)
    # End each document with a unique sentinel and each item with the unknown id, so no match crosses a boundary.
    text = np.insert(
        words.ids.astype(np.int64),
        words.bounds[1:],
        len(words.vocabulary) + np.arange(len(texts)),
    )
    shard_word_ids = (
        pc.index_in(items.vocabulary, words.vocabulary)
        .fill_null(_UNKNOWN_WORD_ID)
        .to_numpy()
    )
    query = np.insert(shard_word_ids[items.ids], items.bounds[1:], _UNKNOWN_WORD_ID)
    doc_starts, item_starts = (
        tokens.bounds + np.arange(len(tokens.bounds)) for tokens in (words, items)
    )

    min_lengths = np.repeat(np.minimum(items.counts(), window), items.counts() + 1)
    text_pos, query_pos, lengths = _find_maximal_matches(text, query, min_lengths)
    doc_idx = np.searchsorted(doc_starts, text_pos, "right") - 1
    item_idx = np.searchsorted(item_starts, query_pos, "right") - 1
    ranked = np.lexsort((query_pos, text_pos, -lengths))
    best = ranked[
        np.unique((doc_idx * len(item_ids) + item_idx)[ranked], return_index=True)[1]
    ]
    matches = struct_array(
        item_id=item_ids.take(item_idx[best]),
        n_words=lengths[best],
        doc_word=text_pos[best] - doc_starts[doc_idx[best]],
        item_word=query_pos[best] - item_starts[item_idx[best]],
    )
    starts, ends = merge_spans(text_pos, text_pos + lengths)
    doc_offsets = doc_starts[np.searchsorted(doc_starts, starts, "right") - 1]
    return struct_array(
        n_words=words.counts(),
        spans=list_array(
            struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
            np.searchsorted(starts, doc_starts),
        ),
        matches=list_array(
            matches, np.searchsorted(doc_idx[best], np.arange(len(texts) + 1))
        ),
    )


def _build_search_columns(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one search over ``text`` per benchmark block. Only a single-item block can exceed ``block_bytes``."""
    if window < 1:
        raise ValueError("a window has at least one word")

    def build_search_column(block: list[tuple[str, bytes]]) -> Column:
        items = tokenize_texts(
            pa.array([text for _, text in block], pa.binary()),
            ALPHANUMERIC_CLASSES,
            lower=True,
        )
        item_ids = pa.array([item_id for item_id, _ in block], pa.string())
        return map_text_chunks(
            partial(_search_shard, item_ids, items, window),
            _SEARCH_RESULT_SCHEMA,
            SHARD_BYTES,
        )

    block, size = [], 0
    for item_id, text in benchmark.select(
        expr("coalesce(string(item_id), '')"), text_bytes()
    ).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield build_search_column(block)
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id) + len(text) + 1
    yield build_search_column(block)


def _merge_spans(spans: str) -> str:
    last_span = "try_element_at(runs, -1)"
    merged_span = f"named_struct('start', {last_span}.start, 'end', greatest({last_span}.end, next.end))"
    extend_expr = f"array_append(slice(runs, 1, size(runs) - 1), {merged_span})"
    append_expr = "array_append(runs, next)"
    merge_expr = f"IF(next.start <= {last_span}.end, {extend_expr}, {append_expr})"
    return f"aggregate(sort_array({spans}), slice({spans}, 1, 0), (runs, next) -> {merge_expr})"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact matches between each document and the ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (matched word ranges, zero-based and end-exclusive), ``n_hit`` (the
    matched word count) and ``matches`` (the longest match per item, with ``n_words``, ``doc_word`` and ``item_word``).
    Ties are broken by the earliest position in the document, then in the item.

    Rows are evaluated independently, so duplicate rows and null ids are handled like any other. Null and empty
    documents or items have no words and never match. A null ``item_id`` is treated as an empty string. An empty
    benchmark produces no matches. Texts are never truncated, and other columns are ignored.
    """
    row_key = expr("struct(doc_id, xxhash64(text) AS text_hash) AS row")
    block_dfs = (
        docs.select(row_key, search_col.alias("found")).select("row", "found.*")
        for search_col in _build_search_columns(benchmark, window, block_bytes)
    )
    result_df = next(block_dfs)
    for block_df in block_dfs:
        hits_df = block_df.filter("size(spans) > 0").selectExpr(
            "row", "spans AS more_spans", "matches AS more_matches"
        )
        result_df = salted_join(
            stage_to_disk(result_df), stage_to_disk(hits_df.distinct()), ["row"], "left"
        ).selectExpr(
            "row",
            "n_words",
            f"{_merge_spans('concat(spans, coalesce(more_spans, array()))')} AS spans",
            "concat(matches, coalesce(more_matches, array())) AS matches",
        )
    n_hit_expr = "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit"
    return result_df.selectExpr("row.doc_id", "n_words", n_hit_expr, "spans", "matches")


def get_longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each leaked item's longest match from ``find_contamination``, breaking ties by lowest ``doc_id``."""
    matches_df = contamination.selectExpr("doc_id", "inline(matches)")
    order_by = [
        desc("n_words"),
        asc_nulls_last("doc_id"),
        asc("doc_word"),
        asc("item_word"),
    ]
    return first_per_group(matches_df, ["item_id"], order_by).select(
        "item_id", "n_words", "doc_id", "doc_word", "item_word"
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_contamination`` match, preserving all columns."""
    for block_idx, search_col in enumerate(
        _build_search_columns(benchmark, window, block_bytes)
    ):
        # Stage to disk between blocks so that a task never holds more than one block in memory.
        docs = (stage_to_disk(docs) if block_idx else docs).filter(
            F.size(search_col["spans"]) == 0
        )
    return docs
