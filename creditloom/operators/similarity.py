"""Fuzzy text matching by trigram similarity, without a cross join.

Candidate pairs come from MinHash LSH bands over character trigrams (Broder, 1997) and are then verified exactly.
There are no false positives, and texts with identical trigram sets always match. A pair exactly at the threshold is
missed with probability ``MAX_FALSE_NEGATIVE_RATE``, and more similar pairs far less often.

Common words create dense LSH buckets, in which the number of pairs would grow quadratically. Texts in those buckets
use prefix filtering instead: they are joined on two of their rarest trigrams, which finds every pair above the
threshold (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), or on three if those two are common. Chance
collisions are pruned inside the join by a 128-bit trigram sketch that never rejects a similar pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, pandas_udf

from creditloom.functions.literals import literal
from creditloom.functions.text import trigrams
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import ROWS_PER_SALT, salted_join
from creditloom.operators.lineage import materialise, stage_to_disk
from creditloom.operators.parallel import repartition_small_scan
from creditloom.operators.projection import compute_once

MAX_FALSE_NEGATIVE_RATE = 0.003

# Use the widest bands in which a pair at the threshold still collides with at least this probability per band.
_BAND_COLLISION_PROBABILITY = 0.08
_MAX_BAND_WIDTH = 16
# A two-trigram key shared by more left texts than this is extended with a third trigram.
_COMMON_ABOVE = 64
# Sampling one in this many texts is enough to detect the hot keys that need salting.
_SAMPLING_INTERVAL = 100
# Columns carried into the join for each text; ``low`` and ``high`` are the two 64-bit halves of its sketch.
_SUMMARY_COLUMNS = ("text", "size", "low", "high")
# Prevents floating-point error from dropping a pair that is exactly at the threshold.
_EPSILON = 1e-9


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of bands and hashes per band that meet ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must lie above 0 and at most at 1")
    band_width = max(
        (
            n
            for n in range(1, _MAX_BAND_WIDTH + 1)
            if threshold**n >= _BAND_COLLISION_PROBABILITY
        ),
        default=1,
    )
    band_miss_rate = 1 - threshold**band_width
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE) / math.log(band_miss_rate))
        if band_miss_rate
        else 1
    ), band_width


def _band_keys(threshold: float, seed: int) -> Callable[[Column], Column]:
    """Build a pandas UDF that maps an array of trigram hashes to one key per LSH band."""
    # Multiplying by an odd number permutes the 64-bit hashes.
    permutations = (
        np.random.default_rng(seed).integers(
            2**64, size=choose_lsh_params(threshold), dtype=np.uint64
        )
        | 1
    )

    @pandas_udf("array<bigint>")
    def band_keys(hashes: pd.Series) -> pd.Series:
        offsets = np.cumsum([0, *map(len, hashes)])[:-1]
        flat_hashes = np.concatenate(hashes.tolist()).view(np.uint64)
        keys = [
            np.minimum.reduceat(np.outer(band, flat_hashes), offsets, axis=1).sum(
                axis=0
            )
            for band in permutations
        ]
        return pd.Series(list(np.column_stack(keys).view(np.int64)))

    return band_keys


def _join_on_blocking_keys(
    texts: DataFrame, add_keys: Callable[[DataFrame], DataFrame], lookup_df: DataFrame
) -> DataFrame:
    """Join ``texts`` to ``lookup_df`` on each blocking ``key`` from ``add_keys``, shuffling the exploded keys only once."""
    sampled_keys = add_keys(
        texts.where(f"pmod(xxhash64(text), {_SAMPLING_INTERVAL}) = 0")
    )
    rows_per_salt = ROWS_PER_SALT // _SAMPLING_INTERVAL
    return salted_join(
        add_keys(texts),
        stage_to_disk(lookup_df),
        ["key"],
        rows_per_salt=rows_per_salt,
        census=sampled_keys,
        exploded=True,
    )


def _sort_trigrams_by_frequency(*dfs: DataFrame) -> list[DataFrame]:
    """Return each input's texts with their trigram set's ``size``, sketch and codes (``rarest``, by ascending frequency)."""
    trigram_dfs = [
        df.selectExpr("text", f"explode({trigrams('text')}) AS trigram") for df in dfs
    ]
    code_expr = "shiftleft(count(*), 32) | shiftrightunsigned(xxhash64(trigram), 32)"
    trigram_codes = stage_to_disk(
        aggregate(union_all(trigram_dfs), ["trigram"], code=code_expr)
    )
    summary_exprs = {
        "size": "int(count(*))",
        "low": "bit_or(shiftleft(1L - getbit(code, 6), int(code & 63)))",
        "high": "bit_or(shiftleft(bigint(getbit(code, 6)), int(code & 63)))",
        # Pad every text with the same two sentinel codes, so that even one shared trigram gives three shared codes.
        "rarest": "concat(sort_array(collect_list(code)), array(0L, 1L))",
    }
    encoded_dfs = (
        salted_join(df, trigram_codes, ["trigram"], exploded=True) for df in trigram_dfs
    )
    return [
        repartition_small_scan(materialise(aggregate(df, ["text"], **summary_exprs)))
        for df in encoded_dfs
    ]


def _build_prefix_filter_keys(
    ranked_df: DataFrame, is_left: bool, threshold: float
) -> DataFrame:
    """Generate a ``key`` for each pair of a text's rarest trigrams, with the candidate third trigrams in ``thirds``.

    Sets that overlap in ``n`` trigrams still share ``k`` after dropping their ``n - k`` most frequent. The overlap is a
    larger fraction of the smaller set, so each text generates fewer keys as the smaller side than as the larger side.
    """
    min_overlap_ratio = f"IF(left_is_smaller = {literal(is_left)}, {2 * threshold / (1 + threshold)}D, {threshold}D)"
    return (
        ranked_df.selectExpr("*", "explode(array(TRUE, FALSE)) AS left_is_smaller")
        .selectExpr(
            "*", f"size - int(ceil(size * {min_overlap_ratio} - {_EPSILON})) AS spare"
        )
        .selectExpr("*", "posexplode(slice(rarest, 1, spare + 2)) AS (place, second)")
        .selectExpr("*", "explode(slice(rarest, 1, place)) AS first")
        .selectExpr(
            *_SUMMARY_COLUMNS,
            "xxhash64(left_is_smaller, first, second) AS key",
            "slice(rarest, place + 2, spare + 2 - place) AS thirds",
        )
    )


def _find_prefix_filter_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Pair the deduplicated ``left`` and ``right`` texts that share rare trigrams, with no false negatives."""
    left, right = _sort_trigrams_by_frequency(left, right)
    flagged_keys = aggregate(
        _build_prefix_filter_keys(left, True, threshold),
        ["key"],
        is_common=f"count(*) > {_COMMON_ABOVE}",
    )
    common_keys = stage_to_disk(flagged_keys.where("is_common"))

    def add_blocking_keys(ranked_df: DataFrame, is_left: bool = False) -> DataFrame:
        return (
            salted_join(
                _build_prefix_filter_keys(ranked_df, is_left, threshold),
                common_keys,
                ["key"],
                "left",
            )
            .selectExpr("*", "explode(IF(is_common, thirds, array(0L))) AS third")
            .selectExpr("xxhash64(key, third) AS key", *_SUMMARY_COLUMNS)
        )

    candidates = _join_on_blocking_keys(
        right,
        add_blocking_keys,
        add_blocking_keys(left, True).toDF(
            "key", "ours", "our_size", "our_low", "our_high"
        ),
    )
    size_filter = (
        f"least(our_size, size) >= {threshold}D * greatest(our_size, size) - {_EPSILON}"
    )
    # Each bit that differs between two sketches implies a trigram that only one of the texts contains.
    hamming_distance = "bit_count(our_low ^ low) + bit_count(our_high ^ high)"
    sketch_filter = f"{hamming_distance} <= {(1 - threshold) / (1 + threshold)}D * (our_size + size) + {_EPSILON}"
    return candidates.where(f"{sketch_filter} AND {size_filter}").select("ours", "text")


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float, seed: int = 0
) -> DataFrame:
    """Return candidate pairs of ``left`` and ``right`` ``text`` values as ``ours`` and ``theirs``, possibly with duplicates.

    An LSH bucket is dense if it holds more than one left text, which can be determined from the smaller side alone.
    """
    band_keys = _band_keys(threshold, seed)(
        expr(f"transform({trigrams('text')}, trigram -> xxhash64(trigram))")
    )

    def add_band_keys(texts: DataFrame) -> DataFrame:
        return texts.select("text", explode(band_keys).alias("key"))

    distinct_texts = (
        df.select("text").where("length(text) >= 3").distinct() for df in (left, right)
    )
    left, right = (
        repartition_small_scan(materialise(texts)) for texts in distinct_texts
    )
    left_buckets = aggregate(
        add_band_keys(left), ["key"], ours="IF(count(*) = 1, min(text), NULL)"
    )
    candidates = stage_to_disk(
        _join_on_blocking_keys(right, add_band_keys, left_buckets)
        .select("ours", "text")
        .distinct()
    )
    dense_bucket_texts = repartition_small_scan(
        stage_to_disk(candidates.where("ours IS NULL").select("text"))
    )
    if not dense_bucket_texts.isEmpty():
        sparse_bucket_pairs = salted_join(
            candidates, dense_bucket_texts, ["text"], "left_anti"
        )
        candidates = union_all(
            [
                sparse_bucket_pairs,
                _find_prefix_filter_pairs(left, dense_bucket_texts, threshold),
            ]
        )
    return candidates.selectExpr("ours", "text AS theirs")


def find_similar_texts(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    threshold: float,
    seed: int = 0,
) -> DataFrame:
    """Return the distinct pairs of texts whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Texts are deduplicated before hashing. ``right`` should be the larger side.
    """
    text_dfs = left.selectExpr(f"{left_text} AS text"), right.selectExpr(
        f"{right_text} AS text"
    )
    candidates = (
        find_candidate_pairs(*text_dfs, threshold, seed)
        .distinct()
        .toDF(left_text, right_text)
    )
    with_trigrams = compute_once(
        candidates, ours=trigrams(left_text), theirs=trigrams(right_text)
    )
    similarity = "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs)) AS similarity"
    return with_trigrams.selectExpr(left_text, right_text, similarity).where(
        f"similarity >= {literal(float(threshold))}"
    )
