"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, "Pigeonring", 2018).

A 64-bit fingerprint is treated as a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, some
segment starts a chain whose first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``.

The chain prefix with a budget of at most one bit provides the blocking keys used to bucket distinct fingerprints:
24 keys of 32 bits at distance 3, compared with only 16 bits under the pigeonhole principle. Within a bucket, longer
chains prune the candidate pairs before the full Hamming distance check. Oversized buckets are split repeatedly on
the bits that still vary, which bounds the group size in each task without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number
from xxhash import xxh64_intdigest

from creditloom.llm.texts import map_text_chunks
from creditloom.operators.components import connected_components, stars
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import stage_to_disk

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ["start", "mask", "key"]
# Identifies a row and sets its deduplication priority: smallest id first, null ids last, then text hash.
_ROW_SORT_KEY = "struct(isnull(doc_id) AS unnamed, doc_id, xxhash64(text) AS text_hash)"


@dataclass(frozen=True)
class PigeonRing:
    """Segment and chain masks for a given maximum Hamming distance.

    Uses twice as many segments as the pigeonhole principle requires, which makes the chains selective.
    """

    max_distance: int

    @property
    def n_segments(self) -> int:
        """The number of contiguous bit segments in a fingerprint."""
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments from ``start``, wrapping around the ring."""
        return sum(
            1 << bit
            for bit in range(64)
            if (bit * self.n_segments // 64 - start) % self.n_segments < length
        )

    @property
    def key_length(self) -> int:
        """The length of the longest chain with a budget of at most one bit."""
        return max(
            length for length in range(self.n_segments + 1) if self.budget(length) <= 1
        )

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield (start segment, mask) pairs. Fingerprints within ``max_distance`` match under at least one mask."""
        wildcard_offsets = [
            offset for offset in range(self.key_length) if self.budget(offset + 1)
        ]
        for start in range(self.n_segments):
            for wildcard_mask in [
                self.chain(start + offset, 1) for offset in wildcard_offsets
            ] or [0]:
                yield start, self.chain(start, self.key_length) & ~wildcard_mask


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def _link_buckets(
    ring: PigeonRing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link near-duplicates within size-bounded buckets, emitting one edge per linked fingerprint in each batch."""
    lengths = range(ring.key_length, ring.n_segments)
    chain_masks = {
        n: np.array(
            [ring.chain(start, n) for start in range(ring.n_segments)], np.uint64
        )
        for n in lengths
    }
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        start_segments = np.repeat(batch["start"].to_numpy(), sizes)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        active_idx = np.arange(len(members))
        edges = [np.empty((0, 2), np.int64)]
        for offset in range(1, sizes.max()):
            left_idx = active_idx = active_idx[
                active_idx + offset < bucket_ends[active_idx]
            ]
            diff_bits = (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
            for length, masks in chain_masks.items():
                within_budget = np.bitwise_count(
                    diff_bits & masks[start_segments[left_idx]]
                ) <= ring.budget(length)
                left_idx = left_idx[within_budget]
                diff_bits = diff_bits[within_budget]
            left_idx = left_idx[np.bitwise_count(diff_bits) <= ring.max_distance]
            edges.append(np.c_[members[left_idx], members[left_idx + offset]])
            if offset + 1 == sizes.max() or sum(map(len, edges)) > 4 * len(members):
                edges = [
                    stars(
                        pd.DataFrame(np.concatenate(edges), columns=["node", "parent"])
                    ).to_numpy()
                ]
        yield pa.record_batch({"node": edges[0][:, 0], "parent": edges[0][:, 1]})


def _split_buckets(oversized: DataFrame, n_parts: int) -> DataFrame:
    """Build finer masks by assigning each bucket's varying bits round-robin to ``n_parts`` parts.

    Fingerprints that differ in fewer than ``n_parts`` bits match exactly on at least one part.
    """
    bits_expr = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (varying & bit) != 0)"
    mask_expr = f"aggregate(filter({bits_expr}, (bit, i) -> i % {n_parts} = part), ~varying, (mask, bit) -> mask | bit)"
    return oversized.selectExpr(
        *_BUCKET_KEYS,
        f"transform(sequence(0, {n_parts - 1}), part -> {mask_expr}) AS finer",
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``parent``) between distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= 10 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 10, and bucket_size at least 2 to that power"
        )
    ring, edges = PigeonRing(max_distance), []
    keys = ", ".join(
        f"({start} AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start, mask in ring.keys()
    )
    members = fingerprints.selectExpr("fingerprint", f"inline(array({keys}))")
    while True:
        members = members.selectExpr("*", "fingerprint & mask AS key")
        stats = aggregate(
            members,
            _BUCKET_KEYS,
            n="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        oversized = stage_to_disk(stats.where(f"n > {bucket_size}"))
        bounded = salted_join(
            members, oversized.select(*_BUCKET_KEYS), _BUCKET_KEYS, "left_anti"
        ).repartition(*_BUCKET_KEYS)
        buckets = aggregate(
            bounded, _BUCKET_KEYS, members="collect_list(fingerprint)"
        ).where("size(members) > 1")
        edges.append(
            buckets.mapInArrow(
                partial(_link_buckets, ring), "node bigint, parent bigint"
            )
        )
        if oversized.isEmpty():
            return stage_to_disk(union_all(edges))
        split_members = salted_join(
            members, _split_buckets(oversized, max_distance + 1), _BUCKET_KEYS
        )
        members = stage_to_disk(
            split_members.selectExpr(
                "fingerprint", "start", "explode(finer) AS mask"
            ).distinct()
        )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, and each distinct fingerprint's ``component`` and ``first`` row key."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint = map_text_chunks(
        partial(_compute_simhash_batch, shingle_words), "bigint"
    ).alias("fingerprint")
    rows = stage_to_disk(docs.select(expr(_ROW_SORT_KEY).alias("row"), fingerprint))
    distinct_fingerprints = stage_to_disk(
        aggregate(rows, ["fingerprint"], first="min(row)")
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance)
    node_links = stage_to_disk(
        edges.selectExpr(
            "explode(array(node, parent)) AS node", "parent AS link"
        ).distinct()
    )
    components = stage_to_disk(
        connected_components(node_links).withColumnRenamed("node", "fingerprint")
    )
    joined = distinct_fingerprints.join(components, "fingerprint", "left")
    return rows, stage_to_disk(
        joined.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes, so ties give 0. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null and empty texts have fingerprint 0, which is matched like any other. Long texts are
    not truncated.

    Rows are fingerprinted independently, even if they share an id. Rows with a null id are grouped as usual but never
    supply the ``component_id``, which is null if all ids in the group are null. Empty input gives empty output, and
    other columns are ignored.
    """
    rows, members = _group_by_fingerprint(docs, shingle_words, max_distance)
    component_ids = aggregate(members, ["component"], component_id="min(first.doc_id)")
    lookup = salted_join(
        members.select("fingerprint", "component"), component_ids, ["component"]
    )
    return salted_join(rows, stage_to_disk(lookup), ["fingerprint"]).selectExpr(
        "row.doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with null ids sorted last. Among rows with the same id and text, the choice
    is arbitrary.
    """
    _, members = _group_by_fingerprint(docs, shingle_words, max_distance)
    # A string join key has the same type on both sides, so the window and the join share one shuffle of the texts.
    keys_to_keep = stage_to_disk(
        aggregate(members, ["component"], row="string(min(first))").select("row")
    )
    # Nest the input columns in a struct to avoid name collisions with the helper columns.
    keyed = docs.selectExpr(f"string({_ROW_SORT_KEY}) AS row", "struct(*) AS columns")
    deduped = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("row").orderBy("row"))
    ).where("copy = 1")
    return deduped.join(keys_to_keep, "row", "left_semi").select("columns.*")
