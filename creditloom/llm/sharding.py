"""Shards of near-equal bytes and similar documents, as the leaves of a k-d tree. Only built-in functions are used.

Equal texts form one point, weighted by their bytes, in a space with one axis per metadata column. Each node is split
along its widest axis at its weighted median; a node that must yield an odd number of shards splits just beside it.
The median is exact, yet the points are never sorted: a histogram over all nodes of a level narrows each node's range
4096-fold, and about three of them leave one point. Ties are broken by a hash, so a hot value splits like any range.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, when, xxhash64
from pyspark.sql.types import NumericType

from creditloom.functions.literals import is_in
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import stage_to_disk
from creditloom.operators.ordered import running_totals

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 1 << 30
# A level of the tree has at most so many nodes, and they are all that is ever collected or broadcast.
MAX_SHARDS = 200_000
BYTES_PER_ROW = 8

_AXIS_BITS, _TIE_BITS, _BINS = 16, 46, 4096
# The part of a shard by which a cut may miss, and how many heavy points it passes over to keep to that.
_TOLERANCE, _MAX_PASSED_OVER = 0.025, 2


@dataclass(frozen=True)
class _MedianSplit:
    """The search for one node's median. A node goes by its first shard, and its right child by ``sibling``.

    The median's key lies from ``low`` to ``high``, and the left child still ``wants`` so many bytes from that range.
    """

    node: int
    sibling: int
    axis: int
    low: int
    high: int
    wants: int


def _axis_coordinate(docs: DataFrame, column: str) -> str:
    """A place on an axis: numbers on a logarithmic scale, other values where their hash puts them, null at 0."""
    quoted = "`" + column.replace("`", "``") + "`"
    half = 1 << _AXIS_BITS - 1
    if isinstance(docs.schema[column].dataType, NumericType):
        value = f"nanvl(double({quoted}), NULL)"
        return f"coalesce(bigint({half} + signum({value}) * least(512 * log2(1 + abs({value})), {half - 1})), 0)"
    return f"IF({quoted} IS NULL, 0, 1 + pmod(xxhash64({quoted}), {2 * half - 1}))"


def _with_split_key(
    points: DataFrame, splits: Sequence[_MedianSplit], how: str
) -> DataFrame:
    """The ``points`` with the split of their node, and their ``key`` along its axis."""
    fields = _MedianSplit.__dataclass_fields__
    listed = explode(
        F.split(
            lit(";".join(",".join(map(str, astuple(split))) for split in splits)), ";"
        )
    )
    nodes = points.sparkSession.range(1, numPartitions=1).select(listed.alias("split"))
    nodes = nodes.selectExpr(
        f"inline(array(from_csv(split, '{', '.join(f'{name} bigint' for name in fields)}')))"
    )
    key = f"shiftleft(place[int(axis)], {_TIE_BITS}) + pmod(point, {1 << _TIE_BITS}) AS key"
    return points.join(broadcast(nodes), "node", how).selectExpr("*", key)


def _find_medians(
    points: DataFrame, splits: Sequence[_MedianSplit]
) -> list[tuple[_MedianSplit, int]]:
    """Each split narrowed to its median point, and that point's weight. A range with too few bytes has none."""
    searching, found = {split.node: split for split in splits}, []
    while searching:
        in_range = _with_split_key(points, list(searching.values()), "inner").filter(
            "key BETWEEN low AND high"
        )
        binned = in_range.selectExpr(
            "*", f"(key - low) DIV ((high - low) DIV {_BINS} + 1) AS bin"
        )
        bins = aggregate(
            binned,
            ["node", "wants", "bin"],
            weight="sum(weight)",
            low="min(key)",
            high="max(key)",
        )
        still = "wants - sum(weight) OVER (PARTITION BY node ORDER BY bin) + weight AS wants"
        hit = bins.selectExpr("node", "weight", "low", "high", still).filter(
            "wants >= 0 AND wants < weight"
        )
        narrowed = [
            (replace(searching[node], low=low, high=high, wants=wants), weight)
            for node, weight, low, high, wants in hit.collect()
        ]
        found += [
            (split, weight) for split, weight in narrowed if split.low == split.high
        ]
        searching = {
            split.node: split for split, _ in narrowed if split.low < split.high
        }
    return found


def _split_nodes(
    points: DataFrame, splits: Sequence[_MedianSplit], slack: float
) -> DataFrame:
    """Move the points beyond each node's median to its sibling. The median itself joins the side that it fits better.

    If it is so heavy that either side would miss its share by over ``slack`` bytes, it goes right, and the left side
    is filled up from the points after it, provided that this comes closer.
    """
    ends = {split.node: split.high for split in splits}
    passed = defaultdict(tuple)
    best = {}
    for _ in range(1 + _MAX_PASSED_OVER):
        medians, splits = _find_medians(points, splits), []
        for median, weight in medians:
            node = median.node
            miss = min(median.wants, weight - median.wants)
            if node not in best or miss < best[node][0]:
                best[node] = (
                    miss,
                    replace(median, low=median.low + (2 * median.wants >= weight)),
                    passed[node],
                )
            if miss > slack and median.low < ends[node]:
                passed[node] += (median.low,)
                splits.append(replace(median, low=median.low + 1, high=ends[node]))
    _, cuts, passed_keys = zip(*best.values())
    child = (
        f"IF(key >= low OR {is_in('key', chain(*passed_keys))}, sibling, node) AS node"
    )
    return _with_split_key(points, cuts, "left").selectExpr(
        "point", "weight", "place", child
    )


def _build_kd_tree(
    points: DataFrame, n_axes: int, n_shards: int, slack: float
) -> DataFrame:
    """Move ``points``, which start in node 0, down the tree until each ``node`` is one shard."""
    shards_in, full_widths = {0: n_shards}, None
    lows, highs = (
        f"array({', '.join(f'{end}(place[{n}])' for n in range(n_axes))})"
        for end in ("min", "max")
    )
    while max(shards_in.values(), default=1) > 1:
        splits, children = [], {}
        for node, weight, low, high in aggregate(
            points, ["node"], "sum(weight)", lows, highs
        ).collect():
            if (count := shards_in.get(node, 1)) == 1:
                continue
            widths = [last - first for first, last in zip(low, high)]
            full_widths = full_widths or widths
            axis = max(range(n_axes), key=lambda n: widths[n] / max(full_widths[n], 1))
            keys = low[axis] << _TIE_BITS, (high[axis] + 1 << _TIE_BITS) - 1
            splits.append(
                _MedianSplit(
                    node, node + count // 2, axis, *keys, weight * (count // 2) // count
                )
            )
            children |= {node: count // 2, node + count // 2: count - count // 2}
        if splits:
            points = stage_to_disk(_split_nodes(points, splits, slack))
        shards_in = children
    return points


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Each row's ``doc_id``, ``size``, ``text_crc32``, ``shard``, and ``slot`` in it (gapless from 0, by id).

    There are ``n_shards`` shards, or else as many as bring each down to ``target_bytes``. A row's size is its text's
    UTF-8 bytes plus 8. Equal texts share a shard unless together they exceed one; then they are dealt by id. A
    shard differs from the mean by no more than the heaviest text or group that stays together, so with few or very
    long texts some shards may be empty. The widths of ``dimensions`` count relative to the whole corpus, and where
    they tie the first is split.

    A null text is empty, and null metadata come first on their axis. Repeated rows and rows with null ids each get
    a slot. No rows give no rows, and other columns are ignored.
    """
    if not dimensions or target_bytes < 1:
        raise ValueError("there must be a dimension and a positive target")
    rows = stage_to_disk(
        docs.selectExpr(
            "doc_id",
            f"bigint(coalesce(octet_length(text), 0)) + {BYTES_PER_ROW} AS size",
            "crc32(coalesce(text, '')) AS text_crc32",
            "xxhash64(coalesce(text, '')) AS text_hash",
            f"array({', '.join(_axis_coordinate(docs, column) for column in dimensions)}) AS place",
            # Once written, this number is a fixed name for the row.
            "monotonically_increasing_id() AS row",
        )
    )
    total = rows.selectExpr("coalesce(sum(size), 0)").first()[0]
    n_shards = max(1, math.ceil(total / target_bytes)) if n_shards is None else n_shards
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {n_shards}")

    # Fewer than ``n_shards`` groups can each exceed a shard. Rows that still do so with one id are dealt singly.
    rows = rows.withColumnRenamed("text_hash", "point")
    for finer in ("doc_id", "row"):
        oversized = (
            aggregate(rows, ["point"], weight="sum(size)")
            .filter(f"weight > {total // n_shards}")
            .collect()
        )
        if not oversized:
            break
        is_oversized = col("point").isin([group["point"] for group in oversized])
        rows = rows.withColumn(
            "point",
            when(is_oversized, xxhash64("point", finer)).otherwise(col("point")),
        )

    place = f"array({', '.join(f'min(place[{n}])' for n in range(len(dimensions)))})"
    points = stage_to_disk(
        aggregate(rows, ["point"], weight="sum(size)", place=place, node="0L")
    )
    tree = _build_kd_tree(
        points, len(dimensions), n_shards, slack=_TOLERANCE * total / n_shards
    )
    leaves = tree.selectExpr("point", "int(node) AS shard")
    placed = stage_to_disk(
        salted_join(rows.drop("place"), leaves, ["point"]).drop("point")
    ).selectExpr("*", "1 AS slots")
    numbered = running_totals(
        placed, ["shard"], ["doc_id", "text_crc32", "row"], ["slots"]
    )
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "slots_before AS slot"
    )


def write_shards(docs: DataFrame, placement: DataFrame, folder: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new ``folder``, one subfolder per shard, in slot order."""
    texts = docs.selectExpr(
        "struct(doc_id, crc32(coalesce(text, '')) AS text_crc32) AS row", "text"
    )
    slots = placement.selectExpr(
        "struct(doc_id, text_crc32) AS row", "doc_id", "shard", "slot"
    )
    placed = salted_join(slots, texts.dropDuplicates(["row"]), ["row"]).select(
        "doc_id", "slot", "text", "shard"
    )
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
