"""An incremental suffix array index built with the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets a suffix array, which is merge-scanned against all existing levels for long matches.
Levels of equal size are then merged, like carries in a binary counter. After ``n`` batches there are at most
``log2(n) + 1`` levels, and no suffix has been rewritten more often than that.

A level is a Parquet table with one row per block, and suffixes are assigned to blocks by prefix hash. All levels use
the same bucketing, so adding a batch shuffles only that batch. Levels are immutable and are committed through a
small state file, so an interrupted run leaves the index at its last committed batch.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, desc, expr

from creditloom.functions.literals import literal
from creditloom.llm.suffixes import (
    PREFIX_BYTES,
    MATCH_DTYPE,
    LOCATION_DTYPE,
    Suffixes,
    select_suffixes,
    deduplicate_suffixes,
    hash_prefixes,
    merge_scan,
)
from creditloom.llm.texts import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    list_array,
    splitmix64,
    struct_array,
    text_bytes,
)
from creditloom.operators.grouping import aggregate
from creditloom.operators.lineage import stage_to_disk
from creditloom.session import configured
from creditloom.sources.filesystem import ScratchFolders

MIN_LENGTH = 50
TEXT_BYTES_PER_BLOCK = 1 << 20
MAX_HOT_PREFIXES = 1 << 20

_MAX_BUCKETS = 100_000
_MIN_BLOCKS_PER_TASK = 32
_BLOCKS_PER_RANGE = 1_000_000
_SAMPLING_INTERVAL = 256
_HOT_PREFIX_MIN_COUNT = 4

_PACKED_COLUMNS = ("content", "reaches", "places")
_FRAGMENT_SCHEMA = (
    "block bigint, content binary, reaches binary, places binary, matches binary"
)
_MATCH_FIELDS = "doc_id: bigint, checksum: bigint, start: int, recurs: boolean, end: int, source_id: bigint"
_LEVEL_SCHEMA = f"block bigint, content binary, reaches binary, places binary, matches array<struct<{_MATCH_FIELDS}>>"

_INGEST_SPARK_CONF = {
    # Each row holds an entire block, so read, transfer and write rows in small batches.
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A level's shuffle files are never read again once the level is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_LEVEL_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


@dataclass(frozen=True)
class _IndexState:
    """Persisted index metadata. ``levels`` maps each level's folder name to its batch count, oldest first."""

    min_length: int
    n_blocks: int
    n_buckets: int
    last_doc_id: int | None = None
    levels: dict[str, int] = field(default_factory=dict)


def _iter_overlapping_chunks(
    texts: pa.Array, overlap: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield overlapping chunks of the text buffer as (chunk offset, chunk bytes, text offsets within the chunk)."""
    data, offsets = byte_view(texts)
    for chunk_start in range(0, len(data) - overlap, CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + CHUNK_BYTES + overlap]
        yield chunk_start, chunk, np.clip(offsets - chunk_start, 0, len(chunk))


def _extract_prefix_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, chunk, offsets in _iter_overlapping_chunks(
            batch["text"], PREFIX_BYTES - 1
        ):
            prefix_hashes = (hash_prefixes(chunk) >> 32).view(np.int64)
            row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[
                : len(prefix_hashes)
            ]
            sorted_keys = np.sort(row_indices << 32 | prefix_hashes)
            yield pa.record_batch(
                {
                    "head": sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
                    & 0xFFFFFFFF
                }
            )


def _find_hot_prefixes(docs: DataFrame) -> DataFrame:
    """Return hashes of prefixes shared by thousands of documents. They only affect block skew, never the matches."""
    sample = docs.filter(f"pmod(xxhash64(doc_id), {_SAMPLING_INTERVAL}) = 0").select(
        text_bytes().alias("text")
    )
    counts = (
        sample.mapInArrow(_extract_prefix_hashes, "head bigint").groupBy("head").count()
    )
    hot_prefixes = counts.filter(f"count >= {_HOT_PREFIX_MIN_COUNT}")
    return (
        hot_prefixes.orderBy(desc("count"), "head")
        .limit(MAX_HOT_PREFIXES)
        .select("head")
    )


def _split_by_block(
    data: np.ndarray,
    sizes: np.ndarray | int,
    block_ids: np.ndarray,
    unique_blocks: np.ndarray,
) -> pa.Array:
    """Split packed records, sorted by ``block_ids``, into one binary value per entry of ``unique_blocks``."""
    offsets = lengths_to_offsets(np.broadcast_to(sizes, len(block_ids)))
    return to_binary_array(
        data, offsets[np.r_[np.searchsorted(block_ids, unique_blocks), len(block_ids)]]
    )


def compress_block(suffixes: Suffixes) -> list[bytes]:
    """Serialize and compress one block of a level. Column-major order groups similar bytes for better compression."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=6, hash_log=16
    )
    compressor = zstandard.ZstdCompressor(compression_params=parameters)
    return [compressor.compress(part.T.ravel()) for part in suffixes.pack()]


def decompress_block(
    compressed: Iterable[bytes], length: int, probe: Suffixes | None = None
) -> Suffixes:
    """Decode a block produced by ``compress_block``. ``probe`` is passed through to ``Suffixes.unpack``."""
    content, extents, locations = (
        np.frombuffer(zstandard.decompress(part), np.uint8) for part in compressed
    )
    row_major = (
        part.reshape(width, -1).T.ravel()
        for part, width in ((extents, 2), (locations, LOCATION_DTYPE.itemsize))
    )
    return Suffixes.unpack(content, *row_major, length, probe)


def _build_block_fragments(
    state: _IndexState, common: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack document suffixes into per-block fragments, deduplicating map-side so that repeats can't skew a block."""
    is_hot = np.zeros(16 << len(common).bit_length(), bool)
    is_hot[common & len(is_hot) - 1] = True
    for batch in batches:
        _, text_starts = byte_view(batch["text"])
        for chunk_start, chunk, offsets in _iter_overlapping_chunks(
            batch["text"], state.min_length - 1
        ):
            starts, hashes, keys = select_suffixes(
                chunk, offsets, state.min_length, is_hot
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            locations = np.zeros(len(starts), LOCATION_DTYPE)
            locations["doc_id"], locations["checksum"] = (
                batch["doc_id"].to_numpy()[rows],
                batch["checksum"].to_numpy()[rows],
            )
            locations["start"] = chunk_start + starts - text_starts[rows]
            block_ids = (splitmix64(hashes) % np.uint64(state.n_blocks)).view(np.int64)
            order = np.argsort(block_ids)
            suffixes, block_ids = (
                Suffixes(keys, locations).take(order),
                block_ids[order],
            )
            distinct, duplicates, matches = deduplicate_suffixes(suffixes)
            deduplicated, unique_blocks = (
                suffixes.take(distinct),
                block_ids[np.diff(block_ids, prepend=-1) != 0],
            )
            min_extent, max_extent = deduplicated.reach()
            sizes = (
                state.min_length + max_extent - min_extent,
                2,
                LOCATION_DTYPE.itemsize,
            )
            packed = [
                _split_by_block(part, size, block_ids[distinct], unique_blocks)
                for part, size in zip(deduplicated.pack(), sizes)
            ]
            block_matches = _split_by_block(
                matches, MATCH_DTYPE.itemsize, block_ids[duplicates], unique_blocks
            )
            yield pa.record_batch(
                [unique_blocks, *packed, block_matches],
                ["block", *_PACKED_COLUMNS, "matches"],
            )


def _scan_blocks(
    state: _IndexState, n_merged: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge-scan each block's new fragments against the existing levels, yielding its new level row and matches."""
    for batch in batches:
        for block, fragments, *stored_levels in zip(*batch.columns):
            *packed, map_side_matches = (
                byte_view(field)[0] for field in fragments.values.flatten()
            )
            new_suffixes = Suffixes.unpack(*packed, state.min_length)
            levels = []
            for level_index, compressed in enumerate(stored_levels):
                scan_only = level_index < len(stored_levels) - n_merged
                levels.append(
                    decompress_block(
                        compressed.as_py().values(),
                        state.min_length,
                        new_suffixes if scan_only else None,
                    )
                )
            new_level, matches = merge_scan(new_suffixes, levels, n_merged)
            matches = np.concatenate([matches, map_side_matches.view(MATCH_DTYPE)])
            fields = {name: matches[name].copy() for name in MATCH_DTYPE.names}
            fields["checksum"] = fields["checksum"].astype(np.int64)
            # Stored suffixes are only used as match sources, which need the document id but not the checksum.
            new_level.places["checksum"] = 0
            columns = [
                pa.array([value])
                for value in (block.as_py(), *compress_block(new_level))
            ]
            block_matches = list_array(struct_array(**fields), [0, len(matches)])
            yield pa.record_batch(
                [*columns, block_matches], ["block", *_PACKED_COLUMNS, "matches"]
            )


class PassageIndex:
    """The passage index in ``folder``, as of its last committed batch. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = ScratchFolders(spark, folder)
        state_path = self._files.last_match(folder, "state-*.json")
        if state_path is None:
            raise FileNotFoundError(f"{folder} holds no passage index")
        self._state = _IndexState(**json.loads(self._files.read_text(state_path)))
        self._common = (
            spark.read.parquet(f"{folder}/common-heads").toArrow()["head"].to_numpy()
        )

    @classmethod
    def create(
        cls,
        folder: str,
        sample_docs: DataFrame,
        capacity: int,
        min_length: int = MIN_LENGTH,
    ) -> PassageIndex:
        """Create an empty index for matches of at least ``min_length`` bytes.

        ``capacity`` is the expected total text size in bytes, and ``sample_docs`` are representative documents used to
        detect hot prefixes. Both only affect the block layout: matches are exact regardless of what is added later.
        """
        if not PREFIX_BYTES <= min_length <= 255:
            raise ValueError(f"min_length must be {PREFIX_BYTES} to 255")
        spark = sample_docs.sparkSession
        n_blocks = max(1, math.ceil(capacity / TEXT_BYTES_PER_BLOCK))
        target_parallelism = max(
            spark.sparkContext.defaultParallelism, n_blocks // _MIN_BLOCKS_PER_TASK
        )
        n_buckets = min(
            n_blocks,
            target_parallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MAX_BUCKETS,
        )
        _find_hot_prefixes(sample_docs).write.parquet(f"{folder}/common-heads")
        cls._save(
            ScratchFolders(spark, folder),
            folder,
            _IndexState(min_length, n_blocks, n_buckets),
        )
        return cls(spark, folder)

    @staticmethod
    def _save(files: ScratchFolders, folder: str, state: _IndexState) -> None:
        files.create_text(
            f"{folder}/state-{sum(state.levels.values()):012}.json",
            json.dumps(asdict(state)),
        )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return list(self._state.levels.values())

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its matches against documents with smaller ids.

        All ids in the batch must exceed those already indexed. Each match has ``doc_id``, the text's CRC-32
        ``checksum``, the byte range ``start`` to ``end`` (exclusive) and the ``source_id`` of a document that shares a
        window with that range. If ``recurs`` is true, the same bytes may occur elsewhere in the text without being
        reported as a separate match. Rows with a null id are skipped.
        """
        state = self._state
        docs = docs.filter("doc_id IS NOT NULL").select(
            expr("bigint(doc_id) AS doc_id"), text_bytes().alias("text")
        )
        first_id, last_id = docs.selectExpr("min(doc_id)", "max(doc_id)").first()
        if None not in (first_id, state.last_doc_id) and first_id <= state.last_doc_id:
            raise ValueError(
                f"the index reaches id {state.last_doc_id}, so a batch can't start at {first_id}"
            )

        retained_levels = dict(state.levels)
        level_size = 1
        while (
            retained_levels and next(reversed(retained_levels.values())) == level_size
        ):
            level_size += retained_levels.popitem()[1]
        level_name = self._files.make("level")
        self._write_level(
            docs, level_name, n_merged=len(state.levels) - len(retained_levels)
        )
        level_df = self._spark.read.schema(_LEVEL_SCHEMA).parquet(
            f"{self._folder}/{level_name}"
        )
        matches = stage_to_disk(level_df.selectExpr("inline(matches)"))

        last_id = state.last_doc_id if last_id is None else last_id
        new_state = replace(
            state,
            last_doc_id=last_id,
            levels=retained_levels | {level_name: level_size},
        )
        self._save(self._files, self._folder, new_state)
        self._state = new_state
        for merged_level in state.levels.keys() - retained_levels.keys():
            self._files.discard(merged_level)
        return matches

    def release(self) -> None:
        """Delete the levels written by this instance. Call only when the index is no longer needed."""
        for level_name in self._state.levels:
            self._files.discard(level_name)

    def _write_level(self, docs: DataFrame, level_name: str, n_merged: int) -> None:
        spark, state = self._spark, self._state
        fragments = docs.withColumn("checksum", crc32("text")).mapInArrow(
            partial(_build_block_fragments, state, self._common), _FRAGMENT_SCHEMA
        )
        # Add an empty fragment per block so that blocks of merged levels are carried over even if they get no new data.
        block_ids = spark.range(
            state.n_blocks, numPartitions=math.ceil(state.n_blocks / _BLOCKS_PER_RANGE)
        )
        empty_fragments = block_ids.selectExpr("id", *["X''"] * 4)
        partitioned = fragments.union(empty_fragments).repartition(
            state.n_buckets, "block"
        )
        blocks = aggregate(
            partitioned,
            ["block"],
            pieces="collect_list(struct(content, reaches, places, matches))",
        )
        with configured(spark, _INGEST_SPARK_CONF), ExitStack() as exit_stack:
            for level_index, level in enumerate(state.levels):
                level_df = spark.table(self._table(level, exit_stack))
                level_df = level_df.selectExpr(
                    "block", f"struct(content, reaches, places) AS level_{level_index}"
                )
                blocks = blocks.join(level_df.hint("merge"), "block")
            scanned = blocks.mapInArrow(
                partial(_scan_blocks, state, n_merged), _LEVEL_SCHEMA
            )
            scanned.write.insertInto(self._table(level_name, exit_stack))

    def _table(self, level: str, exit_stack: ExitStack) -> str:
        """Temporarily register a level as a table, since Spark only reads bucketing metadata from the catalog."""
        table = f"passage_level_{uuid.uuid4().hex}"
        options = ", ".join(
            f"{literal(key)} = {literal(value)}"
            for key, value in _LEVEL_WRITE_OPTIONS.items()
        )
        self._spark.sql(
            f"""CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet OPTIONS ({options})
            CLUSTERED BY (block) SORTED BY (block) INTO {self._state.n_buckets} BUCKETS
            LOCATION {literal(self._files.qualified(f"{self._folder}/{level}"))}"""
        )
        exit_stack.callback(self._spark.sql, f"DROP TABLE {table}")
        return table
