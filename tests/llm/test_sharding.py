"""Test shard assignment against hand-computed partition trees, and shard balance on skewed and edge-case rows."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq

from creditloom.llm import jobs
from creditloom.llm.sharding import assign_shards, write_shards
from creditloom.sources.inputs import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_rows
from tests.support.compare import to_records


def validate_and_group_shards(assignments_df, rows):
    """Group rows by shard, asserting that each input row is assigned exactly once and slots are contiguous."""
    assignments = to_records(assignments_df)
    shards = defaultdict(list)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == Counter(
        (doc_id, len(content) + 8, crc32(content)) for doc_id, content in contents
    )
    for row in sorted(assignments, key=lambda row: row["slot"]):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def weights(shards):
    return [sum(row["size"] for row in shard) for shard in shards.values()]


def test_splits_grid_into_quadrants_along_widest_dimension(session):
    grid = [
        (8 * x + y, f"{x}{y}", 2**x, float(2**y)) for x in range(8) for y in range(8)
    ]
    docs_df = create_literal_df(
        session, grid, "doc_id bigint, text string, x int, y double"
    )
    shards = validate_and_group_shards(
        assign_shards(docs_df, ["x", "y"], target_bytes=160), [row[:2] for row in grid]
    )
    for shard, rows in shards.items():
        assert [row["doc_id"] for row in rows] == [
            n for n in range(64) if 2 * (n >= 32) + (n % 8 >= 4) == shard
        ]


def test_medians_are_weighted_by_bytes(session):
    rows = [
        (n, letter * (size - 8))
        for n, (letter, size) in enumerate(zip("abcdefg", [10, 10, 10, 30, 60, 20, 40]))
    ]
    shards = validate_and_group_shards(
        assign_shards(create_documents_df(session, rows), ["doc_id"], n_shards=3), rows
    )
    assert [[row["doc_id"] for row in shards[shard]] for shard in range(3)] == [
        [0, 1, 2, 3],
        [4],
        [5, 6],
    ]


def test_large_duplicate_group_at_median_is_colocated_without_skew(session):
    rows = [(n, "copy" if 35 <= n < 65 else f"{n:04}") for n in range(100)]
    shards = validate_and_group_shards(
        assign_shards(create_documents_df(session, rows), ["doc_id"], n_shards=2), rows
    )
    assert [row["doc_id"] for row in shards[0]] == [*range(35), *range(65, 80)]


def test_splits_hot_keys_and_oversized_duplicate_groups(session):
    rows = (
        [(n, f"{n:04}") for n in range(400)]
        + [(n, "copy") for n in range(400, 800)]
        + [(800, "same")] * 400
    )
    shards = validate_and_group_shards(
        assign_shards(create_documents_df(session, rows), ["source"], n_shards=6), rows
    )
    assert weights(shards) == [200 * 12] * 6


def test_assigns_and_writes_edge_case_rows(session, tmp_path):
    docs_df = create_documents_df(session, EDGE_CASE_ROWS)
    assignments_df = assign_shards(docs_df, n_shards=4)
    shards = validate_and_group_shards(assignments_df, EDGE_CASE_ROWS)
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    for shard, rows in shards.items():
        written_rows = pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pylist()
        assert [
            (row["doc_id"], crc32((row["text"] or "").encode())) for row in written_rows
        ] == [(row["doc_id"], row["text_crc32"]) for row in rows]


def test_empty_input_returns_no_assignments(session):
    assert assign_shards(create_documents_df(session, []), n_shards=24).isEmpty()


def test_sharding_job_balances_bytes_and_colocates_duplicates(spark, large_folder):
    texts = {row["doc_id"]: row["text"] for row in read_rows(large_folder, "documents")}
    shards = validate_and_group_shards(
        jobs.balanced_shards(spark, large_folder), texts.items()
    )
    assert sorted(shards) == list(range(24)) and max(weights(shards)) < 1.05 * min(
        weights(shards)
    )
    text_shard_pairs = {
        (texts[row["doc_id"]], shard) for shard, rows in shards.items() for row in rows
    }
    assert len(text_shard_pairs) == len(set(texts.values()))
