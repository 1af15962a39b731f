"""Test passage deduplication against a brute-force reference, and the lifecycle of the passage index."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.llm import jobs
from creditloom.llm.passage_index import (
    TEXT_BYTES_PER_BLOCK,
    PassageIndex,
    decompress_block,
)
from creditloom.llm.passages import remove_matches, remove_repeated_passages
from creditloom.llm.suffixes import select_suffixes, hash_prefixes
from creditloom.llm.texts import byte_view
from creditloom.operators.grouping import union_all
from tests.llm import plain
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows


def generate_overlapping_texts(seed, count):
    """Splice earlier texts and repetitive strings to yield matches of every length, both across and within texts."""
    rng = random.Random(seed)
    text_pool = ["".join(rng.choices("ab é\x00", k=400)) for _ in range(6)] + [
        "a" * 400,
        "ab" * 200,
        "\x00" * 400,
    ]
    for doc_id in range(count):
        segments = [
            (rng.choice(text_pool), rng.randrange(200)) for _ in range(rng.randrange(6))
        ]
        text = "".join(
            source[start : start + rng.randrange(100)] + rng.choice("xyz")
            for source, start in segments
        )
        text_pool += [text * rng.choice([1, 1, 3]), "".join(rng.choices("ab é", k=300))]
        yield doc_id, text_pool[-2]


@pytest.mark.parametrize("length, n_batches", [(50, 4), (17, 2)])
def test_deduplication_matches_brute_force(session, length, n_batches):
    rows = list(generate_overlapping_texts(length, 400))
    random.Random(0).shuffle(rows)
    result_df = remove_repeated_passages(
        create_documents_df(session, rows), length, n_batches
    )
    assert_same_rows(result_df, plain.without_repeats(rows, length))


def test_handles_edge_case_rows_and_long_texts(session):
    rows = [*EDGE_CASE_ROWS, (11, f"new {LONG_TEXT[1_000_000:1_100_000]}")]
    rows += [(12, "z" * 50), (13, "z" * 1_200_000), (14, "z" * 49)]
    assert_same_rows(
        remove_repeated_passages(create_documents_df(session, rows), n_batches=2),
        plain.without_repeats(rows),
    )


def test_empty_input_returns_no_rows(session):
    assert remove_repeated_passages(create_documents_df(session, [])).isEmpty()


def test_index_compacts_equal_sized_levels_and_recovers_from_failure(
    session, tmp_path, monkeypatch
):
    rows = list(generate_overlapping_texts(3, 100))
    index_dir = str(tmp_path / "an index")
    batches = [
        create_documents_df(session, rows[start : start + 25])
        for start in range(0, 100, 25)
    ]
    index = PassageIndex.create(
        index_dir, batches[0], capacity=5 * TEXT_BYTES_PER_BLOCK
    )
    matches = []
    for batch, expected_sizes in zip(batches, ([1], [2], [2, 1])):
        matches.append(index.add(batch))
        assert index.level_sizes == expected_sizes
    level_dirs = list((tmp_path / "an index").glob("level-*"))
    assert len(level_dirs) == 2
    for block in pq.read_table(
        level_dirs[0], columns=["content", "reaches", "places"]
    ).to_pylist():
        keys = list(map(bytes, decompress_block(block.values(), 50).keys))
        assert keys == sorted(keys)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PassageIndex, "_save", lambda *_: 1 / 0)
        index.add(batches[3])
    reopened_index = PassageIndex(session, index_dir)
    with pytest.raises(ValueError, match="reaches id 74"):
        reopened_index.add(batches[2])
    matches.append(reopened_index.add(batches[3]))
    assert reopened_index.level_sizes == [4] and all(
        level_dir.exists() for level_dir in level_dirs
    )
    assert_same_rows(
        remove_matches(create_documents_df(session, rows), union_all(matches)),
        plain.without_repeats(rows),
    )
    for match in union_all(matches).collect():
        assert match.source_id < match.doc_id
        assert (
            rows[match.doc_id][1].encode()[match.end - 50 : match.end]
            in rows[match.source_id][1].encode()
        )


def test_marking_common_prefixes_reduces_skew_at_boilerplate_boundaries():
    boilerplate = b"This notice stands in every document of the corpus, word for word."
    noise = [random.Random(n).randbytes(30).hex().encode() for n in range(501)]
    data, offsets = byte_view(
        pa.array([noise[n] + boilerplate + noise[n + 1][::-1] for n in range(500)])
    )

    def get_max_bucket_size(is_common):
        _, hashes, keys = select_suffixes(data, offsets, 50, is_common)
        return max(
            Counter(
                prefix_hash
                for prefix_hash, _ in set(zip(hashes.tolist(), map(bytes, keys)))
            ).values()
        )

    is_common = np.zeros(1 << 16, bool)
    assert get_max_bucket_size(is_common) > 400
    is_common[
        (hash_prefixes(np.frombuffer(boilerplate, np.uint8)) >> 32) % len(is_common)
    ] = True
    assert get_max_bucket_size(is_common) < 60


def test_boilerplate_is_detected_and_deduplicated_exactly(session, tmp_path):
    rows = [
        (
            n,
            f"{generate_text(n, 8)} This notice stands in every single document. {generate_text(str(n), 8)}",
        )
        for n in range(3000)
    ]
    docs_df = create_documents_df(session, rows)
    index = PassageIndex.create(
        str(tmp_path), docs_df, capacity=3 * TEXT_BYTES_PER_BLOCK
    )
    assert pq.read_table(tmp_path / "common-heads").num_rows >= 30
    assert_same_rows(
        remove_matches(docs_df, index.add(docs_df)), plain.without_repeats(rows)
    )


def test_report_matches_brute_force(session, folder, texts):
    sizes = [len(text.encode()) for _, text in texts]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(row["kept"]),
            len(row["removed"]),
            plain.sha256(row["kept"]),
        )
        for size, row in zip(sizes, plain.without_repeats(texts))
    ]
    assert sorted(jobs.repeated_passages(session, folder).collect()) == sorted(expected)
