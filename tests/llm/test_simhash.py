"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from creditloom.llm import jobs
from creditloom.llm.simhash import (
    PigeonRing,
    link_fingerprints,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from creditloom.sources.inputs import create_literal_df
from tests.llm import plain
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring = PigeonRing(distance)
    rng = random.Random(distance)
    lengths = range(1, ring.n_segments + 1)
    keys = [
        (mask, [(ring.chain(start, n), ring.budget(n)) for n in lengths])
        for start, mask in ring.keys()
    ]
    cases = (
        combinations(range(64), distance)
        if distance <= 3
        else (rng.sample(range(64), 6) for _ in range(9000))
    )
    for bits in cases:
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            not diff_mask & mask
            and all(
                (diff_mask & chain).bit_count() <= budget for chain, budget in chains
            )
            for mask, chains in keys
        )


@pytest.mark.parametrize("distance, bucket_size", [(3, 1024), (3, 40), (1, 1024)])
def test_connected_components_match_brute_force_regardless_of_bucket_size(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(2), set()
    for centre, bit_width, count in [
        (0, 22, 300),
        (2**64 - 1, 64, 200),
        (rng.getrandbits(64), 40, 100),
    ]:
        bit_flips = (
            rng.sample(range(bit_width), rng.randrange(2, 9)) for _ in range(count)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints_df = create_literal_df(
        spark,
        [(to_signed_int64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    components = {value: {value} for value in fingerprints}
    for node, parent in link_fingerprints(
        fingerprints_df, distance, bucket_size
    ).collect():
        merged = components[node % 2**64] | components[parent % 2**64]
        components |= dict.fromkeys(merged, merged)
    expected = plain.group_by_hamming_distance(fingerprints, distance)
    assert {
        value: min(component) for value, component in components.items()
    } == expected
    assert 3 < len(set(expected.values())) < len(fingerprints)


def test_groups_edge_case_rows_by_text(session):
    rows = [*EDGE_CASE_ROWS, (11, f"{LONG_TEXT} again"), (12, "ONE")]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": to_signed_int64(fingerprint),
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in plain.group_by_simhash(rows)
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(session, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(session):
    docs_df = create_documents_df(
        session,
        [
            *EDGE_CASE_ROWS,
            (11, f"{LONG_TEXT} again"),
            *((n, generate_text(5, 80)) for n in range(20, 400)),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -(2**63),
        1,
        10,
        4,
        5,
        6,
        8,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_simhash_job_matches_brute_force(spark, folder, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in plain.group_by_simhash(texts)
    ]
    assert sorted(jobs.simhash_groups(spark, folder).collect()) == sorted(expected)
