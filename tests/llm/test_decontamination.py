"""Test benchmark decontamination against brute-force and SQL reference implementations."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs
from creditloom.llm.decontamination import (
    find_contamination,
    get_longest_matches,
    remove_contaminated,
    build_suffix_array,
)
from creditloom.llm.definitions import BENCHMARK_CONTAMINATION
from creditloom.sources.inputs import create_literal_df
from tests.llm import plain
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, index_by_key, to_records


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [10_000, 120])
def test_matches_brute_force_with_single_or_multiple_blocks(session, block_bytes):
    rng = random.Random(1)

    def random_text(word_limit):
        return "".join(
            rng.choices(
                ["a ", "A, ", "b-", "É ", "é\n"],
                [6, 2, 4, 1, 1],
                k=rng.randrange(word_limit),
            )
        )

    rows = (
        [(n, random_text(40)) for n in range(150)]
        + [(150, "a " * 60)]
        + EDGE_CASE_ROWS[:-1]
    )
    items = [
        *((n, random_text(20)) for n in range(8)),
        (8, "a " * 20),
        (9, "É b"),
        (10, "one!"),
        (None, "é é"),
        (11, None),
    ]
    expected = [
        {"doc_id": doc_id} | plain.contamination(text, items, 5)
        for doc_id, text in rows
    ]
    assert_same_rows(
        find_contamination(
            create_documents_df(session, rows),
            create_benchmark_df(session, items),
            5,
            block_bytes,
        ),
        expected,
    )


def test_finds_match_at_end_of_long_text_and_removes_document(session):
    docs_df = create_documents_df(session, EDGE_CASE_ROWS)
    excerpt = " ".join(LONG_TEXT.split()[-3000:]).title()
    benchmark_df = create_benchmark_df(
        session, [(1, f"Question: {excerpt}"), (2, generate_text(9, 80)), (3, "")]
    )
    assert index_by_key(
        get_longest_matches(find_contamination(docs_df, benchmark_df)), "item_id"
    ) == {
        "1": {
            "item_id": "1",
            "n_words": 3000,
            "doc_id": 10,
            "doc_word": 217_000,
            "item_word": 1,
        },
        "2": {
            "item_id": "2",
            "n_words": 80,
            "doc_id": -(2**63),
            "doc_word": 0,
            "item_word": 0,
        },
    }
    expected = [
        row
        for row in to_records(docs_df)
        if row["text"] not in (LONG_TEXT, generate_text(9, 80))
    ]
    assert_same_rows(
        remove_contaminated(docs_df, benchmark_df, block_bytes=100), expected
    )


def test_matches_do_not_span_documents(session):
    docs_df = create_documents_df(
        session, [(1, "a b c d e"), (2, "f g h i j")]
    ).coalesce(1)
    assert (
        remove_contaminated(
            docs_df, create_benchmark_df(session, [(1, "a b c d e f g h i j")])
        ).count()
        == 2
    )


def test_handles_empty_inputs(session):
    assert find_contamination(
        create_documents_df(session, []), create_benchmark_df(session, [(1, "a")])
    ).isEmpty()
    assert remove_contaminated(
        create_documents_df(session, EDGE_CASE_ROWS), create_benchmark_df(session, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_report_matches_reference_sql(session, folder):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = to_records(connection.sql(BENCHMARK_CONTAMINATION).to_arrow_table())
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(session, folder), expected)
