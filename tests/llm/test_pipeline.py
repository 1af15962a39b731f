"""Test the five pipeline stages with one injected case per stage. The insults and the password are synthetic."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from creditloom.llm.__main__ import main
from creditloom.operators.lineage import stage_to_disk
from creditloom.sources.published import PublishedTable
from tests.llm.corpora import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support.compare import index_by_key

BENCHMARK_QUESTION = generate_text("question", 30)
LABELLED_ROWS = [
    (n, generate_text(n, 50) + (f" {INSULTS[n // 4 % 4]}" if n % 4 == 0 else ""))
    for n in range(100, 400)
]
INJECTED_ROWS = [
    (20, f"{generate_text(20, 3000)} 1d10t"),
    # This near-duplicate is kept because the toxic original is filtered out before deduplication.
    (21, generate_text(20, 3000)),
    (22, f"{LONG_TEXT} again"),
    (23, f"{generate_text(23, 40)} {BENCHMARK_QUESTION.title()}"),
    (24, f"{generate_text(24, 40)} password=made-up-9"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_documents_df(
            spark, EDGE_CASE_ROWS + INJECTED_ROWS + LABELLED_ROWS
        ).toArrow(),
        "labels": pa.Table.from_pylist(
            [{"doc_id": n, "toxic": int(n % 4 == 0)} for n, _ in LABELLED_ROWS]
        ),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    tokens = index_by_key(corpus_pipeline.run(spark, corpus), "doc_id")
    expected = {doc_id: text for doc_id, text in LABELLED_ROWS if doc_id % 4}
    expected |= {
        doc_id: text or ""
        for doc_id, text in EDGE_CASE_ROWS + INJECTED_ROWS
        if doc_id in (-(2**63), 1, 4, 5, 8, 10, 21)
    }
    expected |= {
        6: generate_text(6, 80),
        None: generate_text(7, 80),
        24: f"{generate_text(24, 40)} [REDACTED]",
    }
    assert {doc_id: row["text"] for doc_id, row in tokens.items()} == expected
    assert all(row["n_tokens"] == len(row["ids"]) for row in tokens.values())


def test_resume_applies_new_benchmark_without_rerunning_upstream_stages(
    spark, corpus, tmp_path
):
    corpus_dir = str(shutil.copytree(corpus, tmp_path / "corpus"))
    stages_dir = str(tmp_path / "stages")
    before = index_by_key(
        corpus_pipeline.resume(spark, corpus_dir, stages_dir), "doc_id"
    )
    pq.write_table(
        pa.table({"item_id": [2], "text": [generate_text(24, 40)]}),
        f"{corpus_dir}/benchmark.parquet",
    )
    after = index_by_key(
        corpus_pipeline.resume(spark, corpus_dir, stages_dir), "doc_id"
    )
    assert (before.keys() - after.keys(), after.keys() - before.keys()) == ({24}, {23})
    versions = [
        PublishedTable(spark, f"{stages_dir}/{name}").version().number
        for name, _ in corpus_pipeline.STAGES
    ]
    assert versions == [1, 1, 2, 2, 2]


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, corpus, name, apply):
    docs_df = create_documents_df(spark, [])
    result_df = stage_to_disk(apply(spark, docs_df, corpus))
    assert result_df.isEmpty() and (
        name == "tokens" or result_df.dtypes == docs_df.dtypes
    )


def test_redaction_updates_character_counts(spark, corpus):
    redacted_df = corpus_pipeline.redact_secrets(
        spark, create_documents_df(spark, [(1, None), (2, "é token=made-up-9")]), corpus
    )
    assert redacted_df.select("text", "n_chars").collect() == [
        (None, None),
        ("é [REDACTED]", 12),
    ]


def test_cli_writes_report(spark, corpus, tmp_path):
    main(["secret_findings", "--input", corpus, "--output", str(tmp_path / "report")])
    assert [
        row["doc_id"]
        for row in pq.read_table(tmp_path / "report").to_pylist()
        if row["n_assign"]
    ] == [24]
