"""Test decoding against exhaustive lattice search, and scoring on held-out labels. Obfuscated insults are synthetic."""

from itertools import product
from statistics import mean
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import deobfuscation, jobs
from creditloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    remove_toxic,
    deobfuscate_texts,
    score_toxicity,
)
from creditloom.sources.inputs import create_literal_df
from tests.llm.corpora import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows, index_by_key, to_records

OBFUSCATED_CASES = {
    "the 1d10t walks": "the idiot walks",
    "$tup!d garden": "stupid garden",
    "little M0R0N!!": "little moron!!",
    "the i d i o t opens": "the idiot opens",
    "l.o.s.e.r": "loser",
    "stuuuuupiiiid": "stupid",
    "little idioot": "little idiot",
    "m 0 r 0 n": "moron",
    "st*pid l000ser": "stupid loser",
    "the id iot walks": "the idiot walks",
    "stu-pid mor.on": "stupid moron",
    "quiet lose r": "quiet loser",
    "xq idiot": "xq idiot",
}
BENIGN_CASES = {
    "Caféééé, l3tter and liiiittle": "café, letter and little",
    "in 2019, 15 + 4 = 19!": "in 2019, 15 + 4 = 19!",
    "a letter\n\nto a": "a letter\n\nto a",
    "river-stone of the garden.window": "river-stone of the garden.window",
    "win\ndow": "win\ndow",
    "": "",
    None: None,
}


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(session):
    """Train a model on unobfuscated text only, where every fourth document contains two insults."""
    insults = {
        n: f" {INSULTS[n // 4 % 4]} {INSULTS[n // 16 % 4]}" for n in range(100, 700, 4)
    }
    rows = [(n, generate_text(n, 50) + insults.get(n, "")) for n in range(100, 700)]
    labels = [
        *((n, int(n in insults)) for n, _ in rows),
        (100, 0),
        (1, 0),
        (2, None),
        (5, 7),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_documents_df(session, rows + EDGE_CASE_ROWS),
        create_labels_df(session, labels),
    )


@settings(deadline=None)
@given(st.text("iot10* .é", min_size=1, max_size=5))
def test_viterbi_finds_minimum_cost_path(model, raw_text):
    costs = {}
    for path in product(*deobfuscation._build_lattice(raw_text)):
        decoded = "".join(candidate for candidate, _ in path)[:-1]
        ngram_indices = deobfuscation._encode_ngrams(f"{decoded} ".encode())
        cost = sum(channel_cost for _, channel_cost in path) + model.characters.costs[
            ngram_indices
        ].sum(dtype=float)
        costs[decoded] = min(cost, costs.get(decoded, cost))
    assert costs[model.characters.decode(raw_text)] == pytest.approx(
        min(costs.values())
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["id", "io", "stu", "pid", *"t1é -"])).map("".join),
        min_size=1,
    )
)
def test_batch_deobfuscation_matches_per_row_results(model, raw_texts):
    texts = pa.array(raw_texts, pa.binary())
    per_row_results = [
        model.characters.restore(texts.slice(n, 1))[0] for n in range(len(texts))
    ]
    assert list(model.characters.restore(texts)) == per_row_results


def test_deobfuscates_text_and_preserves_ordinary_text(session, model):
    cases = OBFUSCATED_CASES | BENIGN_CASES
    deobfuscated_df = deobfuscate_texts(
        create_documents_df(session, list(enumerate(cases))), model.characters
    )
    assert [row.text for row in deobfuscated_df.collect()] == list(cases.values())


def test_removes_obfuscated_insults_and_keeps_edge_case_rows(session, model):
    toxic_rows = [*enumerate(OBFUSCATED_CASES, 20), (30, f"{LONG_TEXT} 1d10t")]
    docs_df = create_documents_df(
        session, [*EDGE_CASE_ROWS, (11, "a" * 30_000), *toxic_rows]
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [False] * (
        len(EDGE_CASE_ROWS) + 1
    ) + [True] * len(toxic_rows)
    assert 0 < scores[0] == scores[1] == min(scores) and max(scores) <= 1
    assert_same_rows(
        remove_toxic(docs_df, model), to_records(docs_df)[: -len(toxic_rows)]
    )
    assert remove_toxic(
        docs_df.filter("doc_id = 1"), model, threshold=scores[0]
    ).isEmpty()


def test_model_trained_on_empty_data_scores_zero(session):
    model = fit_toxicity(
        create_documents_df(session, []), create_labels_df(session, [])
    )
    assert score_toxicity(
        create_documents_df(session, [(1, "1d10t")]), model
    ).collect() == [(1, 0)]
    assert score_toxicity(create_documents_df(session, []), model).isEmpty()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_folder
):
    scores_by_id = index_by_key(jobs.toxicity_scores(spark, large_folder), "doc_id")
    assert all(
        row["held_out"] == (crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores_by_id.items()
    )
    labeled_scores = [
        (row["toxic"], scores_by_id[row["doc_id"]])
        for row in read_rows(large_folder, "labels")
    ]
    assert (
        mean(
            row["predicted"]
            for is_toxic, row in labeled_scores
            if row["held_out"] and is_toxic
        )
        > 0.9
    )
    assert (
        mean(
            row["predicted"]
            for is_toxic, row in labeled_scores
            if row["held_out"] and not is_toxic
        )
        < 0.01
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, folder, tmp_path):
    docs = [
        row | {"lang": "xx", "source": None} for row in read_rows(folder, "documents")
    ]
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (crc32(b"%d" % row["doc_id"]) % 4 == 2)}
        for row in read_rows(folder, "labels")
    ]
    for table, rows in (("documents", docs), ("labels", flipped_labels)):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{table}.parquet")
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)),
        jobs.toxicity_scores(spark, folder),
        tolerance=0,
    )
