"""Test tree-merged BPE encoding against whole-text encoding by the tokenizers library, and the round trip."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm import bpe, jobs
from creditloom.sources.inputs import create_literal_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support.compare import assert_same_rows

# Fragments whose encoding depends on the surrounding text.
TEXT_FRAGMENTS = [
    *"a \n\t'0=.é漢😀",
    "ab",
    "the",
    "'s",
    "'ll",
    "19",
    "<|endoftext|>",
    "<|",
]
FRAGMENT_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 301])),
    max_size=25,
)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def encode_by_tree_merge(vocabulary, text, leaf_bytes):
    leaves = [
        vocabulary.encode(leaf)
        for leaf in bpe.split_into_leaves(text.encode(), leaf_bytes)
    ]
    return bpe.merge_leaf_encodings(vocabulary, leaves).tolist()


@settings(deadline=None, max_examples=200)
@given(FRAGMENT_RUNS_STRATEGY, st.integers(8, 400))
def test_encoding_is_independent_of_split_points(
    vocabulary, tokenizer, runs, leaf_bytes
):
    text = "".join(fragment * count for fragment, count in runs)
    assert (
        encode_by_tree_merge(vocabulary, text, leaf_bytes)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "piece, count", [("a", 50_001), ("=", 50_001), ("12", 30_001), ("\n", 2_200_001)]
)
def test_merge_window_expands_to_cover_shifted_tokens(
    vocabulary, tokenizer, piece, count
):
    text = f"x{piece * count}y"
    assert (
        encode_by_tree_merge(vocabulary, text, count // 3)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_tokenizers_library_across_unicode_scripts(
    vocabulary, tokenizer
):
    characters = [
        chr(code) for code in range(0, 0x20000, 3) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{character}'s  {character}1" for character in characters)
    assert (
        encode_by_tree_merge(vocabulary, text, bpe.LEAF_BYTES)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_round_trip_preserves_edge_case_rows(session, vocabulary, tokenizer):
    expected = [
        {
            "doc_id": doc_id,
            "ids": tokenizer.encode(text or "", add_special_tokens=False).ids,
            "text": text or "",
        }
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = create_documents_df(session, EDGE_CASE_ROWS)
    assert_same_rows(
        bpe.decode(bpe.encode(docs_df, vocabulary, 300), vocabulary), expected
    )
    assert_same_rows(bpe.encode_and_decode(docs_df, vocabulary), expected)
    assert bpe.decode(
        bpe.encode(create_documents_df(session, []), vocabulary), vocabulary
    ).isEmpty()


def test_decode_skips_invalid_token_ids(session, vocabulary, tokenizer):
    truncated_ids = tokenizer.encode("😀").ids[:1]
    ids_df = create_literal_df(
        session,
        [(None,), ([64, None, -1, 10**6, 50256],), (truncated_ids,)],
        "ids array<int>",
    )
    texts = [row.text for row in bpe.decode(ids_df, vocabulary).collect()]
    assert texts == ["", "a<|endoftext|>", tokenizer.decode(truncated_ids)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_report_matches_tokenizers_library(session, folder, texts, tokenizer):
    encodings = tokenizer.encode_batch(
        [text for _, text in texts], add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(encoding),
            plain.sha256(",".join(map(str, encoding.ids))),
            plain.sha256(tokenizer.decode(encoding.ids, False)),
        )
        for (doc_id, _), encoding in zip(texts, encodings)
    ]
    assert sorted(jobs.token_round_trip(session, folder).collect()) == sorted(expected)
