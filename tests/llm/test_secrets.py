"""Test the secret-scanning automaton against Python's ``re`` module. All credentials here are fake."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs
from creditloom.llm.automaton import SEPARATOR, compile_patterns
from creditloom.llm.secrets import BASE_RULES, RULES, Rule, find_secrets, redact_secrets
from tests.llm import plain
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support.compare import assert_same_rows, index_by_key, to_records

PATTERNS = ["ab+c?", "(?i)(a|Bc){2,3}", "[^a]\\d*b", "c *a"]
STARTS = compile_patterns(PATTERNS, find_starts=True)
ENDS = [compile_patterns([pattern]) for pattern in PATTERNS]

FAKE_SECRETS = {
    "assign": "API_Key' = \"not-a-real-key",
    "access": "AKIA" + "X" * 16,
    "hex": "0a" * 12,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmade/up==\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Bearer " + "x" * 32,
    "url_password": "://nobody:made-up@",
}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("abcB1 "), st.sampled_from([1, 1, 1, 2, 600])),
        max_size=20,
    )
)
def test_finds_all_match_starts_in_one_pass_and_longest_match_per_pattern(runs):
    data = "".join(character * count for character, count in runs).encode()
    accept_masks = STARTS.accepts[STARTS.run(np.frombuffer(data, np.uint8)[::-1])][::-1]
    for pattern_index, pattern in enumerate(
        re.compile(pattern.encode()) for pattern in PATTERNS
    ):
        starts = [start for start in range(len(data)) if pattern.match(data, start)]
        assert np.flatnonzero(accept_masks >> pattern_index & 1).tolist() == starts
        for start in starts[:3]:
            expected_end = max(
                end
                for end in range(start, len(data) + 1)
                if pattern.fullmatch(data, start, end)
            )
            assert (
                ENDS[pattern_index].longest_match(data + bytes([SEPARATOR]), start)
                == expected_end
            )


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb", plus one dead state.
    assert (
        len(compile_patterns(["(a|b)*abb"]).moves)
        == len(compile_patterns(["(b*a+)+bb|abb"]).moves)
        == 5
    )


@pytest.mark.parametrize("pattern", ["^a", "a(?=b)", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_find_secrets_matches_regex_reference(session):
    fragments = [
        *FAKE_SECRETS.values(),
        "token",
        "PASSWD",
        "secret:",
        "ſecret=",
        "AKIA",
        "abc12",
        *"= 'é😀\n",
    ]
    rng = np.random.default_rng(1)
    rows = [(n, "".join(rng.choice(fragments, rng.integers(12)))) for n in range(1500)]
    rows += [*EDGE_CASE_ROWS, (11, f"{LONG_TEXT} token{' ' * 3000}= {'f' * 5000}")]
    expected = [
        {"doc_id": doc_id, "secrets": plain.secrets(text, RULES)}
        for doc_id, text in rows
    ]
    assert {span["kind"] for row in expected for span in row["secrets"]} == {
        rule.kind for rule in RULES
    }
    assert_same_rows(find_secrets(create_documents_df(session, rows)), expected)


def test_find_secrets_returns_expected_spans(session):
    cases = {
        "é token=abcdef": [("assign", 2, 14)],
        "token=abcde": [],
        "secret:token:abcdefgh": [],
        "token=" + "a" * 24: [("assign", 0, 30), ("hex", 6, 30)],
        "AKIA" + "A" * 15: [],
        "b" * 23: [],
        "b password=": [],
        "hunter22": [],
    }
    findings_df = find_secrets(
        create_documents_df(session, list(enumerate(cases))).coalesce(1), BASE_RULES
    )
    assert [row.secrets for row in findings_df.collect()] == list(cases.values())


def test_redaction_replaces_only_secrets(session):
    rows_with_secrets = [
        (20 + n, f"é {secret} and {secret}")
        for n, secret in enumerate(FAKE_SECRETS.values())
    ]
    docs_df = create_documents_df(
        session, [*EDGE_CASE_ROWS, *rows_with_secrets, (40, "token=" + "a" * 24)]
    )
    redacted_rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "é [REDACTED] and [REDACTED]") for doc_id, _ in rows_with_secrets),
        (40, "[REDACTED]"),
    ]
    assert_same_rows(
        redact_secrets(docs_df),
        [
            row | {"text": text}
            for row, (_, text) in zip(to_records(docs_df), redacted_rows)
        ],
    )


def test_handles_empty_input_and_empty_rules(session):
    assert (
        find_secrets(create_documents_df(session, [])).isEmpty()
        and redact_secrets(create_documents_df(session, [])).isEmpty()
    )
    assert (
        find_secrets(create_documents_df(session, [(1, FAKE_SECRETS["hex"])]), [])
        .first()
        .secrets
        == []
    )


def test_secrets_job_matches_regex_reference(session, folder, texts):
    findings_by_id = index_by_key(jobs.secret_findings(session, folder), "doc_id")
    rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]+", 24))
    assert len(findings_by_id) == len(texts) and any(
        row["spans"] for row in findings_by_id.values()
    )
    for doc_id, text in texts:
        spans = plain.secrets(text, rules)
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = [sum(span["kind"] == rule.kind for span in spans) for rule in rules]
        assert list(findings_by_id[doc_id].values()) == [
            doc_id,
            *counts,
            plain.sha256(serialized_spans),
            serialized_spans,
        ]
