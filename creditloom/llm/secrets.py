"""Secret detection and redaction using one combined automaton for all rules.

A single reverse pass over the bytes marks every offset where a match of any rule starts; its cost does not grow with
the number of rules. A rule's own automaton runs forwards only from those rare offsets, to find where the match ends.
Each rule yields its non-overlapping, leftmost-longest matches. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, struct, when

from creditloom.llm.automaton import SEPARATOR, Automaton, compile_patterns
from creditloom.llm.texts import (
    byte_view,
    list_array,
    merge_spans,
    map_text_chunks,
    struct_array,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one ``kind`` of secret.

    The secret is the last capture group of ``pattern``, or the whole match if there are no groups. A match whose
    secret is shorter than ``min_length`` bytes is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    min_length: int = 1

    def accepts(self, match: bytes) -> bool:
        """Return whether the secret in ``match`` is at least ``min_length`` bytes long."""
        pattern = re.compile(self.pattern.encode())
        secret = pattern.fullmatch(match)[pattern.groups] if pattern.groups else match
        return len(secret or b"") >= self.min_length


# Assignments to common credential names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the documented formats of other widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", r"Bearer ([A-Za-z0-9._~+/-]+=*)", 32),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 3),
)
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class _Scanner:
    """Compiled ``rules``: one shared automaton that finds match ``starts``, and one per rule that finds ``ends``."""

    rules: Sequence[Rule]
    starts: Automaton
    ends: Sequence[Automaton]

    def _matches(self, content: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.starts.run(np.frombuffer(content, np.uint8)[::-1])
        accepting_indices = np.flatnonzero((self.starts.accepts != 0).take(states))[
            ::-1
        ]
        positions = len(content) - 1 - accepting_indices
        rule_masks = self.starts.accepts[states[accepting_indices]]
        for rule_index, rule in enumerate(self.rules):
            starts = positions[rule_masks >> rule_index & 1 == 1]
            end = 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                end = self.ends[rule_index].longest_match(content, start)
                if rule.accepts(content[start:end]):
                    yield start, rule_index, end

    def scan(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return the separator-terminated ``texts`` as one buffer, and the sorted (start, rule, end) of each match."""
        data, offsets = byte_view(texts)
        content = np.insert(
            np.minimum(data, SEPARATOR - 1), offsets[1:], SEPARATOR
        ).tobytes()
        return (
            content,
            np.array(sorted(self._matches(content)), np.int64).reshape(-1, 3).T,
        )


def _compile_scanner(rules: Sequence[Rule]) -> _Scanner:
    patterns = [rule.pattern for rule in rules]
    end_automata = [compile_patterns([pattern]) for pattern in patterns]
    return _Scanner(rules, compile_patterns(patterns, find_starts=True), end_automata)


def _find_secret_spans(scanner: _Scanner, texts: pa.Array) -> pa.Array:
    content, (starts, rule_indices, ends) = scanner.scan(texts)
    data = np.frombuffer(content, np.uint8)
    offsets = np.r_[0, np.flatnonzero(data == SEPARATOR) + 1]
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    char_base, char_starts, char_ends = (
        positions - np.searchsorted(continuations, positions)
        for positions in (text_starts, starts, ends)
    )
    kinds = pa.array([rule.kind for rule in scanner.rules], pa.string()).take(
        rule_indices
    )
    return list_array(
        struct_array(
            kind=kinds, start=char_starts - char_base, end=char_ends - char_base
        ),
        np.searchsorted(starts, offsets),
    )


def _redact_batch(scanner: _Scanner, placeholder: bytes, texts: pa.Array) -> pa.Array:
    content, (starts, _, ends) = scanner.scan(texts)
    starts, ends = merge_spans(starts, ends)
    redacted = placeholder.join(
        content[start:end]
        for start, end in zip([0, *ends], [*starts, len(content) - 1])
    )
    return pa.array(redacted.split(bytes([SEPARATOR])), pa.binary())


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: the ``kind``, ``start`` and ``end`` of every full match.

    Offsets are zero-based code point positions, end exclusive. Secrets are sorted by start, then by rule order;
    matches of different rules may overlap. Null and empty texts have no secrets, and long texts are not truncated.
    Rows are scanned independently, regardless of id. Empty input gives empty output, and other columns are ignored.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(
        "doc_id",
        map_text_chunks(
            partial(_find_secret_spans, _compile_scanner(rules)), return_type
        ).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each merged span of ``find_secrets`` matches with ``placeholder``, preserving all rows and columns.

    In redacted rows, ``length_column`` (if given) is set to the new character count. Other rows are unchanged.
    """
    redacted = map_text_chunks(
        partial(_redact_batch, _compile_scanner(rules), placeholder.encode()), "binary"
    ).cast("string")
    # Nest the caller's columns in a struct to avoid name collisions with the helper columns.
    nested = docs.select(struct("*").alias("row"), redacted.alias("redacted"))
    updated_row = nested["row"].withField("text", nested["redacted"])
    if length_column is not None:
        updated_row = updated_row.withField(
            length_column, length("redacted").cast(docs.schema[length_column].dataType)
        )
    row = when(expr("redacted != row.text"), updated_row).otherwise(nested["row"])
    return nested.select(row.alias("row")).select("row.*")
