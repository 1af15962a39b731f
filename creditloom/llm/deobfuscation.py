"""Normalise leetspeak, inserted spacing and repeated letters with a noisy channel model.

The observed text is treated as a corrupted form of the intended text. Each character has a few candidates: itself,
a letter it resembles, or deletion if it is a separator or a repeat. The Viterbi algorithm finds the path through
this lattice that minimises the channel cost plus the cost under a character n-gram model of the corpus.

A span is decoded if it contains a homoglyph next to a letter, three isolated characters in a row, a tripled letter,
a high-surprisal double letter, or a high-surprisal separator between letters that are likely once it is removed.
All other text is only lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    build_byte_class_table,
    compute_histogram,
)

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SPACERS = " ._-"

# Channel costs in nats. Within an ambiguous span, a homoglyph or separator is rarely meant literally.
_REPLACED, _UNSPACED, _LITERAL = 1.0, 0.1, 3.5
# Costs of deleting a letter from a run of three or more, and from a pair (which also occurs in normal words).
_UNREPEATED, _UNDOUBLED = 0.3, 4.0
# Cost of deleting a separator next to a multi-character token, which may be a real word.
_UNSPLIT_COST = 4.0
# Symbols that cost more than this under the character model are flagged as high-surprisal.
_SURPRISAL_THRESHOLD = 6.0

_ORDER, _BITS = 4, 5
_N_SYMBOLS = 1 << _BITS
# The model's alphabet. Symbol 0 is a word boundary, and non-ASCII characters are modelled byte by byte.
_SYMBOL_CLASSES = build_byte_class_table(
    *(bytes([letter]) for letter in b"abcdefghijklmnopqrstuvwxyz"),
    rb"[0-9]",
    rb"[@$!|+*]",
    rb"[\xc0-\xff]",
    rb"[\x80-\xaf]",
    rb"[\xb0-\xbf]",
)
_LETTER, _LOOK_ALIKE, _MARK, _CONTINUATION, _SPACER = range(1, 6)
# These are punctuation at the end of a word, and only count as homoglyphs when followed by a letter.
_PUNCTUATION = b"!|+*"
_BYTE_ROLES = build_byte_class_table(
    rb"[a-z\xc3-\xdf]",
    rb"[0-9@$]",
    b"[%s]" % _PUNCTUATION,
    rb"[\x80-\xbf]",
    b"[%s]" % re.escape(SPACERS).encode(),
)


def _concat_lowercase(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the lowercased, concatenated ``texts`` and their offsets. A newline ends each so words don't merge."""
    lowered = [
        text.decode(errors="replace").lower().encode() + b"\n"
        for text in texts.to_pylist()
    ]
    return b"".join(lowered), lengths_to_offsets([len(text) for text in lowered])


def _encode_ngrams(content: bytes) -> np.ndarray:
    """Pack each symbol of lowercase text and its preceding context within the word into an integer n-gram id."""
    symbols = np.frombuffer(content.translate(_SYMBOL_CLASSES), np.uint8)
    padded = np.pad(symbols, (_ORDER - 1, 0))
    ngram_ids = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        lagged = padded[_ORDER - 1 - lag : -lag]
        in_word &= lagged > 0
        ngram_ids |= (lagged * in_word).astype(np.int32) << _BITS * lag
    return ngram_ids


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model. ``costs`` holds each symbol's surprisal in nats, given its context within the word."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Count the character n-grams in ``docs`` and apply Witten-Bell smoothing (Witten and Bell, 1991)."""
        counts = compute_histogram(
            docs,
            lambda texts: _encode_ngrams(_concat_lowercase(texts)[0]),
            _N_SYMBOLS**_ORDER,
        )
        counts = counts.reshape((_N_SYMBOLS,) * _ORDER)
        probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for n_dropped_axes in reversed(range(_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(n_dropped_axes)))
            backoff_weight = 1 + (ngram_counts > 0).sum(axis=-1, keepdims=True)
            probabilities = (ngram_counts + backoff_weight * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + backoff_weight
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())

    def decode(self, text: str) -> str:
        """Return the most likely decoding of a lowercase span that starts and ends at word boundaries."""
        costs = self.costs.data
        context_mask = _N_SYMBOLS ** (_ORDER - 1) - 1
        # Lowest-cost path ending in each model context, stored as a linked list in reverse order.
        paths = {0: (0.0, None)}
        for candidates in _build_lattice(text):
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbols = candidate.encode().translate(_SYMBOL_CLASSES)
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram_id = context << _BITS | symbol
                        cost = cost + costs[ngram_id]
                        context = ngram_id & context_mask if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (
                            (candidate, path) if candidate else path
                        )
            paths = next_paths
        decoded, path = [], paths[0][1][1]
        while path:
            candidate, path = path
            decoded.append(candidate)
        return "".join(reversed(decoded))

    def _splits(self, content: bytes, high_surprisal: np.ndarray) -> np.ndarray:
        """Return a byte mask of separators at high-surprisal positions whose removal gives a likely continuation."""
        data = np.frombuffer(content, np.uint8)
        roles = np.frombuffer(content.translate(_BYTE_ROLES), np.uint8)
        is_split = (roles == _SPACER) & (
            high_surprisal | np.roll(high_surprisal, -1) | np.roll(high_surprisal, -2)
        )
        positions = np.flatnonzero(is_split)
        joined_windows = data.take(
            positions[:, None] + np.r_[1 - _ORDER : 0, 1:_ORDER], mode="wrap"
        )
        ngram_ids = _encode_ngrams(joined_windows.tobytes()).reshape(
            joined_windows.shape
        )[:, _ORDER - 1 :]
        # Ignore n-grams with no context, since they are past the end of the word.
        is_split[positions] = (
            self.costs.take(ngram_ids) * (ngram_ids >= _N_SYMBOLS)
        ).sum(axis=1) < _SURPRISAL_THRESHOLD
        return is_split

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return ``texts`` as lowercase, newline-terminated bytes with every ambiguous span decoded."""
        content, offsets = _concat_lowercase(texts)
        high_surprisal = self.costs.take(_encode_ngrams(content)) > _SURPRISAL_THRESHOLD
        starts, ends = _find_ambiguous_spans(
            content, high_surprisal, self._splits(content, high_surprisal)
        )

        @cache
        def decode_span(span: bytes) -> bytes:
            stripped = span.rstrip(_PUNCTUATION)
            return self.decode(stripped.decode()).encode() + span[len(stripped) :]

        decoded = [
            decode_span(content[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        unchanged = [
            content[start:end]
            for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(content)])
        ]
        restored = b"".join(
            segment for pair in zip(unchanged, [*decoded, b""]) for segment in pair
        )
        offset_shifts = lengths_to_offsets(
            np.fromiter(map(len, decoded), np.int64) - (ends - starts)
        )
        return to_binary_array(
            np.frombuffer(restored, np.uint8),
            offsets + offset_shifts[np.searchsorted(starts, offsets)],
        )


def _build_lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each character, then for the final word boundary."""
    for pos, character in enumerate(text):
        letters = HOMOGLYPHS.get(character, "")
        is_letter_spacing = all(
            text[i : i + 1] in SPACERS for i in (pos, pos - 2, pos + 2)
        )
        candidates = [(character, _LITERAL if letters or is_letter_spacing else 0.0)]
        candidates += [(letter, _REPLACED) for letter in letters]
        if character in SPACERS:
            candidates.append(("", _UNSPACED if is_letter_spacing else _UNSPLIT_COST))
        elif pos and character == text[pos - 1]:
            in_long_run = character * 3 in text[max(0, pos - 2) : pos + 2]
            candidates.append(("", _UNREPEATED if in_long_run else _UNDOUBLED))
        yield candidates
    yield [(" ", 0.0)]


def _find_ambiguous_spans(
    content: bytes, high_surprisal: np.ndarray, is_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the spans to decode. ``content`` must be newline-terminated UTF-8."""
    data = np.frombuffer(content, np.uint8)
    roles = np.frombuffer(content.translate(_BYTE_ROLES), np.uint8)
    char_offsets = np.flatnonzero(roles != _CONTINUATION)
    # Letters are at most two bytes long, so a 16-bit code identifies each one.
    codes = (data.astype(np.uint16) << 8 | np.roll(data, -1) * (data >= 0xC0)).take(
        char_offsets
    )
    roles = roles.take(char_offsets)
    high_surprisal = high_surprisal.take(char_offsets)
    is_letter = roles == _LETTER
    is_word_char = (roles >= _LETTER) & (roles <= _MARK)

    is_homoglyph = is_word_char & ~is_letter & np.roll(is_letter, -1) | (
        roles == _LOOK_ALIKE
    ) & np.roll(is_letter, 1)
    is_doubled = is_letter & (codes == np.roll(codes, 1))
    is_repeated = is_doubled & (
        np.roll(is_doubled, 1) | high_surprisal | np.roll(high_surprisal, -1)
    )
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_spacing = (roles == _SPACER) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_spacing &= np.roll(is_spacing, 2) | np.roll(is_spacing, -2)
    is_spacing |= (
        is_split.take(char_offsets) & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    )

    boundaries = np.flatnonzero(np.diff(is_word_char | is_spacing, prepend=False))
    end_indices = np.unique(
        np.searchsorted(
            boundaries, np.flatnonzero(is_homoglyph | is_repeated | is_spacing), "right"
        )
    )
    return (
        char_offsets[boundaries[end_indices - 1]],
        char_offsets[boundaries[end_indices]],
    )
