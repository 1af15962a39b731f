"""Brute-force Python reference implementations of the corpus operators, sharing no code with them."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_consecutive_ranges(positions):
    """Return the maximal consecutive ranges in a set of integers, as dicts with ``start`` and exclusive ``end``."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def _tokenize_alphanumeric(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def contamination(text, items, window):
    """Find benchmark overlaps by comparing every word offset in the text with every word offset in every item."""
    words = _tokenize_alphanumeric(text)
    matched_positions = set()
    matches = []
    for item_id, item_text in items:
        item_words = _tokenize_alphanumeric(item_text)
        candidates = []
        for doc_pos in range(len(words)):
            for item_pos in range(len(item_words)):
                length = 0
                while (
                    words[doc_pos + length : doc_pos + length + 1]
                    == item_words[item_pos + length : item_pos + length + 1]
                    != []
                ):
                    length += 1
                if length >= min(window, len(item_words)):
                    matched_positions |= set(range(doc_pos, doc_pos + length))
                    candidates.append((-length, doc_pos, item_pos))
        if candidates:
            length, doc_pos, item_pos = min(candidates)
            item_key = "" if item_id is None else str(item_id)
            matches.append(
                {
                    "item_id": item_key,
                    "n_words": -length,
                    "doc_word": doc_pos,
                    "item_word": item_pos,
                }
            )
    return {
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "spans": find_consecutive_ranges(matched_positions),
        "matches": matches,
    }


def fingerprint(text, shingle_words=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hash_counts = Counter(
        xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def group_by_hamming_distance(fingerprints, max_distance):
    """Map each distinct unsigned fingerprint to the smallest in its connected component, by comparing all pairs."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    components = {}
    for root in values.tolist():
        stack = [root]
        while stack:
            if (value := stack.pop()) not in components:
                components[value] = root
                stack += values[
                    np.bitwise_count(values ^ np.uint64(value)) <= max_distance
                ].tolist()
    return components


def group_by_simhash(rows, shingle_words=3, max_distance=3):
    """Return (id, unsigned fingerprint, smallest id in the near-duplicate group) for each (id, text) row."""
    fingerprints = [fingerprint(text, shingle_words) for _, text in rows]
    components = group_by_hamming_distance(fingerprints, max_distance)
    ids_by_component = defaultdict(list)
    for (doc_id, _), value in zip(rows, fingerprints):
        ids_by_component[components[value]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids_by_component[components[value]], default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def without_repeats(rows, length=50):
    """Deduplicate passages in (id, text) rows by indexing every window; return the kept bytes and removed ranges."""
    rows, first_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_id_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in rows:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1) if doc_id is not None else []:
            if first_id_by_window[text[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            {
                "doc_id": doc_id,
                "kept": kept_bytes,
                "removed": find_consecutive_ranges(
                    set(np.flatnonzero(removed_mask).tolist())
                ),
            }
        )
    return results


def secrets(text, rules):
    """Find secrets with Python's backtracking regex engine, applying one rule at a time."""
    content, findings = (text or "").encode(), []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rule.pattern.encode(), content):
            if len(match[match.re.groups]) >= rule.min_length:
                findings.append(
                    (
                        len(content[: match.start()].decode()),
                        rule_index,
                        len(content[: match.end()].decode()),
                    )
                )
    return [
        {"kind": rules[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in sorted(findings)
    ]


def compute_quality_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(n - 1 for n in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }
