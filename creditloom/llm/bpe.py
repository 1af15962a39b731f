"""Distributed byte-level BPE encoding using a tree merge, and decoding.

A long text is recursively split in half, ignoring word boundaries, until the pieces are short. Spark distributes
these leaves across tasks and encodes them in parallel. The results are then merged bottom-up: the tokens around
each split point are re-encoded in a window that doubles until both of its ends match the existing tokens.

The result is exact. Pre-tokenization depends on only a few neighbouring characters, and within a word a token
sequence is the BPE encoding if and only if each adjacent pair is. A short text is a tree with a single leaf.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length, xxhash64

from creditloom.llm.texts import (
    apply_arrow_udf,
    lengths_to_offsets,
    byte_view,
    list_array,
    map_text_chunks,
    report,
    struct_array,
)
from creditloom.operators.grouping import aggregate

LEAF_BYTES = 16 << 10

# The byte-level pre-tokenizer regex. \s+(?!\S) is matched in blocks so long whitespace can't overflow the regex engine.
_PRETOKENIZE_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{256})*\s{1,256}(?!\S)|\s"
# Number of bytes on either side of a position that can affect whether the pattern splits there.
_WORD_CONTEXT = 20
_TOKEN_IDS_TYPE = "array<int>"


def _build_byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        encoding: The tiktoken encoding that applies the BPE merges to a piece of text.
        tokens: The bytes for each token id, followed by an empty token used for unknown ids.
        margin: Number of tokens that covers the range in which a split can affect word boundaries and special tokens.
    """

    encoding: tiktoken.Encoding
    tokens: pa.Array
    margin: int

    @classmethod
    def load(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. It must be plain byte-level BPE with token ids in merge order."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not spec["normalizer"]
        )
        has_match_options = any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if (
            model["type"] != "BPE"
            or not is_plain
            or pre_tokenizer["add_prefix_space"]
            or has_match_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(set(merge_ids)):
            raise ValueError(f"the ids in {path} don't follow the order of its merges")

        alphabet = _build_byte_alphabet()
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        ranks = {
            bytes(map(alphabet.get, token)): n
            for token, n in model["vocab"].items()
            if token not in special_tokens
        }
        id_to_token = {n: token for token, n in ranks.items()} | {
            n: token.encode() for token, n in special_tokens.items()
        }
        return cls(
            tiktoken.Encoding(
                os.fspath(path),
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            ),
            pa.array(
                [id_to_token.get(n, b"") for n in range(max(id_to_token) + 2)],
                pa.binary(),
            ),
            _WORD_CONTEXT
            + max((len(token.encode()) for token in special_tokens), default=0),
        )

    def encode(self, text: bytes) -> np.ndarray:
        """Encode one piece of text to token ids. Special token strings are encoded as special tokens."""
        return self.encoding.encode_to_numpy(text.decode(), allowed_special="all").view(
            np.int32
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ``ids`` to raw bytes."""
        return byte_view(self.tokens.take(ids))[0].tobytes()


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def split_into_leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively halve ``text`` at UTF-8 character boundaries until no piece exceeds ``leaf_bytes``."""
    if len(text) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    while _is_continuation_byte(text[middle]):
        middle -= 1
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def _merge_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two adjacent texts into the encoding of their concatenation."""
    margin = vocabulary.margin
    lookback = lookahead = 2 * margin
    while True:
        start = max(0, len(left) - lookback)
        end = min(len(right), lookahead)
        while start > 0 and _is_continuation_byte(
            vocabulary.tokens[left[start]].as_py()[0]
        ):
            start -= 1
        while end < len(right) and _is_continuation_byte(
            vocabulary.tokens[right[end]].as_py()[0]
        ):
            end += 1
        window = vocabulary.encode(vocabulary.spell(np.r_[left[start:], right[:end]]))
        left_matches = start == 0 or np.array_equal(
            window[:margin], left[start : start + margin]
        )
        right_matches = end == len(right) or np.array_equal(
            window[-margin:], right[end - margin : end]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[end:]])
        lookback = lookback * (1 if left_matches else 2)
        lookahead = lookahead * (1 if right_matches else 2)


def merge_leaf_encodings(
    vocabulary: Vocabulary, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    """Recursively merge the encoded ``leaves`` into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_encodings(
        vocabulary,
        merge_leaf_encodings(vocabulary, leaves[:middle]),
        merge_leaf_encodings(vocabulary, leaves[middle:]),
    )


def _to_id_list_array(encodings: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(encodings), lengths_to_offsets([len(ids) for ids in encodings])
    )


def _split_batch(leaf_bytes: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [split_into_leaves(text, leaf_bytes) for text in texts.to_pylist()],
        pa.list_(pa.binary()),
    )


def _encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return _to_id_list_array([vocabulary.encode(text) for text in texts.to_pylist()])


def _merge_batch(vocabulary: Vocabulary, trees: pa.Array) -> pa.Array:
    return _to_id_list_array(
        [
            merge_leaf_encodings(
                vocabulary, [leaf.values.to_numpy() for leaf in tree.values]
            )
            for tree in trees
        ]
    )


def _decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    unknown_id, texts = len(vocabulary.tokens) - 1, []
    for id_list in id_lists:
        ids = id_list.values.fill_null(unknown_id).to_numpy()
        texts.append(
            vocabulary.spell(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            ).decode(errors="replace")
        )
    return pa.array(texts, pa.string())


def _tree_encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int,
    postprocess: Callable[[pa.Array], pa.Array],
    schema: str,
) -> DataFrame:
    """Encode each row and return its ``doc_id`` with the struct fields that ``postprocess`` builds from its token ids.

    ``postprocess`` runs in the same task that produces the final ids.
    """
    if leaf_bytes < 8:
        raise ValueError("a leaf needs room for two characters, which is 8 bytes")
    texts = docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    is_leaf = octet_length("text") <= leaf_bytes
    short_results = report(
        texts.filter(is_leaf),
        map_text_chunks(
            lambda chunk: postprocess(_encode_batch(vocabulary, chunk)), schema
        ),
    )

    ids_col = map_text_chunks(
        partial(_encode_batch, vocabulary), _TOKEN_IDS_TYPE
    ).alias("ids")
    leaves_col = map_text_chunks(
        partial(_split_batch, leaf_bytes), "array<binary>"
    ).alias("leaves")
    split_texts = texts.filter(~is_leaf).select(
        "doc_id", xxhash64("text").alias("text_hash"), leaves_col
    )
    leaves = split_texts.selectExpr(
        "doc_id", "text_hash", "posexplode(leaves) AS (leaf, text)"
    )
    # The shuffle that counts duplicate rows also distributes the leaves of each text across tasks.
    encoded_leaves = aggregate(leaves, leaves.columns, copies="count(*)").select(
        "doc_id", "text_hash", "copies", "leaf", ids_col
    )
    trees = aggregate(
        encoded_leaves.repartition("doc_id", "text_hash"),
        ["doc_id", "text_hash", "copies"],
        leaves="sort_array(collect_list(struct(leaf, ids))).ids",
    )
    result_col = apply_arrow_udf(
        lambda batch: postprocess(_merge_batch(vocabulary, batch)), schema, "leaves"
    )
    long_results = trees.withColumn("result", result_col).selectExpr(
        "doc_id", "result", "explode(sequence(1, copies))"
    )
    return short_results.unionByName(long_results.select("doc_id", "result.*"))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to encoding the whole text at once.

    Null and empty texts produce an empty list. There is one output row per input row, including duplicate rows
    and rows with a null or duplicate ``doc_id``. Empty input gives empty output, and other columns are ignored.
    Only texts longer than ``leaf_bytes`` are shuffled.
    """
    return _tree_encode(
        docs,
        vocabulary,
        leaf_bytes,
        lambda ids: struct_array(ids=ids),
        f"ids {_TOKEN_IDS_TYPE}",
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Run the equivalent of ``encode`` then ``decode``, without sending the ids to a second Python worker."""

    def with_decoded_text(ids: pa.Array) -> pa.Array:
        return struct_array(ids=ids, text=_decode_batch(vocabulary, ids))

    return _tree_encode(
        docs,
        vocabulary,
        leaf_bytes,
        with_decoded_text,
        f"ids {_TOKEN_IDS_TYPE}, text string",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    ids = expr("coalesce(ids, array())")
    return encoded.withColumn(
        "text", apply_arrow_udf(partial(_decode_batch, vocabulary), "string", ids)
    )
