"""Texts inside a task: Arrow batches as flat byte arrays, cut into chunks of bounded size and split into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

CHUNK_BYTES = 1 << 20


def text_bytes() -> Column:
    """The column ``text`` as UTF-8 bytes; null is empty."""
    return expr("coalesce(binary(text), X'')")


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and the bounds of each text within them."""
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int32)),
        pa.py_buffer(data.ravel().view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def struct_array(**fields: Iterable) -> pa.StructArray:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def list_array(items: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """``items`` cut into one list per pair of neighbouring ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(items))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where consecutive runs of these ``lengths`` begin, and where the last one ends."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of whole ``values`` between each pair of neighbouring ``bounds``."""
    return np.diff(lengths_to_offsets(values)[bounds])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the half-open ranges, the number of its range and the member itself."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.r_[True, gaps]], ends[np.r_[gaps, True]]


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the rows of ``matrix`` by first appearance, so that exactly the equal ones share a number."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all others (the SplitMix64 finaliser)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def iter_text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts with at most ``size`` bytes; a longer text is a slice of its own."""
    _, bounds = byte_view(texts)
    first = 0
    while first < len(texts):
        last = max(
            first + 1, np.searchsorted(bounds, bounds[first] + size, "right") - 1
        )
        yield texts.slice(first, last - first)
        first = last


def apply_arrow_udf(
    compute: Callable[..., pa.Array], returns: str, *arguments: Column | str
) -> Column:
    """A column of type ``returns`` that ``compute`` makes from Arrow arrays of the ``arguments``."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(*columns):
        return compute(*columns).cast(arrow_kind)

    # Without this mark the optimiser copies the call into every filter and column that reads its result.
    return arrow_udf(apply, kind).asNondeterministic()(*arguments)


def map_text_chunks(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that ``compute`` makes from the bytes of the column ``text``, one chunk at a time."""

    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return apply_arrow_udf(by_chunk, returns, text_bytes())


def report(docs: DataFrame, findings: Column) -> DataFrame:
    """``doc_id`` beside the fields of the struct ``findings``."""
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def compute_histogram(
    docs: DataFrame, cells_of: Callable[[pa.Array], np.ndarray], n_cells: int
) -> np.ndarray:
    """How often ``cells_of`` names each of ``n_cells`` cells, over all texts.

    Every task adds up its own texts first, so it sends at most one row per cell, as does the whole job.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0)):
                counts += np.bincount(cells_of(chunk), minlength=n_cells)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    tallies = docs.select(text_bytes().alias("text")).mapInArrow(
        tally, "cell bigint, n bigint"
    )
    summed = tallies.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_cells, np.int64)
    totals[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals


def build_byte_class_table(*patterns: bytes) -> bytes:
    """A table from each byte to the number, from 1, of the first pattern that it matches, or else to 0."""
    return bytes(
        next(
            (
                number
                for number, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE_CLASSES = build_byte_class_table(rb"\S")
ALPHANUMERIC_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
WORD_AND_PUNCTUATION_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a chunk of texts, end to end.

    Attributes:
        vocabulary: The distinct words.
        ids: Each word's place in the vocabulary.
        bounds: Where the words of each text begin, and where the last ones end.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        """For each distinct word, a hash that is the same in every chunk."""
        return np.fromiter(
            map(xxh64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )

    def hashes(self) -> np.ndarray:
        """That hash for each word."""
        return self.vocabulary_hashes()[self.ids]


def tokenize_texts(
    texts: pa.Array, classes: bytes, lower: bool = False
) -> TokenizedTexts:
    """Split ``texts`` into runs of bytes of one class, leaving out class 0. ``lower`` lower-cases A to Z."""
    data, bounds = byte_view(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    kinds = np.frombuffer(content.translate(classes), np.uint8)
    inside = kinds > 0
    first = np.diff(kinds, prepend=np.uint8(0)) != 0
    first[bounds[bounds < len(kinds)]] = True
    first &= inside
    letters = np.frombuffer(content, np.uint8)[inside]
    words = to_binary_array(
        letters, np.r_[np.flatnonzero(first[inside]), len(letters)]
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(first), bounds),
    )
