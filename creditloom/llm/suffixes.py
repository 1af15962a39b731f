"""Sparse suffix arrays for one block of the passage index: suffix selection, sorting and merge scan.

Each window of ``length`` bytes is represented by the suffix starting at its minimiser, the 16-byte substring with
the lowest hash. Those bytes are the suffix's prefix. Identical windows select the same prefix at the same offset, so
about one suffix in 18 is enough to cover all 50-byte windows without missing a match. Each suffix stores the bytes
of its windows, so comparisons are exact and previously indexed documents never need to be read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.texts import factorize_rows, expand_ranges

PREFIX_BYTES = 16

# ``checksum`` distinguishes texts with the same id. ``recurs`` flags bytes that repeat later in the same text.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("checksum", "<u4"), ("start", "<i4"), ("recurs", "?")]
)
MATCH_DTYPE = np.dtype([*LOCATION_DTYPE.descr, ("end", "<i4"), ("source_id", "<i8")])

_WINDOWS_IN_CACHE = 1 << 14
_POSITION_MASK = np.uint64(2 * _WINDOWS_IN_CACHE - 1)


def _coverage_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the bytes around each suffix that are covered by its windows."""
    columns = np.arange(2 * length - PREFIX_BYTES)
    starts = np.arange(length - PREFIX_BYTES, -1, -1)[:, None]
    return (columns < starts + length).take(offsets[:, 0], axis=0) & (
        columns >= starts
    ).take(offsets[:, 1], axis=0)


def _build_suffix_keys(
    data: np.ndarray, starts: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Build sort keys for the suffixes that begin at ``starts`` in ``data``."""
    context = sliding_window_view(
        np.pad(data, (length - PREFIX_BYTES, length)), 2 * length - PREFIX_BYTES
    )[starts]
    context *= _coverage_mask(offsets, length).view(np.uint8)
    return np.c_[context[:, -length:], context[:, :-length], offsets]


@dataclass(frozen=True)
class Suffixes:
    """A set of selected suffixes, one per row.

    Attributes:
        keys: The first ``length`` bytes of the suffix, the ``length - PREFIX_BYTES`` bytes before it, and the
            backward offsets from the suffix to the starts of its last and first windows. Bytes outside its windows
            are 0. Sorting the keys gives suffix order.
        places: The location of each suffix, as ``LOCATION_DTYPE`` records.
    """

    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def unpack(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        locations: np.ndarray,
        length: int,
        probe: Suffixes | None = None,
    ) -> Suffixes:
        """Deserialise the output of ``pack``.

        If ``probe`` is given, a hash filter skips suffixes whose prefix definitely does not occur in it.
        """
        offsets = offsets.reshape(-1, 2)
        min_offsets, max_offsets = offsets.T.astype(np.int64)
        starts = np.cumsum(length + max_offsets - min_offsets) - length + min_offsets
        rows = np.arange(len(offsets))
        if probe is not None:
            hash_filter = np.zeros(32 << len(probe).bit_length(), bool)
            shift = 59 - len(probe).bit_length()
            hash_filter[
                hash_prefixes(
                    probe.keys.ravel(), np.arange(len(probe)) * probe.keys.shape[1]
                )
                >> shift
            ] = True
            rows = rows[hash_filter[hash_prefixes(data, starts) >> shift]]
        return cls(
            _build_suffix_keys(data, starts[rows], offsets.take(rows, axis=0), length),
            locations.view(LOCATION_DTYPE).take(rows),
        )

    @classmethod
    def chain(cls, runs: Sequence[Suffixes]) -> Suffixes:
        """Concatenate ``runs`` in order."""
        return cls(
            np.concatenate([run.keys for run in runs]),
            np.concatenate([run.places for run in runs]),
        )

    @property
    def length(self) -> int:
        """The window length in bytes."""
        return (self.keys.shape[1] + PREFIX_BYTES - 2) // 2

    def __len__(self) -> int:
        return len(self.keys)

    def take(self, rows: np.ndarray) -> Suffixes:
        """Return the suffixes at the given row indices."""
        return Suffixes(self.keys.take(rows, axis=0), self.places.take(rows))

    def order(self) -> np.ndarray:
        """Return row indices in suffix order. The sort detects sorted runs, so concatenated runs are just merged."""
        return np.argsort(
            self.keys.view(f"S{self.keys.shape[1]}").ravel(), kind="stable"
        )

    def around(self) -> np.ndarray:
        """Return each suffix's context: the bytes before it followed by its own bytes."""
        return np.c_[self.keys[:, self.length : -2], self.keys[:, : self.length]]

    def pack(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Serialise to three byte arrays: unpadded window data, per-suffix window offsets and per-suffix locations."""
        offsets = self.keys[:, -2:]
        locations = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize)
        return self.around()[_coverage_mask(offsets, self.length)], offsets, locations

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the backward offsets from each suffix to the starts of its last and first windows."""
        return self.keys[:, -2].astype(np.int64), self.keys[:, -1].astype(np.int64)

    def matches(
        self, source_ids: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> np.ndarray:
        """Build one match per suffix, spanning windows that start ``min_offsets`` to ``max_offsets`` bytes earlier."""
        records = np.empty(len(self), MATCH_DTYPE)
        records[list(LOCATION_DTYPE.names)] = self.places
        records["end"], records["source_id"] = (
            records["start"] - min_offsets + self.length,
            source_ids,
        )
        records["start"] -= max_offsets
        return records


def hash_prefixes(
    data: np.ndarray, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the ``PREFIX_BYTES`` bytes at ``starts`` (default: every position). The high bits are the best mixed."""
    uint64_view = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    first_half = uint64_view[:-8][starts] * np.uint64(0x9E3779B97F4A7C15)
    return ((first_half ^ first_half >> 29) + uint64_view[8:][starts]) * np.uint64(
        0xBF58476D1CE4E5B9
    )


def _find_minimisers(
    data: np.ndarray, length: int, is_common: np.ndarray
) -> np.ndarray:
    """Return the position of the lowest-ranked prefix in each window of ``data``, taking the leftmost on ties."""
    hashes = hash_prefixes(data)
    covered = PREFIX_BYTES
    penalties = (
        is_common.take((hashes >> 32).view(np.int64) & len(is_common) - 1).astype(
            np.uint64
        )
        << 63
    )
    ranks = (
        penalties
        | hashes >> 1 & ~_POSITION_MASK
        | np.arange(len(hashes), dtype=np.uint64)
    )
    while step := min(covered - PREFIX_BYTES + 1, length - covered):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    return (ranks & _POSITION_MASK).view(np.int64)


def select_suffixes(
    data: np.ndarray, bounds: np.ndarray, length: int, is_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select suffixes covering every window within a text's ``bounds``; return positions, prefix hashes and keys.

    A prefix flagged in the ``is_common`` hash table is selected only if the window has no alternative. This avoids
    skew: the many distinct windows at the edge of a frequent passage would otherwise all share one prefix.
    """
    chunk_starts = range(0, len(data) - length + 1, _WINDOWS_IN_CACHE)
    size = _WINDOWS_IN_CACHE + length - 1
    minimisers = np.concatenate(
        [
            i + _find_minimisers(data[i : i + size], length, is_common)
            for i in chunk_starts
        ]
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[
        expand_ranges(np.maximum(bounds[:-1], bounds[1:] - length + 1), bounds[1:])[1]
    ] = False
    minimisers[~in_bounds[: len(minimisers)]] = -1
    run_bounds = np.flatnonzero(np.diff(minimisers, prepend=-1, append=-1))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    first, last = first[minimisers[first] >= 0], last[minimisers[first] >= 0]
    starts = minimisers[first]
    offsets = np.c_[starts - last, starts - first].astype(np.uint8)
    return (
        starts,
        hash_prefixes(data, starts),
        _build_suffix_keys(data, starts, offsets, length),
    )


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value in each row's group."""
    group_mins = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, np.ascontiguousarray(values))
    return group_mins[group_ids]


def deduplicate_suffixes(
    suffixes: Suffixes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate suffixes by key, keeping the one in the document with the smallest id.

    Returns the indices of the retained rows, the indices of rows that duplicate an earlier document, and the matches
    for those duplicates. Sets ``recurs`` in place on retained rows that have duplicates within their own text.
    """
    group_ids = factorize_rows(suffixes.keys)
    locations = suffixes.places
    rows = np.arange(len(suffixes))
    source_ids = _min_per_group(locations["doc_id"], group_ids)
    is_later_doc = locations["doc_id"] > source_ids
    first_rows = _min_per_group(np.where(is_later_doc, len(rows), rows), group_ids)
    is_self_repeat = (
        ~is_later_doc
        & (first_rows != rows)
        & (locations["checksum"] == locations["checksum"][first_rows])
    )
    locations["recurs"][first_rows[is_self_repeat]] = True
    dupes = suffixes.take(rows[is_later_doc])
    return (
        rows[~is_later_doc & ~is_self_repeat],
        rows[is_later_doc],
        dupes.matches(source_ids[is_later_doc], *dupes.reach()),
    )


def _collision_mask(group_ids: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has multiple members, at least one of them new."""
    return ((np.bincount(group_ids) > 1) & (np.bincount(group_ids, is_new) > 0))[
        group_ids
    ]


def _find_partial_matches(suffixes: Suffixes, is_new: np.ndarray) -> np.ndarray:
    """Find matches for new suffixes that share only some of their windows with earlier documents."""
    length = suffixes.length
    lookback = suffixes.length - PREFIX_BYTES
    context = suffixes.around()
    # Prefilter on each side of the prefix: a shared window has at least half of its remaining bytes on one side.
    half = (lookback + 1) // 2
    side_keys = (
        context[:, lookback - half : length],
        context[:, lookback : length + half],
    )
    rows = np.flatnonzero(
        np.logical_or(
            *(_collision_mask(factorize_rows(keys), is_new) for keys in side_keys)
        )
    )

    min_offsets, max_offsets = suffixes.reach()
    suffix_idx, offsets = expand_ranges(min_offsets[rows], max_offsets[rows] + 1)
    suffix_idx = rows[suffix_idx]
    windows = sliding_window_view(context, length, axis=1)[
        suffix_idx, lookback - offsets
    ]
    doc_ids = suffixes.places["doc_id"][suffix_idx]
    source_ids = _min_per_group(doc_ids, factorize_rows(windows))
    match_idx = np.flatnonzero((doc_ids > source_ids) & is_new[suffix_idx])
    run_bounds = np.flatnonzero(np.diff(suffix_idx[match_idx], prepend=-1, append=-1))
    first = match_idx[run_bounds[:-1]]
    last = match_idx[run_bounds[1:] - 1]
    return suffixes.take(suffix_idx[first]).matches(
        source_ids[first], offsets[first], offsets[last]
    )


def merge_scan(
    batch: Suffixes, levels: Sequence[Suffixes], n_merged: int
) -> tuple[Suffixes, np.ndarray]:
    """Sort a new ``batch``, merge it with the sorted ``levels``, and compare adjacent suffixes with equal prefixes.

    Returns a suffix array of the deduplicated batch merged with the last ``n_merged`` levels, and the batch's
    matches against documents with a smaller id, either in a level or in the batch itself.
    """
    merged = Suffixes.chain([*levels, batch.take(batch.order())])
    order = merged.order()
    batch_start = len(merged) - len(batch)

    prefixes = (
        np.ascontiguousarray(merged.keys[:, :PREFIX_BYTES])
        .view("<u8")
        .take(order, axis=0)
    )
    prefix_changed = prefixes != np.roll(prefixes, 1, axis=0)
    rows = order[
        _collision_mask(
            np.cumsum(prefix_changed[:, 0] | prefix_changed[:, 1]), order >= batch_start
        )
    ]
    candidates = merged.take(rows)
    distinct_idx, _, full_matches = deduplicate_suffixes(candidates)
    partial_matches = _find_partial_matches(
        candidates.take(distinct_idx), rows[distinct_idx] >= batch_start
    )

    keep_mask = np.arange(len(merged)) >= sum(
        map(len, levels[: len(levels) - n_merged])
    )
    keep_mask[np.delete(rows, distinct_idx)] = False
    return merged.take(order[keep_mask[order]]), np.concatenate(
        [full_matches, partial_matches]
    )
