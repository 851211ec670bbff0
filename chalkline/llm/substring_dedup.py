"""Exact substring deduplication using fixed-block anchors.

Every text is split into non-overlapping blocks of half a window, so each window contains one whole
block. These anchors are probed with the block-sized n-gram at every position, and duplicates can
only occur around a hit. There, each window's hash selects one earlier occurrence to compare it
with. That occurrence's words are fetched, and the match is extended for as long as the words are
equal. Hashes therefore only generate candidates; exact comparison determines what is removed.

Each occurrence is compared only with the previous one, avoiding an all-pairs comparison. A bundle
of documents pairs its own occurrences locally, so even a very frequent passage sends only one
record per bundle to its reducer.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from chalkline.llm.batches import (
    to_list_array,
    concat_ranges,
    split_words,
    to_utf8_texts,
    word_hashes,
)
from chalkline.llm.parcels import (
    AddressedRecords,
    apply_per_address,
    bundle_documents,
    map_and_shuffle,
    unpack_bundle,
    partition_by_address,
    map_to_parcels,
    unpack_parcels,
)
from chalkline.operators.frames import project, union_by_name

# Part of each hash selects the reducer address, so records store only the remaining bits.
_PROBES_SCHEMA = pa.schema({"probe": pa.uint32(), "bundle": pa.int32()})
_HITS_SCHEMA = pa.schema({"key": pa.uint64()})
_WINDOWS_SCHEMA = pa.schema(
    {
        "hash": pa.uint64(),
        "doc_id": pa.int64(),
        "bundle": pa.int32(),
        "start": pa.int32(),
    }
)
_PAIRS_SCHEMA = pa.schema(
    {"bundle": pa.int32(), "start": pa.int32(), "earlier_start": pa.int32()}
)
_EXCERPTS_SCHEMA = pa.schema({"start": pa.int32(), "words": pa.string()})

# A probe's two lowest bits flag whether the n-gram is an anchor and whether it recurs in its bundle.
_IS_ANCHOR, _RECURS, _FLAGS = 1, 2, 3

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, kept_text string,
    removed_spans array<struct<start:bigint,length:bigint>>"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bundle_bytes: int = 2**23
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means in a
    document with a smaller id, or at a lower offset in the same document. Returns per row: doc_id,
    n_words, n_removed, kept_text (the remaining words, joined by spaces) and removed_spans (the
    zero-based start and length, in words, of each maximal removed span).

    A null text has no words. Null ids sort last, and rows that share an id are ordered arbitrarily,
    so one of several duplicate rows keeps its text. Other columns are ignored, and empty input
    returns no rows. Task memory is about 20 times the larger of `bundle_bytes` and the longest text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    bundles, n_bundles = bundle_documents(docs, bundle_bytes)
    n_reducers = math.ceil(n_bundles / 2)

    def wrap_method(method: Callable) -> Callable:
        return lambda bundle_id, parcels, *args: method(
            _Bundle(bundle_id, parcels, window, n_reducers), *args
        )

    # Probes and windows far outnumber other records, so their threshold for a relay stage is higher.
    shuffle_options = {"n_addresses": n_reducers, "bulk": 8}
    probes = map_and_shuffle(wrap_method(_Bundle.probes), bundles, **shuffle_options)
    hits = map_and_shuffle(_match_anchors, probes, n_addresses=n_bundles)
    windows = map_and_shuffle(
        wrap_method(_Bundle.first_windows), bundles, hits, **shuffle_options
    )
    pairs = map_to_parcels(_pair_windows, windows, n_addresses=n_bundles)
    candidates = partition_by_address(
        union_by_name(
            [project(hits, "*", is_hit="true"), project(pairs, "*", is_hit="false")]
        )
    )
    excerpts = map_and_shuffle(
        wrap_method(_Bundle.quote), bundles, candidates, n_addresses=n_bundles
    )
    return apply_per_address(
        wrap_method(_Bundle.cut), bundles, excerpts, returns=_RESULT_SCHEMA
    )


class _Bundle:
    """A bundle's documents as a single word sequence, in document order."""

    def __init__(
        self, bundle_id: int, parcels: pa.Table, window: int, n_addresses: int
    ) -> None:
        self._number = np.int32(bundle_id)
        self._window = window
        self._n_addresses = n_addresses
        self._block = (window + 1) // 2
        self._docs = unpack_bundle(parcels)

    @cached_property
    def _hashes(self) -> list[np.ndarray]:
        return word_hashes(to_utf8_texts(self._docs))

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(words) for words in self._hashes])

    @cached_property
    def _ends(self) -> np.ndarray:
        return np.cumsum(self._lengths)

    def probes(self) -> AddressedRecords:
        """Emit one probe per distinct block-sized n-gram, with its anchor and recurrence flags."""
        starts, keys = self._block_keys()
        offsets_in_doc = starts - np.repeat(
            self._ends - self._lengths, self._fitting(self._block)
        )
        flagged = np.sort(keys | (offsets_in_doc % self._block == 0))
        # An anchor sorts last among probes with the same key.
        run_ends = np.flatnonzero(_mark_run_ends(flagged >> 2))
        flagged = flagged[run_ends] | (np.diff(run_ends, prepend=-1) > 1) * np.uint64(
            _RECURS
        )
        records = [flagged.astype(np.uint32), np.full(len(flagged), self._number)]
        return pa.table(records, schema=_PROBES_SCHEMA), flagged >> 32

    def first_windows(self, hits: pa.Table) -> AddressedRecords:
        """Emit the first occurrence of each distinct window around the hits."""
        starts, hashes = self._windows_around(hits)
        duplicates, _ = _find_previous_occurrences(hashes)
        starts = np.delete(starts, duplicates)
        hashes = np.delete(hashes, duplicates)
        doc_ids = self._docs["doc_id"].take(
            np.searchsorted(self._ends, starts, "right")
        )
        records = [hashes, doc_ids, np.full(len(starts), self._number), starts]
        addresses = self._address(self._rolling_hash(self._window, seed=2)[starts])
        return pa.table(records, schema=_WINDOWS_SCHEMA), addresses

    def quote(self, candidates: pa.Table) -> AddressedRecords:
        """Emit the excerpts needed to verify later occurrences in this or another bundle.

        Windows that are consecutive in both occurrences are merged into one excerpt.
        """
        starts, hashes = self._windows_around(candidates.filter(candidates["is_hit"]))
        later, earlier = _find_previous_occurrences(hashes)
        local_bundle_ids = np.full(len(later), self._number)
        local_pairs = pa.table(
            [local_bundle_ids, starts[later], starts[earlier]], schema=_PAIRS_SCHEMA
        )
        remote_pairs = unpack_parcels(
            candidates.filter(pc.invert(candidates["is_hit"])), _PAIRS_SCHEMA
        )
        pairs = pa.concat_tables([local_pairs, remote_pairs]).sort_by(
            [(n, "ascending") for n in _PAIRS_SCHEMA.names]
        )
        bundle_ids, later, earlier = (column.to_numpy() for column in pairs.columns)
        indices = np.arange(len(pairs))
        is_last = (
            _mark_run_ends(bundle_ids)
            | _mark_run_ends(later - indices)
            | _mark_run_ends(earlier - indices)
        )
        n_windows = np.diff(indices[is_last], prepend=-1)
        run_starts = indices[is_last] - n_windows + 1
        lengths = n_windows + self._window - 1
        _, words = self._words()
        excerpts = _join_words(
            lengths, words.take(concat_ranges(earlier[run_starts], lengths))
        )
        return (
            pa.table([later[run_starts], excerpts], schema=_EXCERPTS_SCHEMA),
            bundle_ids[run_starts],
        )

    def cut(self, excerpts: pa.Table) -> pa.Table:
        """Remove candidate spans that match their earlier excerpts; return one row per document."""
        row_indices, words = self._words()
        removed = _mark_maximal_repeats(
            words, unpack_parcels(excerpts, _EXCERPTS_SCHEMA), self._window
        )
        n_words = np.bincount(row_indices, minlength=len(self._docs))
        n_removed = np.bincount(row_indices[removed], minlength=len(self._docs))
        removed_per_doc = np.split(removed, np.cumsum(n_words)[:-1])
        return pa.table(
            {
                "doc_id": self._docs["doc_id"],
                "n_words": n_words,
                "n_removed": n_removed,
                "kept_text": _join_words(n_words - n_removed, words.filter(~removed)),
                "removed_spans": pa.array(map(_spans, removed_per_doc), _SPANS_TYPE),
            }
        )

    def _words(self) -> tuple[np.ndarray, pa.Array]:
        return split_words(self._docs["text"].combine_chunks())

    def _windows_around(self, hits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each window whose anchor could be one of the hits."""
        starts, keys = self._block_keys()
        is_hit = pc.is_in(keys, unpack_parcels(hits, _HITS_SCHEMA)["key"]).to_numpy(
            zero_copy_only=False
        )
        # A window's first whole block starts at one of its first `block` words.
        near_hit = self._covered(starts[is_hit] - self._block + 1, self._block)
        starts = self._starts(self._window)
        starts = starts[near_hit[starts]].astype(np.int32)
        return starts, self._rolling_hash(self._window, seed=1)[starts]

    def _fitting(self, length: int) -> np.ndarray:
        return np.maximum(self._lengths - length + 1, 0)

    def _starts(self, length: int) -> np.ndarray:
        """Return the start of every n-gram of `length` words that lies within one document."""
        return concat_ranges(self._ends - self._lengths, self._fitting(length))

    def _rolling_hash(self, length: int, seed: int) -> np.ndarray:
        """Hash each n-gram of `length` words as a random linear combination of its word hashes."""
        words = np.concatenate(self._hashes)
        hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
        for offset in range(length):
            factor = np.uint64(xxh3_64_intdigest(str(offset).encode(), seed) | 1)
            hashes += factor * words[offset : offset + len(hashes)]
        return hashes

    def _block_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key (address plus probe without flags) of each block-sized n-gram."""
        starts = self._starts(self._block)
        hashes = self._rolling_hash(self._block, seed=0)[starts]
        return starts, self._address(hashes) << 32 | hashes & (0xFFFFFFFF ^ _FLAGS)

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self._n_addresses) >> 32

    def _covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the positions in [start, start + length) for any of `starts`."""
        span_ends = np.zeros(self._ends[-1], np.int64)
        np.maximum.at(span_ends, np.maximum(starts, 0), starts + length)
        return np.maximum.accumulate(span_ends) > np.arange(len(span_ends))


def _match_anchors(address: int, parcels: pa.Table) -> AddressedRecords:
    """Send each bundle the keys of its n-grams that are an anchor anywhere and occur repeatedly."""
    records = unpack_parcels(parcels, _PROBES_SCHEMA)
    probes = records["probe"].to_numpy()
    sorted_probes = np.sort(probes)
    run_ends = np.flatnonzero(_mark_run_ends(sorted_probes >> 2))
    bundle_counts = np.diff(run_ends, prepend=-1)
    flags = np.bitwise_or.reduceat(sorted_probes, run_ends - bundle_counts + 1)
    is_hit = (flags & _IS_ANCHOR > 0) & ((flags & _RECURS > 0) | (bundle_counts > 1))
    hit_indices = np.flatnonzero(pc.is_in(probes >> 2, pa.array(flags[is_hit] >> 2)))
    keys = np.uint64(address << 32) | probes[hit_indices] >> 2 << 2
    return (
        pa.table([keys], schema=_HITS_SCHEMA),
        records["bundle"].to_numpy()[hit_indices],
    )


def _pair_windows(address: int, parcels: pa.Table) -> AddressedRecords:
    """Pair each window with the next one of equal hash, and send the pair to the earlier's bundle."""
    windows = unpack_parcels(parcels, _WINDOWS_SCHEMA).sort_by(
        [("doc_id", "ascending"), ("bundle", "ascending")]
    )
    later, earlier = map(
        windows.take, _find_previous_occurrences(windows["hash"].to_numpy())
    )
    pairs = pa.table(
        [later["bundle"], later["start"], earlier["start"]], schema=_PAIRS_SCHEMA
    )
    return pairs, earlier["bundle"].to_numpy()


def _mark_maximal_repeats(
    words: pa.Array, excerpts: pa.Table, window: int
) -> np.ndarray:
    """Return a mask of the runs of at least `window` words that exactly match their excerpt."""
    excerpt_words = pc.split_pattern(excerpts["words"].combine_chunks(), " ")
    positions = concat_ranges(
        excerpts["start"].to_numpy(), excerpt_words.value_lengths().to_numpy()
    )
    is_equal = pc.equal(words.take(positions), excerpt_words.flatten()).to_numpy(
        zero_copy_only=False
    )
    run_ids = (np.cumsum(~is_equal) + excerpt_words.value_parent_indices().to_numpy())[
        is_equal
    ]
    removed = np.zeros(len(words), bool)
    removed[positions[is_equal][np.bincount(run_ids)[run_ids] >= window]] = True
    return removed


def _mark_run_ends(values: np.ndarray) -> np.ndarray:
    is_run_end = np.ones(len(values), bool)
    is_run_end[:-1] = values[1:] != values[:-1]
    return is_run_end


def _find_previous_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of duplicate hashes and the previous occurrence of each."""
    order = np.argsort(hashes, kind="stable")
    predecessors = np.flatnonzero(~_mark_run_ends(hashes[order]))
    previous = np.full(len(hashes), -1)
    previous[order[predecessors + 1]] = order[predecessors]
    return np.flatnonzero(previous >= 0), previous[previous >= 0]


def _join_words(lengths: np.ndarray, words: pa.Array) -> pa.Array:
    return pc.binary_join(to_list_array(lengths, words), " ")


def _spans(removed: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [(start, stop - start) for start, stop in boundaries.tolist()]
