"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Long texts are hashed in chunks of this many characters to bound memory usage.
_CHUNK_SIZE = 2**18


class SparseCounts(NamedTuple):
    """A sparse text-by-bucket count matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of the lengths in `orders` into 2**`bits` buckets.

    N-grams never span words, but may include the spaces on either side of one. Texts are
    lower-cased, and control characters are treated as spaces.
    """

    orders: tuple[int, ...]
    bits: int

    @property
    def n_buckets(self) -> int:
        return 2**self.bits

    def count(self, texts: Iterable[str | None]) -> SparseCounts:
        """Count all n-grams in one or more texts, untruncated. Null and empty texts have none."""
        buckets, counts = zip(*map(self._count_text, texts), strict=True)
        rows = np.repeat(
            np.arange(len(buckets)), [len(text_buckets) for text_buckets in buckets]
        )
        return SparseCounts(rows, np.concatenate(buckets), np.concatenate(counts))

    def _count_text(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        overlap = max(self.orders) - 1
        padded = f"{' ' * overlap}{text.lower()} "
        if len(padded) <= _CHUNK_SIZE:
            return np.unique(self._hash(padded), return_counts=True)
        counts = np.zeros(self.n_buckets, np.int64)
        for start in range(overlap, len(padded), _CHUNK_SIZE):
            np.add.at(
                counts, self._hash(padded[start - overlap : start + _CHUNK_SIZE]), 1
            )
        buckets = np.flatnonzero(counts).astype(np.uint32)
        return buckets, counts[buckets]

    def _hash(self, chunk: str) -> np.ndarray:
        """Return the buckets of the n-grams that end after the chunk's leading overlap."""
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
        )
        max_order = max(self.orders)
        state = np.uint32(0)
        buckets = []
        is_within_word = np.ones(len(code_points) - max_order + 1, bool)
        for order in range(1, max_order + 1):
            first_chars = code_points[max_order - order : len(code_points) - order + 1]
            state = ((state ^ (state >> 15)) + first_chars) * _HASH_MULTIPLIER
            if order in self.orders:
                buckets.append(state[is_within_word] >> (32 - self.bits))
            if order > 1:
                is_within_word &= first_chars != ord(" ")
        return np.concatenate(buckets)
