"""Tokenization of words too long for a single lattice, using overlapping chunks.

Chunk boundaries (seams) fall at fixed character intervals. Only a few pieces can cover a boundary,
so a chunk is generated from each such piece at one boundary to each at the next. Chunks are
segmented like ordinary words, then linked into a path that carries the boundary token from one
chunk to the next. A byte-pair token sequence is a word's encoding if and only if every adjacent
pair is the encoding of its own text, so exactly one path is consistent at every boundary. For a
unigram model, the highest-scoring path is chosen.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

# Characters between chunk boundaries, limited because the lattice fold takes quadratic time.
MAX_WORD_CHARS = 256


class _Path(NamedTuple):
    """Partial encoding: previous path `before`, this chunk's `ids` and boundary token `at_seam`."""

    score: float
    before: "_Path | None"
    ids: np.ndarray
    at_seam: np.ndarray


@dataclass(frozen=True)
class LongWordStitcher:
    """Splits long words into chunks and merges the chunks' tokens into the full encoding."""

    pieces: frozenset[str]
    longest: int
    chars_of_token: np.ndarray
    score_of_token: np.ndarray
    is_byte_pair: bool

    def parts(self, word: str) -> set[str]:
        """Return every chunk of `word` that `stitch` may look up."""
        return {
            word[a:b]
            for starts, ends in self._bounds(word)
            for a, b in product(starts, ends)
        }

    def stitch(self, word: str, encode: Callable[[str], np.ndarray]) -> np.ndarray:
        """Return the word's token ids, using `encode` to get the ids of each chunk from `parts`."""
        empty_ids = np.empty(0, np.int32)
        paths = {(0, 0): _Path(0.0, None, empty_ids, empty_ids)}
        for starts, ends in self._bounds(word):
            next_paths: dict[tuple[int, int], _Path] = {}
            for ((start, _), path), end in product(paths.items(), ends):
                if start in starts and (
                    extended := self._extend(path, encode(word[start:end]))
                ):
                    span = end - int(self.chars_of_token[extended.at_seam[0]]), end
                    if (
                        span not in next_paths
                        or extended.score > next_paths[span].score
                    ):
                        next_paths[span] = extended
            paths = next_paths
        path = max(paths.values(), key=lambda path: path.score)
        reversed_chunks = [path.at_seam]
        while path:
            reversed_chunks.append(path.ids)
            path = path.before
        return np.concatenate(reversed_chunks[::-1])

    def _extend(self, path: _Path, ids: np.ndarray) -> _Path | None:
        if self.is_byte_pair and len(path.at_seam) and ids[0] != path.at_seam[0]:
            return None
        # A character encoded as several byte tokens counts as one token here.
        last_start = np.flatnonzero(self.chars_of_token[ids])[-1]
        score_delta = (
            self.score_of_token[ids].sum() - self.score_of_token[path.at_seam].sum()
        )
        return _Path(path.score + score_delta, path, ids[:last_start], ids[last_start:])

    def _bounds(self, word: str) -> Iterator[tuple[list[int], list[int]]]:
        """Yield candidate chunk start and end offsets for each interval between boundaries."""
        starts = [0]
        for boundary in range(MAX_WORD_CHARS, len(word) - self.longest, MAX_WORD_CHARS):
            covering_spans = [
                (start, end)
                for start in range(boundary - self.longest + 1, boundary + 1)
                for end in range(boundary + 1, start + self.longest + 1)
                if end == start + 1 or word[start:end] in self.pieces
            ]
            next_starts, ends = (
                sorted(set(side)) for side in zip(*covering_spans, strict=True)
            )
            yield starts, ends
            starts = next_starts
        yield starts, [len(word)]
