"""TF-IDF vectorization of texts as overlapping passages of hashed terms.

A text is split into 16-word blocks, and a passage is two consecutive blocks. Terms are deduplicated
within each block, so that a heavily repeated word cannot dominate the vector.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.batches import to_list_array, slice_batches, word_hashes
from chalkline.operators.frames import aggregate

BLOCK_WORDS = 16
N_TERMS = 2**20
# Sentinel for unused positions. Arrays indexed by term have an extra entry for it.
PADDING_TERM = N_TERMS

# Pseudocount added to the number of blocks, so that words in a tiny corpus still count as rare.
_PRIOR_BLOCKS = 1000
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def hash_normalized_words(texts: Iterable[str | None]) -> list[np.ndarray]:
    """Return case-insensitive hashes of the alphanumeric words in each text."""
    return word_hashes([_normalize_text(text or "") for text in texts])


def hashes_to_terms(words: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id."""
    return (words & (N_TERMS - 1)).astype(np.int32)


def compute_surprisals(words: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert each word's IDF to the negative log probability of it occurring at a position."""
    return idf[hashes_to_terms(words)].astype(float) - 1 + np.log(BLOCK_WORDS)


def _normalize_text(text: str) -> bytes:
    folded = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_PUNCTUATION.sub(" ", text.casefold())
    )
    return folded.encode().translate(_PUNCTUATION_TO_SPACES)


class TextBlocks:
    """Fixed-size blocks of several texts, built from the output of `hash_normalized_words`.

    `terms` has one row of distinct terms per block. `texts` and `numbers` give each block's text
    index and position in that text. `is_continued` is true if the next block is from the same text.
    """

    def __init__(self, words: Sequence[np.ndarray]) -> None:
        block_counts = np.array(
            [-(-len(text) // BLOCK_WORDS) for text in words], np.int64
        )
        block_offsets = np.cumsum(block_counts) - block_counts
        terms = np.full(block_counts.sum() * BLOCK_WORDS, PADDING_TERM, np.int32)
        for start, text in zip(block_offsets * BLOCK_WORDS, words, strict=True):
            terms[start : start + len(text)] = hashes_to_terms(text)
        self.terms = np.sort(terms.reshape(-1, BLOCK_WORDS))
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = PADDING_TERM
        self.texts = np.repeat(np.arange(len(words)), block_counts)
        self.numbers = np.arange(len(self.texts)) - block_offsets[self.texts]
        self.is_continued = self.numbers < block_counts[self.texts] - 1

    def passages(self) -> np.ndarray:
        """Return a row of sorted terms for the passage starting at each block."""
        next_blocks = np.roll(self.terms, -1, axis=0)
        next_blocks[~self.is_continued] = PADDING_TERM
        return np.sort(np.hstack([self.terms, next_blocks]))


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all blocks in the corpus, and the number of blocks."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_TERMS + 1, np.int64)
        n_blocks = 0
        for batch in slice_batches(batches):
            terms = TextBlocks(hash_normalized_words(batch["text"].to_pylist())).terms
            np.add.at(totals, terms.ravel(), 1)
            n_blocks += len(terms)
        totals[PADDING_TERM] = n_blocks
        seen_terms = np.flatnonzero(totals)
        yield pa.record_batch({"term": seen_terms, "n": totals[seen_terms]})

    partial_counts = docs.select("text").mapInArrow(
        count_terms, "term bigint, n bigint"
    )
    counts = aggregate(partial_counts, ["term"], n="sum(n)").toArrow()
    frequencies = np.zeros(N_TERMS + 1)
    frequencies[counts["term"].to_numpy()] = counts["n"].to_numpy()
    idf = 1 + np.log(
        (_PRIOR_BLOCKS + frequencies[PADDING_TERM]) / (1 + frequencies),
        dtype=np.float32,
    )
    idf[PADDING_TERM] = 0
    return idf, int(frequencies[PADDING_TERM])


def build_tfidf_vectors(
    passages: Sequence[np.ndarray], idf: np.ndarray, column_of: np.ndarray
) -> pa.RecordBatch:
    """Build L2-normalized TF-IDF vectors as (columns, values), then drop terms with no column."""
    columns = [np.empty(0, np.int32)]
    values = [np.empty(0, np.float32)]
    for passage in passages:
        terms, counts = np.unique(passage, return_counts=True)
        weights = counts * idf[terms]
        has_column = column_of[terms] >= 0
        columns.append(column_of[terms[has_column]])
        values.append(
            (weights / np.linalg.norm(weights))[has_column].astype(np.float32)
        )
    lengths = [len(row) for row in columns[1:]]
    list_arrays = [
        to_list_array(lengths, np.concatenate(rows)) for rows in (columns, values)
    ]
    return pa.record_batch(list_arrays, ["columns", "values"])
