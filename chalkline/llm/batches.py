"""Helpers for processing Arrow record batches on executors."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2**20

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Words up to this length use a vectorized hash, 8 bytes at a time; longer ones are hashed singly.
_SHORT_WORD_BYTES = 32


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices with about 1 MiB of `text` each."""
    for batch in filter(len, batches):
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def to_utf8_texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the `text` column as UTF-8 bytes, replacing nulls with empty values."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split `text` on ASCII whitespace and yield the words in chunks of about 1 MiB."""
    return (text[start:stop].split() for start, stop in _iter_chunk_bounds(text))


def word_hashes(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return an array of 64-bit word hashes for each text, splitting on ASCII whitespace."""
    joined_text = b" ".join([*texts, b""])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    hashes = [np.empty(0, np.uint64)]
    cumulative_word_counts = np.zeros(len(texts), np.int64)
    for start, stop in _iter_chunk_bounds(joined_text):
        word_starts, chunk_hashes = _hash_chunk_words(joined_text[start:stop])
        cumulative_word_counts += np.searchsorted(word_starts, text_ends - start)
        hashes.append(chunk_hashes)
    return np.split(np.concatenate(hashes), cumulative_word_counts)[:-1]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return (row indices, words), preserving order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return word_lists.value_parent_indices().filter(is_word).to_numpy(), words.filter(
        is_word
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _iter_chunk_bounds(text: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + SLICE_BYTES)
        stop = whitespace_match.start() if whitespace_match else len(text)
        yield start, stop
        start = stop


def _hash_chunk_words(chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word in `chunk`."""
    padded = chunk + b" " * 8
    in_word = np.frombuffer(padded.translate(_IS_WORD_BYTE), bool)
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    blocks = np.ndarray(len(chunk), "<u8", padded, strides=(1,))

    def mix_block(
        state: np.ndarray, offset: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        # XOR in up to 8 bytes of each word, then apply the SplitMix64 finalizer.
        state = state ^ blocks[offset] & _LOW_BYTE_MASKS.take(
            stop - offset, mode="clip"
        )
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        return state ^ state >> 31

    lengths = stops - starts
    hashes = mix_block(
        lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), starts, stops
    )
    pending = np.flatnonzero(lengths > 8)
    for bytes_hashed in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + bytes_hashed, stops[pending]
        )
        pending = pending[lengths[pending] > bytes_hashed + 8]
    for word_index in pending:
        hashes[word_index] = xxh3_64_intdigest(
            chunk[starts[word_index] : stops[word_index]]
        )
    return starts, hashes
