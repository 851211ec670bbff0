"""Exact word, symbol and repetition counts over full texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkline.llm.batches import split_words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letterless_words",
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` of each text; all are 0 for a null text.

    Words are split on ASCII whitespace, and word_chars counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. A word is repeated if
    it is part of a window of `WINDOW_WORDS` words that occurs more than once in the text.
    """
    word_rows, words = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    line_rows, lines = _split_lines(texts)
    _, first_lines = np.unique(
        _dictionary_encode_pairs(line_rows, _dictionary_encode(lines)),
        return_index=True,
    )

    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    n_symbols = pc.count_substring_regex(texts, f"[{SYMBOLS}]").fill_null(0)
    return {
        "n_words": count_per_text(word_rows),
        "word_chars": count_per_text(
            word_rows, pc.utf8_length(vocabulary).to_numpy()[codes]
        ),
        "n_symbols": n_symbols.to_numpy().astype(np.int64),
        "n_dup_lines": count_per_text(line_rows)
        - count_per_text(line_rows[first_lines]),
        "n_repeat_words": count_per_text(
            word_rows[_mark_repeated_words(_dictionary_encode_pairs(word_rows, codes))]
        ),
        "n_lines": count_per_text(line_rows),
        "n_letterless_words": count_per_text(word_rows[~has_letter[codes]]),
    }


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    return lines_per_text.value_parent_indices().filter(
        has_word
    ).to_numpy(), lines.filter(has_word)


def _mark_repeated_words(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated windows. Different texts must not share word ids."""
    # Prefix doubling: two n-grams are equal if both halves are, so assign ids at doubling lengths.
    ngram_ids, length = word_ids, 1
    while length < WINDOW_WORDS:
        step = min(length, WINDOW_WORDS - length)
        ngram_ids = _dictionary_encode_pairs(ngram_ids[:-step], ngram_ids[step:])
        length = length + step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy()


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(left.astype(np.int64) << 32 | right)
