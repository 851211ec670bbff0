"""Detect benchmark contamination in documents, including paraphrased or reordered items.

Each document passage is projected into a latent space and compared with benchmark excerpts by
cosine similarity. Candidates are then verified at the word level against the full item, using
common subsequences and the presence of the item's answer. Documents are never shuffled, and the
number of scans is independent of the benchmark size.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, size

from chalkline.functions.expressions import double
from chalkline.llm.alignment import find_local_alignments, compute_evidence_threshold
from chalkline.llm.batches import slice_batches
from chalkline.llm.corpus import TEXT_HASH, select_id_and_text
from chalkline.llm.latent_index import LatentIndex, fit_index, find_similar_passages
from chalkline.llm.passages import (
    BLOCK_WORDS,
    TextBlocks,
    compute_idf,
    hash_normalized_words,
    compute_surprisals,
)
from chalkline.operators.frames import aggregate, project

log = logging.getLogger(__name__)

# Items are indexed as evenly sized excerpts of at most this many words, but verified in full.
EXCERPT_WORDS = 64

_LEAKS_DDL = (
    "array<struct<item_id:bigint,cosine:double,overlap:double,has_answer:boolean>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        cosine=pa.float64(),
        overlap=pa.float64(),
        has_answer=pa.bool_(),
    )
)


@dataclass(frozen=True)
class LeakSearchSettings:
    """Leak detection thresholds and search sizing parameters.

    The same rule applies to items of any length. Overlap is the fraction of the item's weight
    covered by local alignments that reach `min_evidence` (see `alignment`). A text leaks the item
    if the overlap reaches `min_overlap` (`min_overlap_with_answer` if it contains the answer
    verbatim), or if one alignment has at least `quotation_words` words. Items without an answer use
    their last `answer_words` words instead.

    A passage is a candidate if its similarity reaches `min_cosine`; each passage probes the nearest
    `probed_share` of the clusters. The latent space has `rank` dimensions over the benchmark's
    terms and the corpus's `common_terms`. It is fitted on the benchmark and on a corpus sample of
    about `sample_passages`, with both given equal total weight. The IDF and the search cover all
    passages.

    The index is broadcast. It takes roughly ten times the benchmark's size, plus at most 512 MB for
    the terms, so benchmarks larger than `max_benchmark_bytes` are rejected.
    """

    min_evidence: float = 16.0
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    quotation_words: int = 50
    answer_words: int = 5
    min_cosine: float = 0.25
    probed_share: float = 1 / 3
    rank: int = 128
    common_terms: int = 2048
    sample_passages: int = 20_000
    max_benchmark_bytes: int = 2**27


class BenchmarkItem(NamedTuple):
    """A benchmark item and its answer, as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


class LeakDetector:
    """An index of `benchmark` (item_id, text and, optionally, answer) for searching `docs`.

    `unjudged` lists the ids of items that are undetectable even in a verbatim copy, because their
    words are few and common enough to match by chance. This includes null and empty items.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        settings: LeakSearchSettings = LeakSearchSettings(),
    ) -> None:
        self._settings, self._shared = settings, None
        all_items = _read_items(benchmark, settings)
        docs = select_id_and_text(docs)
        idf, n_passages = compute_idf(docs)
        items, self.unjudged = [], []
        for item in all_items:
            if verify_leak(item, item.words, idf, settings):
                items.append(item)
            else:
                self.unjudged.append(item.item_id)
        if self.unjudged:
            log.warning(
                "%d benchmark items cannot be told from chance", len(self.unjudged)
            )
        if not items:
            return

        sample_fraction = min(settings.sample_passages / max(n_passages, 1), 1)
        sample = docs.filter(
            f"pmod(xxhash64(doc_id, text), {2**53}) < {double(sample_fraction * 2**53)}"
        )
        excerpt_counts = [math.ceil(len(item.words) / EXCERPT_WORDS) for item in items]
        excerpts_per_item = (
            np.array_split(item.words, n)
            for item, n in zip(items, excerpt_counts, strict=True)
        )
        excerpts = [
            excerpt for item_excerpts in excerpts_per_item for excerpt in item_excerpts
        ]
        index_params = settings.rank, settings.common_terms
        index = fit_index(
            excerpts, sample, sample_fraction * n_passages, idf, *index_params
        )
        excerpt_to_item = np.repeat(np.arange(len(items)), excerpt_counts).tolist()
        payload = tuple(index), excerpt_to_item, list(map(tuple, items))
        self._shared = docs.sparkSession.sparkContext.broadcast(payload)

    def leaks(self, text: Column) -> Column:
        """Return an array of (item_id, cosine, overlap, has_answer) for items leaked in `text`."""
        broadcast_index = self._shared
        settings = self._settings
        if broadcast_index is None:
            return array().cast(_LEAKS_DDL)

        @arrow_udf(_LEAKS_DDL)
        def detect_leaks(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index_arrays, excerpt_to_item, items = broadcast_index.value
            for texts in text_batches:
                results = []
                for batch in slice_batches([pa.record_batch({"text": texts})]):
                    words = hash_normalized_words(batch["text"].to_pylist())
                    results += _find_leaks_in_texts(
                        words,
                        LatentIndex(*index_arrays),
                        excerpt_to_item,
                        items,
                        settings,
                    )
                yield pa.array(results, pa.list_(_LEAK_ARROW_TYPE))

        return detect_leaks(text.cast("string"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, text_hash, item_id and the best scores.

    The scores are cosine, overlap with the full item, and has_answer. Matching ignores case,
    punctuation and whitespace, and long texts and items are not truncated. Null and empty texts
    never match; `LeakDetector.unjudged` lists the undetectable items. Duplicate rows are reported
    once, null ids pass through, and other columns are ignored. The result is empty if either input
    is empty.
    """
    leaks = LeakDetector(docs, benchmark, settings).leaks(col("text"))
    return aggregate(
        select_id_and_text(docs).select(
            "doc_id", expr(f"{TEXT_HASH} AS text_hash"), inline(leaks)
        ),
        ["doc_id", "text_hash", "item_id"],
        cosine="max(cosine)",
        overlap="max(overlap)",
        has_answer="any(has_answer)",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Filter out the documents that `find_leaks` flags during the scan, leaving others unchanged."""
    return docs.filter(
        size(LeakDetector(docs, benchmark, settings).leaks(docs["text"])) == 0
    )


def verify_leak(
    item: BenchmarkItem,
    words: np.ndarray,
    idf: np.ndarray,
    settings: LeakSearchSettings,
) -> tuple[float, bool] | None:
    """Return (overlap, has_answer) if `words` leak the item, otherwise None."""
    weights = compute_surprisals(item.words, idf)
    text_bytes = words.tobytes()
    if weights.sum() < compute_evidence_threshold(len(weights), settings.min_evidence):
        return None
    has_answer = item.answer.tobytes() in text_bytes
    if item.words.tobytes() in text_bytes:
        return 1.0, has_answer
    sequences = item.words.tolist(), weights.tolist(), words.tolist()
    alignments = list(find_local_alignments(*sequences, settings.min_evidence))
    overlap = min(
        float(
            sum(weights[alignment].sum() for alignment in alignments) / weights.sum()
        ),
        1.0,
    )
    threshold = settings.min_overlap_with_answer if has_answer else settings.min_overlap
    is_quoted = any(
        len(alignment) >= settings.quotation_words for alignment in alignments
    )
    return (overlap, has_answer) if overlap >= threshold or is_quoted else None


def _read_items(
    benchmark: DataFrame, settings: LeakSearchSettings
) -> list[BenchmarkItem]:
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items = project(
        benchmark, item_id="bigint(item_id)", text="string(text)", answer=answer_expr
    )
    items = items.distinct()
    size_bytes = (
        items.selectExpr(
            "sum(octet_length(concat_ws(' ', text, answer)) + 64)"
        ).first()[0]
        or 0
    )
    if size_bytes > settings.max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {size_bytes} bytes; split it or raise max_benchmark_bytes"
        )
    table = items.toArrow().sort_by([(name, "ascending") for name in items.columns])
    texts, answers = (
        hash_normalized_words(table[name].to_pylist()) for name in ("text", "answer")
    )
    return [
        BenchmarkItem(
            item_id, words, answer if len(answer) else words[-settings.answer_words :]
        )
        for item_id, words, answer in zip(
            table["item_id"].to_pylist(), texts, answers, strict=True
        )
    ]


def _find_leaks_in_texts(
    texts: Sequence[np.ndarray],
    index: LatentIndex,
    excerpt_to_item: Sequence[int],
    items: Sequence[tuple],
    settings: LeakSearchSettings,
) -> list[list[tuple]]:
    similar_passages = find_similar_passages(
        TextBlocks(texts), index, settings.min_cosine, settings.probed_share
    )
    candidates = sorted(
        (row, excerpt_to_item[excerpt], *rest)
        for row, excerpt, *rest in similar_passages
    )
    leaks: list[list[tuple]] = [[] for _ in texts]
    for (row, item_index), group in groupby(
        candidates, lambda candidate: candidate[:2]
    ):
        *_, starts, cosines = zip(*group, strict=True)
        item = BenchmarkItem(*items[item_index])
        windows = _iter_context_windows(texts[row], starts, item)
        matches = (verify_leak(item, window, index.idf, settings) for window in windows)
        if best_match := max(filter(None, matches), default=None):
            leaks[row].append((item.item_id, max(cosines), *best_match))
    return leaks


def _iter_context_windows(
    words: np.ndarray, starts: Sequence[int], item: BenchmarkItem
) -> Iterator[np.ndarray]:
    """Yield passage context windows wide enough for the item; nearby passages share a window."""
    margin = len(item.words) // 2
    context_size = len(item.words) + margin + len(item.answer)
    covered_until = -1
    for start in starts:
        if start > covered_until:
            covered_until = start + margin
            yield words[
                max(start - context_size, 0) : covered_until
                + 2 * BLOCK_WORDS
                + context_size
            ]
