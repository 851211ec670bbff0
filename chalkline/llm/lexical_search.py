"""Ranked lexical search: the top-k documents for each query item, by BM25 in integer arithmetic.

A score depends only on a document's counts of the query terms and on its length factor m. Each
document is therefore reduced to that bag of words, documents with identical bags form an
equivalence class, and each class is scored once. The texts are scanned but never shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from chalkline.llm.batches import (
    to_list_array,
    concat_ranges,
    slice_batches,
    split_words,
    to_utf8_texts,
)
from chalkline.llm.corpus import select_id_and_text
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.storage.scratch import RollingCheckpoint, settle

# The BM25 constants k1 = 0.8 and b = 0.75.
SATURATION_TENTHS = 8
LENGTH_PCT = 75

_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_BAG_HASH = "xxhash64(m, terms, counts)"
# Classes are scored in chunks sized to match at most this many postings.
_POSTINGS_AT_ONCE = 2**21
_RANKING_SORT_KEYS = [
    ("item", "ascending"),
    ("score", "descending"),
    ("first_id", "ascending"),
]


class _Postings(NamedTuple):
    """Inverted index of items and term weights. A term's postings begin at `starts[term]`."""

    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    n_items: int


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 2**24
) -> DataFrame:
    """Return the top `k` hits (item_id, rank, doc_id, score) for each of `items` (item_id, text).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Given N
    documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has m = 25 + 75nN div L. It scores
    weight * (10^9 tf div (1000tf + 8m)) for each term of the item, including repeats. Only positive
    scores are ranked, and ties are broken by ascending doc_id, nulls last.

    Null and empty texts have no terms, and long texts are not truncated. Duplicate documents are
    counted and ranked separately; items are deduplicated. Other columns are ignored, and the result
    is empty if either input is. Items are broadcast in blocks of about `block_bytes`, each of which
    requires a scan of the documents; the block size does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = project(items, item_id="bigint(item_id)", text="string(text)").dropna(
        subset="text"
    )
    items = items.distinct()
    n_bytes = items.selectExpr("sum(octet_length(text) + 16)").first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    checkpoint = RollingCheckpoint(docs.sparkSession)
    blocks = (
        items.filter(f"pmod(xxhash64(*), {n_blocks}) = {n}") for n in range(n_blocks)
    )
    return union_by_name(
        _search_block(select_id_and_text(docs), block.toArrow(), k, checkpoint)
        for block in blocks
    )


def group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct (m, terms, counts), with the `k` smallest doc_ids as `members`.

    No other member can reach the top `k`. Bags are grouped by hash and then compared in full. Each
    task drops excess members before the shuffle, which limits skew from heavily duplicated bags.
    """
    keys = ["bag_hash", "m", "terms", "counts"]
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY doc_id NULLS LAST)"
    )
    ranked = project(project(bags, "*", bag_hash=_BAG_HASH), "*", place=row_number)
    top_k = ranked.filter(f"place <= {k}")
    members = "collect_list(struct(doc_id))"
    return aggregate(top_k, keys, first_id="min(doc_id)", members=members).drop(
        "bag_hash"
    )


def _search_block(
    docs: DataFrame, items: pa.Table, k: int, checkpoint: RollingCheckpoint
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    item_rows, words = _extract_terms(items)
    encoded = words.dictionary_encode()
    vocabulary_bc = sc.broadcast(encoded.dictionary)
    bags = checkpoint.settle(_build_bags_of_words(docs, vocabulary_bc))

    n_docs, n_terms = bags.selectExpr("count_if(n > 0)", "greatest(sum(n), 1)").first()
    term_stats = aggregate(
        project(bags, term="explode(terms)"), ["term"], df="count(*)"
    ).toArrow()
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[term_stats["term"].to_numpy()] = term_stats["df"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )
    terms, item_rows, term_freqs = _count_pairs(encoded.indices.to_numpy(), item_rows)
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    postings = (starts, item_rows, weights[terms] * term_freqs, len(items))
    postings_bc = sc.broadcast((postings, items["item_id"]))

    length_norm = f"CAST(n AS decimal(19)) * {LENGTH_PCT * n_docs} DIV {n_terms}"
    matching = project(
        bags.filter("size(terms) > 0"), "*", m=f"{100 - LENGTH_PCT} + {length_norm}"
    )
    top_k = _top_k_classes_per_task(group_identical_bags(matching, k), postings_bc, k)
    rank = (
        "row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST)"
    )
    ranked = project(
        project(top_k, "item", "item_id", "score", "inline(members)"), "*", rank=rank
    )
    result = settle(
        ranked.filter(f"rank <= {k}").select("item_id", "rank", "doc_id", "score")
    )
    vocabulary_bc.destroy()
    postings_bc.destroy()
    return result


def _extract_terms(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, pa.Array]:
    normalized = [
        text.translate(_TERM_TRANSLATION_TABLE) for text in to_utf8_texts(rows)
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def _count_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (major, minor) pairs and their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _build_bags_of_words(docs: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    """Return each document's total term count n, and its in-vocabulary terms with their counts."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, words = _extract_terms(batch)
            term_ids = pc.index_in(words, vocabulary_bc.value).fill_null(-1).to_numpy()
            doc_rows, terms, counts = _count_pairs(
                rows[term_ids >= 0], term_ids[term_ids >= 0]
            )
            bag_sizes = np.bincount(doc_rows, minlength=len(batch))
            columns = {
                "doc_id": batch["doc_id"],
                "n": np.bincount(rows, minlength=len(batch)),
                "terms": to_list_array(bag_sizes, terms),
                "counts": to_list_array(bag_sizes, counts),
            }
            yield pa.record_batch(columns)

    return docs.mapInArrow(
        vectorize, "doc_id bigint, n bigint, terms array<int>, counts array<int>"
    )


def _top_k_classes_per_task(classes: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """Return each task's top `k` classes per item. Their first members outrank all dropped rows."""

    def score_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = _Postings(*shared.value[0])
        item_ids = shared.value[1]
        chunk_size = max(
            _POSTINGS_AT_ONCE // max(len(postings.items), postings.n_items, 1), 1
        )
        min_scores = np.ones(postings.n_items, np.int64)
        candidates = []
        n_added = 0
        for chunk in (
            c for batch in batches for c in pa.table(batch).to_batches(chunk_size)
        ):
            scores = _compute_scores(chunk, postings)
            rows, items = np.nonzero(scores >= min_scores)
            columns = {name: chunk[name].take(rows) for name in ("first_id", "members")}
            candidates.append(
                pa.table({"item": items, "score": scores[rows, items], **columns})
            )
            n_added += len(rows) + 1
            if n_added > k * postings.n_items:
                candidates = [_select_top_k(candidates, min_scores, k)]
                n_added = 0
        if candidates:
            top_k = _select_top_k(candidates, min_scores, k).drop_columns("first_id")
            yield from top_k.append_column(
                "item_id", item_ids.take(top_k["item"])
            ).to_batches()

    schema = "item bigint, score bigint, members array<struct<doc_id:bigint>>, item_id bigint"
    return classes.mapInArrow(score_classes, schema)


def _compute_scores(classes: pa.RecordBatch, postings: _Postings) -> np.ndarray:
    """Return the BM25 score matrix, with one row per class and one column per item."""
    rows = classes["terms"].value_parent_indices().to_numpy()
    terms = classes["terms"].flatten().to_numpy()
    counts = classes["counts"].flatten().to_numpy().astype(np.int64)
    damping = SATURATION_TENTHS * classes["m"].to_numpy()[rows]
    saturated_tf = 10**9 * counts // (1000 * counts + damping)
    n_postings = postings.starts[terms + 1] - postings.starts[terms]
    posting_indices = concat_ranges(postings.starts[terms], n_postings)
    scores = np.zeros(len(classes) * postings.n_items, np.int64)
    cells = (
        np.repeat(rows * postings.n_items, n_postings) + postings.items[posting_indices]
    )
    np.add.at(
        scores,
        cells,
        np.repeat(saturated_tf, n_postings) * postings.weights[posting_indices],
    )
    return scores.reshape(len(classes), postings.n_items)


def _select_top_k(candidates: list[pa.Table], needed: np.ndarray, k: int) -> pa.Table:
    """Return the top `k` rows per item, updating its threshold in `needed` to the k-th score."""
    ordered = pa.concat_tables(candidates).sort_by(_RANKING_SORT_KEYS)
    items = ordered["item"].to_numpy()
    ranks = np.arange(len(items)) - np.searchsorted(items, items)
    needed[items[ranks == k - 1]] = ordered["score"].to_numpy()[ranks == k - 1]
    return ordered.filter(ranks < k)
