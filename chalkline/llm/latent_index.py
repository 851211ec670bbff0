"""Latent semantic indexing of benchmark excerpts, with cosine similarity search for passages.

A truncated SVD of TF-IDF passages gives every term a latent vector. The excerpts are clustered in
that space, and each passage is compared with the excerpts in its nearest clusters.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.expressions import double
from chalkline.llm.batches import slice_batches
from chalkline.llm.passages import (
    PADDING_TERM,
    BLOCK_WORDS,
    TextBlocks,
    hash_normalized_words,
    hashes_to_terms,
    build_tfidf_vectors,
)
from chalkline.llm.svd import compute_truncated_svd
from chalkline.operators.frames import project
from chalkline.storage.scratch import settle

CLUSTER_SIZE = 256
MIN_PROBES = 4

_PASSAGE_BATCH_SIZE = 512
_SIGNATURE_BITS = 2**13
_CLUSTERING_ROUNDS = 6


class LatentIndex(NamedTuple):
    """Latent vectors of terms and excerpts.

    Row `column_of[term]` of `term_vectors` is the term's IDF-weighted vector; the last row is zero.
    Excerpt vectors are rescaled to offset the truncation, so that an excerpt's own text has cosine
    similarity 1. `norms` holds the L2 norms of the excerpts' TF-IDF vectors, and `signatures` holds
    bitsets of their terms.

    `clusters` holds excerpt indices. Only the leading clusters have `centroids`; the rest contain
    excerpts too short to be found through centroid similarity, and are always searched.
    """

    idf: np.ndarray
    column_of: np.ndarray
    term_vectors: np.ndarray
    excerpt_vectors: np.ndarray
    norms: np.ndarray
    signatures: np.ndarray
    centroids: np.ndarray
    clusters: list[np.ndarray]


def fit_index(
    excerpts: Sequence[np.ndarray],
    sample: DataFrame,
    n_sampled: float,
    idf: np.ndarray,
    rank: int,
    n_common_terms: int,
) -> LatentIndex:
    """Fit an index by truncated SVD of `excerpts` and roughly `n_sampled` passages in `sample`."""
    bags = [np.unique(hashes_to_terms(words)) for words in excerpts]
    common_terms = np.argsort(idf, kind="stable")[:n_common_terms]
    terms = np.setdiff1d(np.concatenate([common_terms, *bags]), [PADDING_TERM])
    column_of = np.full(len(idf), -1, np.int32)
    column_of[terms] = np.arange(len(terms))
    spark = sample.sparkSession
    lookups_bc = spark.sparkContext.broadcast((idf, column_of))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            blocks = TextBlocks(hash_normalized_words(batch["text"].to_pylist()))
            yield build_tfidf_vectors(blocks.passages(), *lookups_bc.value)

    weight = math.sqrt(len(excerpts) / max(n_sampled, len(excerpts)))
    background_df = project(
        sample.mapInArrow(vectorize, "columns array<int>, values array<float>"),
        "columns",
        values=f"transform(values, value -> float(value * {double(weight)}))",
    )
    excerpts_df = spark.createDataFrame(
        pa.table(build_tfidf_vectors(bags, idf, column_of))
    )
    matrix = settle(excerpts_df.union(background_df).hint("rebalance"))
    lookups_bc.destroy()
    _, basis = compute_truncated_svd(matrix, len(terms), rank)

    term_vectors = np.vstack([basis * idf[terms, None], np.zeros_like(basis[:1])])
    norms = np.array([np.linalg.norm(idf[bag]) for bag in bags])
    latent = (
        np.array([term_vectors[column_of[bag]].sum(axis=0) for bag in bags])
        / norms[:, None]
    )
    latent_norms = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-4)
    is_short = np.array([len(words) < BLOCK_WORDS for words in excerpts])
    clustering = _cluster_excerpts(latent / latent_norms, is_short)
    signatures = np.array([_compute_signature(bag) for bag in bags])
    return LatentIndex(
        idf,
        column_of,
        term_vectors,
        latent / latent_norms**2,
        norms,
        signatures,
        *clustering,
    )


def find_similar_passages(
    blocks: TextBlocks, index: LatentIndex, min_cosine: float, probe_fraction: float
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (text index, excerpt index, word offset, cosine) for each similar passage-excerpt pair.

    Cosine similarity must reach `min_cosine` in the latent space and then in the term space. A
    passage's squared norm is capped at twice the excerpt's, so that short excerpts can still match.
    """
    columns = index.column_of[blocks.terms]
    terms = blocks.passages()
    squared_idf = index.idf[terms] ** 2
    norm_caps = math.sqrt(2) * index.norms
    cross_terms = squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])
    norms = np.sqrt(squared_idf.sum(axis=1) + 2 * cross_terms.sum(axis=1))
    for start in range(0, len(columns), _PASSAGE_BATCH_SIZE):
        latent = _fold_in(columns, blocks.is_continued, start, index.term_vectors)
        for queries, members in _probe_clusters(latent, index, probe_fraction):
            thresholds = min_cosine * np.minimum.outer(
                norms[start + queries], norm_caps[members]
            )
            hits = np.flatnonzero(
                latent[queries] @ index.excerpt_vectors[members].T >= thresholds
            )
            hit_rows, hit_cols = np.divmod(hits, len(members))
            passages = start + queries[hit_rows]
            excerpts = members[hit_cols]

            bits = terms[passages] & (_SIGNATURE_BITS - 1)
            is_shared = index.signatures[excerpts[:, None], bits >> 3] >> (bits & 7) & 1
            norm_products = index.norms[excerpts] * np.minimum(
                norms[passages], norm_caps[excerpts]
            )
            cosines = np.minimum(
                (squared_idf[passages] * is_shared).sum(axis=1) / norm_products, 1
            )
            word_offsets, is_match = (
                blocks.numbers[passages] * BLOCK_WORDS,
                cosines >= min_cosine,
            )
            candidates = blocks.texts[passages], excerpts, word_offsets, cosines
            yield from zip(
                *(column[is_match].tolist() for column in candidates), strict=True
            )


def _fold_in(
    columns: np.ndarray, is_continued: np.ndarray, start: int, term_vectors: np.ndarray
) -> np.ndarray:
    """Project the batch of passages beginning at `start` into the latent space."""
    batch_columns = columns[start : start + _PASSAGE_BATCH_SIZE + 1]
    latent = term_vectors.take(batch_columns[:, 0], axis=0)
    for position in range(1, BLOCK_WORDS):
        latent += term_vectors.take(batch_columns[:, position], axis=0)
    continued = np.flatnonzero(is_continued[start : start + _PASSAGE_BATCH_SIZE])
    latent[continued] += latent[continued + 1]
    return latent[:_PASSAGE_BATCH_SIZE]


def _probe_clusters(
    latent: np.ndarray, index: LatentIndex, share: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return, for each cluster, the indices of the passages that probe it and of its excerpts."""
    is_probed = np.ones((len(latent), len(index.clusters)), bool)
    n_skipped = len(index.centroids) - max(
        math.ceil(share * len(index.centroids)), MIN_PROBES
    )
    if n_skipped > 0:
        farthest = np.argpartition(latent @ index.centroids.T, n_skipped)[:, :n_skipped]
        np.put_along_axis(is_probed, farthest, False, axis=1)
    return zip(map(np.flatnonzero, is_probed.T), index.clusters, strict=True)


def _cluster_excerpts(
    unit_vectors: np.ndarray, is_short: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return spherical k-means centroids and clusters, with short excerpts in trailing clusters."""
    long_ids = np.flatnonzero(~is_short)
    centroids, clusters = unit_vectors[long_ids[::CLUSTER_SIZE]], []
    for _ in range(_CLUSTERING_ROUNDS if len(long_ids) else 0):
        scores = (
            unit_vectors[chunk] @ centroids.T
            for chunk in _chunk_by_cluster_size(long_ids)
        )
        labels = np.concatenate([block.argmax(axis=1) for block in scores])
        clusters = [long_ids[labels == label] for label in np.unique(labels)]
        sums = np.array([unit_vectors[members].sum(axis=0) for members in clusters])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, clusters + _chunk_by_cluster_size(np.flatnonzero(is_short))


def _chunk_by_cluster_size(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + CLUSTER_SIZE]
        for start in range(0, len(indices), CLUSTER_SIZE)
    ]


def _compute_signature(terms: np.ndarray) -> np.ndarray:
    bits = np.zeros(_SIGNATURE_BITS, bool)
    bits[terms % _SIGNATURE_BITS] = True
    return np.packbits(bits, bitorder="little")
