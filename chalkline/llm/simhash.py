"""Near-duplicate clustering of 64-bit SimHash fingerprints, using Golay-code bucket keys.

A fingerprint has three segments. If two fingerprints differ in at most three bits, then either one
segment is equal and another differs in at most one bit, or each differs in exactly one bit and so
has an equal half. A bucket key therefore combines a codeword near one segment, which tolerates a
one-bit difference, with two exact halves of the other segments. Fingerprints that share a key are
candidates, and are verified by Hamming distance.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, pairwise, permutations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from chalkline.llm.batches import slice_batches, to_utf8_texts, iter_word_chunks
from chalkline.llm.components import connected_components
from chalkline.llm.corpus import TEXT_HASH, get_shuffle_partitions, select_id_and_text
from chalkline.llm.golay import INDEX_BITS, find_nearby_codewords
from chalkline.llm.parcels import apply_per_address, partition_by_address
from chalkline.llm.sieve import split_by_bloom_filter
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

log = logging.getLogger(__name__)

SHINGLE_SEED = 42
MAX_DISTANCE = 3

# Bit ranges of a fingerprint, as (start, exclusive end).
_SEGMENTS = list(pairwise((0, 22, 43, 64)))
_HALVES = [list(pairwise((start, (start + end) // 2, end))) for start, end in _SEGMENTS]
# Each key layout consists of the Golay-decoded segment and the two exact halves.
_KEY_LAYOUTS = [
    *(
        (_SEGMENTS[fuzzy], *_HALVES[exact])
        for fuzzy, exact in permutations(range(3), 2)
    ),
    *((_SEGMENTS[0], *halves) for halves in product(_HALVES[1], _HALVES[2])),
]
# Every way to mask three of thirteen five-bit blocks; at most 2**15 values share the other bits.
_IGNORED_BIT_MASKS = [
    sum(31 << bit for bit in bits) % 2**64 for bits in combinations(range(0, 64, 5), 3)
]

_KEYS_PER_GROUP = 500_000


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id, text_hash and fingerprint (64 bits as a signed bigint) for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive
    words, or all the words of a shorter text. A bit is set if it is set in the XXH64 of more than
    half the shingles, so ties give 0, and a text that is null or has no words has fingerprint 0.
    Very long texts are processed in full, in one-megabyte chunks.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            values = [
                _compute_fingerprint(text, shingle_words)
                for text in to_utf8_texts(batch)
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values)
            )

    texts = project(select_id_and_text(docs), "*", text_hash=TEXT_HASH)
    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the rows of `compute_simhash_fingerprints` with class_key and component_id added.

    Documents share an edge if their fingerprints differ in at most `max_distance` bits. A cluster
    is a connected component; component_id is its smallest doc_id and class_key its smallest
    fingerprint. Duplicate rows are preserved, component_id is null only if all ids in the cluster
    are null, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = settle(compute_simhash_fingerprints(docs, shingle_words))
    distinct = settle(aggregate(fingerprints, ["fingerprint"], first_id="min(doc_id)"))
    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = project(
        with_roots, "fingerprint", "first_id", class_key="coalesce(root, fingerprint)"
    )
    component_ids = aggregate(with_roots, ["class_key"], component_id="min(first_id)")
    clusters = join_lookup(with_roots.drop("first_id"), component_ids, ["class_key"])
    return join_lookup(fingerprints, clusters, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one unchanged row with the smallest doc_id per `cluster_near_duplicates` cluster.

    Rows in singleton clusters, which are the majority, are not shuffled.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    members = settle(
        project(clusters, "class_key", identity="array(doc_id, text_hash)")
    )
    canonical_expr = "min(struct(identity[0] IS NULL, identity)).identity"
    canonical = aggregate(
        members, ["class_key"], n_members="count(*)", keeper=canonical_expr
    )
    duplicates = join_lookup(
        members, canonical.filter("n_members > 1"), ["class_key"], "inner"
    )
    duplicates = settle(
        project(duplicates, "identity", is_kept="identity = keeper").distinct()
    )

    records = project(
        docs, record="struct(*)", identity=f"array(bigint(doc_id), {TEXT_HASH})"
    )
    candidates, singletons = split_by_bloom_filter(records, duplicates, "identity")
    # The window is partitioned by the join key, so the candidates are shuffled only once.
    row_number_expr = (
        "row_number() OVER (PARTITION BY identity ORDER BY xxhash64(string(record)))"
    )
    distinct = project(candidates, "*", copy=row_number_expr).filter("copy = 1")
    flagged = distinct.join(duplicates.hint("shuffle_hash"), "identity", "left")
    return singletons.select("record.*").union(
        flagged.filter("is_kept IS NOT FALSE").select("record.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = 2**15,
) -> DataFrame:
    """Return edges (one, other) that connect distinct fingerprints into near-duplicate clusters.

    The edges give the same connected components as all pairs within `max_distance` would.
    Comparison within a bucket takes quadratic time, so a hot key with more than `max_bucket_size`
    fingerprints is skipped. Its fingerprints are matched with each other on 286 exact keys instead,
    which also find every such pair and whose buckets cannot exceed 2**15 fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    n_groups = _choose_group_count(fingerprints, 6 * len(_KEY_LAYOUTS))
    keyed = _explode_bucket_keys(fingerprints, _generate_golay_keys)
    bucket_sizes = aggregate(keyed, ["key"], size="count(*)")
    hot_keys = settle(bucket_sizes.filter(f"size > {max_bucket_size}").select("key"))
    edges = _verify_candidates(
        keyed.join(hot_keys, "key", "left_anti"), n_groups, max_distance
    )
    if hot_keys.isEmpty():
        return edges
    skewed = settle(
        keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    log.info(
        "%d fingerprints have crowded keys and are matched on exact ones",
        skewed.count(),
    )
    n_groups = _choose_group_count(skewed, len(_IGNORED_BIT_MASKS))
    return edges.union(
        _verify_candidates(
            _explode_bucket_keys(skewed, _generate_masked_keys), n_groups, max_distance
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int(
            np.uint64(xxh64_intdigest(b" ".join(words), SHINGLE_SEED)).view(np.int64)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _generate_golay_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def extract_bits(start: int, end: int) -> np.ndarray:
        return prints >> start & (1 << end - start) - 1

    for layout_id, (segment, first_half, second_half) in enumerate(_KEY_LAYOUTS):
        positions, codewords = find_nearby_codewords(extract_bits(*segment))
        exact_bits = (
            layout_id << 32
            | extract_bits(*first_half) << 16
            | extract_bits(*second_half)
        )
        yield exact_bits[positions] << INDEX_BITS | codewords, prints[positions]


def _generate_masked_keys(
    prints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for mask in _IGNORED_BIT_MASKS:
        salt = np.uint64(xxh64_intdigest(mask.to_bytes(8)))
        yield ((prints.view(np.uint64) | np.uint64(mask)) ^ salt).view(np.int64), prints


def _explode_bucket_keys(fingerprints: DataFrame, generate_keys: Callable) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, values in generate_keys(batch["fingerprint"].to_numpy()):
                yield pa.record_batch({"key": keys, "fingerprint": values})

    # The input is small relative to the exploded output, so its file splits would give too few tasks.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    return repartitioned.mapInArrow(explode_batches, "key bigint, fingerprint bigint")


def _choose_group_count(fingerprints: DataFrame, keys_per_fingerprint: int) -> int:
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(fingerprints.count() * keys_per_fingerprint / _KEYS_PER_GROUP),
        parallelism,
    )


def _verify_candidates(keyed: DataFrame, n_groups: int, max_distance: int) -> DataFrame:
    """Hash-partition the buckets into groups and link fingerprints within `max_distance`."""
    grouped = partition_by_address(
        project(keyed, "*", address=f"int(pmod(xxhash64(key), {n_groups}))")
    )
    find_edges = partial(_find_spanning_links, max_distance=max_distance)
    return apply_per_address(find_edges, grouped, returns="one bigint, other bigint")


def _find_spanning_links(address: int, rows: pa.Table, max_distance: int) -> pa.Table:
    """Return at most one edge per fingerprint, to the smallest in its component in these buckets."""
    order = np.argsort(rows["key"].to_numpy())
    keys = rows["key"].to_numpy()[order]
    fingerprints = rows["fingerprint"].to_numpy()[order]
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    left, offset = np.arange(len(keys) - 1), 1
    while len(left := left[keys[left] == keys[left + offset]]):
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        roots = _union_roots(roots, nodes[matches], nodes[matches + offset])
        offset += 1
        left = left[left + offset < len(keys)]
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table({"one": values[non_roots], "other": values[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (`left`, `right`) pair with vectorised union-find and return every node's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
