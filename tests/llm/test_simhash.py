"""Test SimHash near-duplicate clusters against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chalkline.llm.components import connected_components
from chalkline.llm.golay import WORD_BITS, find_nearby_codewords, compute_syndromes
from chalkline.llm.queries import simhash_components
from chalkline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    compute_simhash_fingerprints,
)
from tests.llm.support import connect_corpus_db, create_documents_df, generate_text
from tests.support import create_df, sort_rows, collect_by_key, rows


def reference_fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hash_array >> bit & 1).sum() > len(hash_array)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def create_fingerprints_df(spark, values):
    return create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    ).repartition(4)


def test_golay_code_is_perfect():
    codewords = np.flatnonzero(compute_syndromes(np.arange(2**WORD_BITS)) == 0)
    assert len(codewords) == 4096
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(1).integers(2**WORD_BITS, size=300)
    expected_pairs = np.argwhere(np.bitwise_count(words[:, None] ^ codewords) <= 4)
    assert sorted(zip(*find_nearby_codewords(words), strict=True)) == list(
        map(tuple, expected_pairs)
    )


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_on_edge_cases(spark, size):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "a b c d",
        "Ä b\xa0c\x1fd e",
        generate_text(1, 250_000),
    ]
    result = compute_simhash_fingerprints(
        create_documents_df(spark, enumerate(texts)), size
    )
    expected = {
        doc_id: to_signed_int64(reference_fingerprint(text, size))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(result, "doc_id", "fingerprint") == expected


def test_links_exactly_the_pairs_within_hamming_distance_three(spark):
    rng = random.Random(2)
    # Bit positions on either side of each half-segment boundary.
    boundary_bits = (0, 10, 11, 21, 22, 31, 32, 42, 43, 52, 53, 63)
    bit_flips = [
        bits for count in (1, 2, 3, 4) for bits in combinations(boundary_bits, count)
    ]
    bit_flips += [rng.sample(range(64), 3) for _ in range(1500)]
    pairs = [
        (
            to_signed_int64(value),
            to_signed_int64(value ^ sum(1 << bit for bit in bits)),
            len(bits),
        )
        for bits in bit_flips
        for value in [rng.getrandbits(64)]
    ]
    edges = link_fingerprints(
        create_fingerprints_df(spark, [v for pair in pairs for v in pair[:2]])
    )
    assert set(rows(edges)) == {
        (max(a, b), min(a, b)) for a, b, distance in pairs if distance <= 3
    }


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 2**15), (3, 20), (2, 20)])
def test_dense_cluster_components_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(3)
    center = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(700))
    values = {
        to_signed_int64(center ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    reference_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = rows(
        link_fingerprints(create_fingerprints_df(spark, values), distance, max_bucket)
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, reference_edges)


def test_connected_components_of_chain_star_and_self_loops(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(create_df(spark, "one bigint, other bigint", edges))
    assert rows(result) == sort_rows(
        item for item in expected.items() if item[0] != item[1]
    )


def test_removes_near_duplicates(spark):
    text = generate_text(5, 3000)
    expected = [
        (1, text),
        (3, None),
        (5, generate_text(6)),
        (5, generate_text(7)),
        (None, generate_text(8)),
    ]
    duplicates = [
        (1, text),
        (2, f"{text} extra"),
        (None, text.upper()),
        (4, " "),
        (None, generate_text(8)),
    ]
    docs = create_documents_df(spark, duplicates + expected)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text") == sort_rows(expected)
    assert rows(drop_near_duplicates(create_documents_df(spark, []))) == []


def test_corpus_components_match_brute_force(spark, small_dir):
    texts = (
        connect_corpus_db(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(fingerprints, edges)
    expected = sort_rows(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert rows(simhash_components(spark, small_dir)) == expected
