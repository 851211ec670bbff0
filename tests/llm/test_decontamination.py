"""Test latent retrieval against exhaustive search, using synthetic benchmark items."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from chalkline.llm import latent_index
from chalkline.llm.alignment import MAX_GAP, score_match_chains
from chalkline.llm.decontamination import (
    BenchmarkItem,
    LeakDetector,
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
    verify_leak,
)
from chalkline.llm.passages import compute_idf, hash_normalized_words
from chalkline.llm.queries import benchmark_contamination
from chalkline.llm.svd import compute_truncated_svd
from tests.llm.support import (
    connect_corpus_db,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_by_key, get_physical_plan, rows

ITEMS_SCHEMA = "item_id bigint, text string"
ALL_TEXTS_QUERY = "SELECT text FROM documents ORDER BY doc_id"


def perturb_item(item, keep_offsets):
    """Replace each word with filler unless its index modulo 10 is in `keep_offsets`."""
    return " ".join(
        w if i % 10 in keep_offsets else "ba" for i, w in enumerate(item.split())
    )


def rearranged(item):
    """Split the item into thirds and join them in reverse order."""
    return ". ".join(" ".join(chunk) for chunk in np.array_split(item.split(), 3)[::-1])


def test_best_chain_score_matches_brute_force():
    rng = random.Random(5)

    def score_alignment(item_indices, text_indices):
        steps = pairwise(zip(item_indices, text_indices, strict=True))
        gaps = [(i - h - 1, q - p - 1) for (h, p), (i, q) in steps]
        if any(max(gap) > MAX_GAP for gap in gaps):
            return 0
        return sum(weights[i] for i in item_indices) - sum(
            max(a, b) + 3 * abs(a - b) for a, b in gaps
        )

    for _ in range(100):
        item, text = rng.choices(range(4), k=5), rng.choices(range(6), k=10)
        weights = [rng.randint(1, 30) for _ in item]
        all_scores = (
            score_alignment(item_indices, text_indices)
            for size in range(6)
            for item_indices in combinations(range(5), size)
            for text_indices in combinations(range(10), size)
            if [item[i] for i in item_indices] == [text[i] for i in text_indices]
        )
        chains = score_match_chains(item, weights, text).values()
        assert max((score for score, _ in chains), default=0) == max(all_scores)


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(60, 5)) * [9, 7, 5, 3, 2] @ rng.normal(size=(5, 1500))
    matrix += rng.normal(size=matrix.shape) / 10
    records = [(list(range(1500)), row.tolist()) for row in matrix]
    matrix_df = create_df(
        spark, "columns array<int>, values array<float>", records
    ).repartition(3)
    values, vectors = compute_truncated_svd(matrix_df, 1500, rank=5)
    exact = np.linalg.svd(matrix, full_matrices=False)
    assert values == pytest.approx(exact.S[:5], rel=1e-3)
    assert abs(exact.Vh[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-2)


def test_flags_only_copies_and_paraphrases(spark):
    item = generate_text("item", 40)
    long_item = generate_text("long", 300)
    question = generate_text("question", 40)
    shuffled = " ".join(random.Random(7).sample(item.split(), 40))
    cases = [
        (item, 1),
        ("«" + item.upper().replace(" ", "»,\n «") + "»", 1),
        (f"{generate_text(1, 200_000)} {item}", 1),
        (f"{'zazaza ' * 40}{item}{' zazaza' * 40}", 1),
        (
            f"{generate_text(2)} {perturb_item(item, {0, 1, 3, 4, 6, 7, 8})} {generate_text(3)}",
            1,
        ),
        (rearranged(item), 1),
        (" ".join(long_item.split()[100:220]), 2),
        (f"{perturb_item(question, {0, 2, 4, 6, 8})} so it is Forty-Two", 3),
        (perturb_item(question, {0, 2, 4, 6, 8}), None),
        (f"{generate_text(4)} forty two", None),
        (shuffled, None),
        (" ".join(item.split()[:12]), None),
        ("ba de", None),
        ("", None),
        (None, None),
        *((generate_text(seed, 200), None) for seed in range(10, 60)),
    ]
    records = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] + [
        (0, item),
        (None, item),
    ]
    items = [
        (1, item, None),
        (1, item, None),
        (2, long_item, None),
        (3, question, "forty-two"),
    ]
    items += [(4, None, "x"), (5, "", None), (None, "ba de", None)]
    benchmark = with_conflicting_columns(
        create_df(spark, f"{ITEMS_SCHEMA}, answer string", items)
    )
    leaks = find_leaks(create_documents_df(spark, records), benchmark).toArrow()
    expected = {
        doc_id: item_id for doc_id, (_, item_id) in enumerate(cases) if item_id
    } | {None: 1}
    assert collect_by_key(leaks, "doc_id", "item_id") == expected
    assert len(leaks) == len(expected)
    assert collect_by_key(leaks, "doc_id", "overlap", "has_answer")[0] == (1, True)


def test_recall_with_many_more_items_than_dimensions(spark):
    items = [words(f"item {n}", 15 + n % 45) for n in range(2400)]
    texts = [
        f"{generate_text(n, n % 37)} {' '.join(items[8 * n])} {generate_text(-n)}"
        for n in range(300)
    ]
    texts += [generate_text(n, 150) for n in range(300, 600)]
    benchmark = create_df(
        spark, ITEMS_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    docs = create_documents_df(spark, enumerate(texts))
    filtered_df = drop_contaminated(docs, benchmark)
    retained_ids = {doc_id for (doc_id,) in rows(filtered_df, "doc_id")}
    assert filtered_df.columns == docs.columns
    assert retained_ids >= set(range(300, 600))
    assert len(retained_ids) <= 303


def test_overlap_threshold_across_item_lengths(spark):
    items = {
        size: [f"w{size}x{n}" for n in range(size)] for size in (1, 4, 5, 64, 65, 1000)
    }
    cases = {
        (1, 1): None,
        **{(size, size): 1 for size in (4, 5, 64, 65, 1000)},
        **{
            (4, 2): None,
            (5, 2): None,
            (64, 33): None,
            (65, 33): None,
            (1000, 49): None,
        },
        **{
            (size, n): n / size
            for size, n in ((4, 3), (5, 4), (64, 42), (65, 42), (1000, 50))
        },
    }
    texts = [
        f"{generate_text(n)} {' '.join(items[size][:n])} {generate_text(size)}"
        for size, n in cases
    ]
    docs = create_documents_df(spark, enumerate(texts))
    benchmark = create_df(
        spark, ITEMS_SCHEMA, [(size, " ".join(item)) for size, item in items.items()]
    )
    detector = LeakDetector(docs, benchmark)
    result = docs.select(
        "doc_id", detector.leaks(docs["text"])["overlap"].alias("overlaps")
    )
    expected = [
        pytest.approx([overlap] if overlap else [], abs=0.03)
        for overlap in cases.values()
    ]
    assert collect_by_key(result, "doc_id", "overlaps") == dict(enumerate(expected))
    assert detector.unjudged == [1]


def test_detects_short_items_with_few_false_positives(spark, small_dir):
    clean = [
        text for (text,) in connect_corpus_db(small_dir).sql(ALL_TEXTS_QUERY).fetchall()
    ]
    rng = random.Random(8)
    corpus_words = " ".join(clean).split()
    items = [" ".join(rng.choices(corpus_words, k=5 + n % 9)) for n in range(500)]
    contaminated = [
        f"{generate_text(n, 30)} {item} {generate_text(-n, 30)}"
        for n, item in enumerate(items)
    ]
    docs = create_df(
        spark, "doc_id bigint, text string", enumerate(contaminated + clean)
    )
    filtered_df = drop_contaminated(
        docs, create_df(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    is_clean = [
        doc_id >= len(contaminated) for (doc_id,) in rows(filtered_df, "doc_id")
    ]
    assert is_clean.count(True) > 0.99 * len(clean)
    assert is_clean.count(False) < 0.02 * len(contaminated)


def test_paraphrase_recall_against_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(latent_index, "CLUSTER_SIZE", 100)
    items = [generate_text(f"item {n}", 8 + n % 73) for n in range(3000)]
    transforms = (rearranged, lambda item: perturb_item(item, {0, 1, 3, 4, 6, 7, 8}))
    texts = [
        f"{generate_text(n, n % 37)} {transforms[n % 2](items[7 * n])} {generate_text(-n)}"
        for n in range(400)
    ]
    docs = create_documents_df(
        spark, enumerate(texts + [generate_text(n, 300) for n in range(400, 1000)])
    )
    leaks = rows(
        find_leaks(docs, create_df(spark, ITEMS_SCHEMA, enumerate(items))),
        "doc_id",
        "item_id",
    )

    (idf, _), settings, item_hashes = (
        compute_idf(docs),
        LeakSearchSettings(),
        hash_normalized_words(items),
    )
    candidates = [
        (BenchmarkItem(n, hashes, hashes[-5:]), set(hashes.tolist()))
        for n, hashes in enumerate(item_hashes)
    ]
    expected_by_transform = [], []
    for doc_id, doc_hashes in enumerate(hash_normalized_words(texts)):
        doc_terms = set(doc_hashes.tolist())
        for item, terms in candidates:
            if 3 * len(terms & doc_terms) > len(terms) and verify_leak(
                item, doc_hashes, idf, settings
            ):
                expected_by_transform[doc_id % 2].append((doc_id, item.item_id))
    for expected in expected_by_transform:
        assert len(expected) > 150
        assert len(set(expected) & set(leaks)) >= 0.9 * len(expected)


def test_rejects_benchmark_exceeding_size_limit(spark):
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, generate_text(1))])
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_leaks(
            create_documents_df(spark, []),
            benchmark,
            LeakSearchSettings(max_benchmark_bytes=99),
        )


def test_empty_tables_have_no_leaks(spark):
    for docs, items in (([], [(1, generate_text(1))]), ([(1, generate_text(1))], [])):
        assert (
            rows(
                find_leaks(
                    create_documents_df(spark, docs),
                    create_df(spark, ITEMS_SCHEMA, items),
                )
            )
            == []
        )


def test_corpus_contamination_matches_substring_search(spark, small_dir):
    reference_sql = """SELECT doc_id, bool_or(contains(documents.text, benchmark.text))
        FROM documents, benchmark GROUP BY doc_id"""
    expected = dict(connect_corpus_db(small_dir).sql(reference_sql).fetchall())
    assert any(expected.values())
    assert (
        collect_by_key(
            benchmark_contamination(spark, small_dir), "doc_id", "contaminated"
        )
        == expected
    )
