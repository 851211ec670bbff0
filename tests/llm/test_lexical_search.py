"""Test that grouping identical bags of words gives the same ranking as scoring each document."""

import math
import random
import re
from collections import Counter

import pytest

from chalkline.llm import lexical_search
from chalkline.llm.lexical_search import group_identical_bags, search_documents
from chalkline.llm.queries import benchmark_rankings
from chalkline.statements import build_statement
from tests.llm.support import (
    connect_corpus_db,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_results_equal,
    create_df,
    sort_rows,
    get_physical_plan,
    rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_top_k(records, items, k):
    bags = [
        (doc_id, bag) for doc_id, text in records if (bag := Counter(tokenize(text)))
    ]
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def score_term(bag, term):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 25 + 75 * bag.total() * n_docs // n_terms
        return idf * (10**9 * bag[term] // (1000 * bag[term] + 8 * length_norm))

    for item_id, text in set(items):
        scored = [
            (doc_id, sum(score_term(bag, term) for term in tokenize(text)))
            for doc_id, bag in bags
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        yield from (
            (item_id, rank, *pair)
            for rank, pair in enumerate(scored[:k], 1)
            if pair[1] > 0
        )


def search(spark, records, items, **options):
    items_df = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    return rows(
        search_documents(create_documents_df(spark, records), items_df, **options)
    )


def test_ranks_ties_across_blocks_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BAG_HASH", "bigint(size(terms))")
    monkeypatch.setattr(lexical_search, "_POSTINGS_AT_ONCE", 200)
    rng = random.Random(1)

    def sample_text():
        return " ".join(rng.choices("abcdefg", k=rng.randint(0, 5)))

    records = [(doc_id, sample_text()) for doc_id in rng.sample(range(-500, 500), 900)]
    items = [(item_id, sample_text()) for item_id in range(30)]
    expected = sort_rows(brute_force_top_k(records, items, 7))
    assert search(spark, records, items, k=7, block_bytes=400) == expected


def test_search_handles_edge_cases(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Émile_ZOLA\x00x1\xa0y"),
        (5, "émile zola"),
    ]
    records += [
        (6, f"{generate_text(1, 200_000)} needle"),
        *[(7, "twice")] * 2,
        (None, "twice"),
    ]
    records += [(doc_id, f"copy number{doc_id}") for doc_id in range(900, 100, -1)]
    items = [
        (1, "Émile"),
        (2, "needle ba ba"),
        *[(3, "TWICE")] * 2,
        (3, "zola"),
        (None, "copy"),
    ]
    items += [(4, None), (5, ""), (6, "unheard"), (7, "x1\xa0y")]
    assert search(spark, records, items) == sort_rows(
        brute_force_top_k(records, items, 10)
    )


@pytest.mark.parametrize(("records", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, records, items):
    assert search(spark, records, items) == []


def test_identical_bags_are_grouped_and_limited_before_shuffle(spark):
    bag_exprs = (
        "array(1, 2) AS terms",
        "array(1, IF(id = 5, 2, 1)) AS counts",
        "int(id = 6) AS m",
    )
    groups = group_identical_bags(
        spark.range(0, 1000, 1, 4).selectExpr("id AS doc_id", *bag_exprs), 2
    )
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(groups))
    assert rows(groups.selectExpr("sort_array(members.doc_id)")) == [
        ([0, 1],),
        ([5],),
        ([6],),
    ]


def test_corpus_rankings_match_reference_sql(spark, small_dir):
    expected = (
        connect_corpus_db(small_dir)
        .sql(build_statement("benchmark_rankings"))
        .to_arrow_table()
    )
    assert_results_equal(benchmark_rankings(spark, small_dir), expected)
