"""Anchor-based substring deduplication matches a brute-force lookup of every window."""

import random
import re

import pytest

from chalkline.llm import parcels, substring_dedup
from chalkline.llm.queries import repeated_passage_removal
from chalkline.llm.substring_dedup import remove_repeated_passages
from chalkline.statements import build_statement
from tests.llm.support import connect_corpus_db, create_documents_df, generate_text
from tests.support import assert_results_equal, sort_rows, collect_by_key, rows

OUTPUT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_substring_dedup(records, window):
    seen = set()
    for doc_id, text in sorted(
        records, key=lambda record: (record[0] is None, record[0])
    ):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), kept_text


def generate_unique_words(prefix, count):
    return " ".join(f"{prefix}.{i}" for i in range(count))


@pytest.mark.parametrize(("window", "alphabet"), [(1, 900), (4, 6), (9, 2), (20, 2)])
def test_matches_brute_force_on_random_texts(spark, window, alphabet):
    rng = random.Random(window)
    weights = [5] + [1] * (alphabet - 1)
    texts = (
        rng.choices(range(alphabet), weights, k=rng.randint(0, 90)) for _ in range(150)
    )
    records = [(i - 20, " ".join(map(str, text))) for i, text in enumerate(texts)]
    result = remove_repeated_passages(
        create_documents_df(spark, records), window, bundle_bytes=2000
    )
    assert rows(result, *OUTPUT_COLUMNS) == sort_rows(
        brute_force_substring_dedup(records, window)
    )


def test_matches_brute_force_with_limited_fan_out(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    records = [
        (i, f"{generate_text(i, i % 17)} {generate_text(-(i % 50), 30)}")
        for i in range(150)
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, records), bundle_bytes=2000
    )
    assert rows(result, *OUTPUT_COLUMNS) == sort_rows(
        brute_force_substring_dedup(records, 20)
    )


def test_nothing_is_removed_without_anchor_hits(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_IS_ANCHOR", 0)
    records = [(doc_id, f"{generate_text(1)} " * 3) for doc_id in range(40)]
    result = remove_repeated_passages(create_documents_df(spark, records))
    assert set(rows(result, "n_removed")) == {(0,)}


def test_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    original_word_hashes = substring_dedup.word_hashes

    def hash_case_insensitively(texts):
        return original_word_hashes([text.lower() for text in texts])

    monkeypatch.setattr(substring_dedup, "word_hashes", hash_case_insensitively)
    text = generate_unique_words("w", 70)
    records = [(1, text), (2, text.replace("w.25", "W.25").replace("w.40", "W.40"))]
    result = remove_repeated_passages(create_documents_df(spark, records))
    spans = [{"start": 0, "length": 25}, {"start": 41, "length": 29}]
    assert collect_by_key(result, "doc_id", "removed_spans") == {1: [], 2: spans}


def test_twenty_word_minimum_applies_at_every_offset(spark):
    records, expected = [], {}
    for size in (19, 20, 57):
        for offset in range(11):
            passage = generate_unique_words(f"p{size}.{offset}", size)
            doc_id = len(records)
            records.append(
                (doc_id, f"{generate_unique_words(doc_id, offset)} {passage}")
            )
            records.append(
                (doc_id + 1, f"{generate_unique_words(doc_id + 1, 3)}\n{passage} end")
            )
            expected |= {
                doc_id: [],
                doc_id + 1: [{"start": 3, "length": size}] * (size >= 20),
            }
    result = remove_repeated_passages(create_documents_df(spark, records))
    assert collect_by_key(result, "doc_id", "removed_spans") == expected


def test_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 30)
    records = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage.upper()),
        (4, passage.replace(" ", "\xa0")),
        (5, f"{generate_text(2, 250_000)} {passage}"),
        (6, passage.replace(" ", " \r\n\x0b\x0c\t")),
        (7, "é " * 50_000),
        *[(8, generate_text(3))] * 3,
        *((doc_id, generate_text(4)) for doc_id in range(10, 300)),
    ]
    result = remove_repeated_passages(create_documents_df(spark, records))
    assert rows(result, *OUTPUT_COLUMNS) == sort_rows(
        brute_force_substring_dedup(records, 20)
    )


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert rows(remove_repeated_passages(create_documents_df(spark, []))) == []
    result = remove_repeated_passages(
        create_documents_df(spark, [(1, None), (2, "a  b")])
    )
    assert rows(result, *OUTPUT_COLUMNS) == [(1, 0, 0, ""), (2, 2, 0, "a b")]


def test_corpus_query_matches_reference_sql(spark, tiny_dir):
    expected = connect_corpus_db(tiny_dir).sql(
        build_statement("repeated_passage_removal")
    )
    assert_results_equal(
        repeated_passage_removal(spark, tiny_dir), expected.to_arrow_table()
    )
