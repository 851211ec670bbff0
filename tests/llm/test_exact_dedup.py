"""Tests for streaming exact deduplication: grouping, state recovery and byte comparison."""

import random
from collections import defaultdict

import pytest

from chalkline.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from chalkline.llm.queries import exact_duplicate_groups
from chalkline.statements import build_statement
from chalkline.storage.tables import StoredTable
from tests.llm.support import connect_corpus_db, create_documents_df, generate_text
from tests.support import assert_results_equal, sort_rows, rows

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_updates_groups_across_restarts_with_hash_collisions(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "a feed")
    state_dir = str(tmp_path / "state")

    def ingest_batch(records):
        create_documents_df(spark, records).write.parquet(input_dir, mode="append")
        # 256 digests for 400 texts force collisions that only byte comparison can resolve.
        return ExactDeduplicator(spark, input_dir, state_dir, digest_bytes=1).catch_up()

    original_append = StoredTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "append", append_then_fail)
        ingest_batch((n, f"text {n}") for n in range(400))

    groups = ingest_batch((1000 + n, f"TEXT {n}") for n in range(100))
    expected = [(n, n, 1, True) for n in range(100, 400)]
    expected += [
        (n + offset, n + 1000, 2, offset > 0)
        for n in range(100)
        for offset in (0, 1000)
    ]
    assert rows(groups, *OUTPUT_COLUMNS) == sort_rows(expected)


def test_removes_exact_duplicates(spark):
    long_text = generate_text(1, 300_000)
    expected = [
        (2, ""),
        (4, "äB"),
        (5, "Äb"),
        (6, "äb "),
        (8, long_text),
        (9, f"{long_text}!"),
    ]
    expected += [(10, "twice"), (10, "same id"), (None, "no id")]
    duplicates = [
        (1, None),
        (3, "äb"),
        (7, long_text.upper()),
        (10, "twice"),
        (None, "TWICE"),
    ]
    docs = create_documents_df(spark, expected + duplicates)
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text") == sort_rows(expected)


def test_duplicate_groups_match_reference(spark, tmp_path):
    rng, groups = random.Random(1), defaultdict(list)
    texts = [
        "".join(rng.choices("aAbäÄ ", k=rng.randint(0, 4))) or None for _ in range(3000)
    ]
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    create_documents_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/feed")
    result = ExactDeduplicator(
        spark, f"{tmp_path}/feed", f"{tmp_path}/state"
    ).catch_up()
    expected = (
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )
    assert rows(result, *OUTPUT_COLUMNS) == sort_rows(expected)


def test_empty_table(spark):
    assert rows(drop_exact_duplicates(create_documents_df(spark, []))) == []


def test_corpus_duplicate_groups_match_reference_sql(spark, small_dir):
    expected = connect_corpus_db(small_dir).sql(
        build_statement("exact_duplicate_groups")
    )
    assert_results_equal(
        exact_duplicate_groups(spark, small_dir), expected.to_arrow_table()
    )
