"""Test that the Bloom filter has no false negatives, and few false positives unless saturated."""

from chalkline.llm import sieve
from tests.support import get_physical_plan


def test_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() == 200_000 - unmatched_df.count() < 22_000
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    candidates_df, _ = sieve.split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 4), "id"
    )
    assert candidates_df.filter("id % 4 = 0").count() == 50_000
