"""Test that a salted join matches an unsalted lookup join and spreads skewed keys evenly."""

from chalkline.llm.corpus import get_shuffle_partitions
from chalkline.llm.salting import salted_join
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from tests.support import rows


def test_salted_join_handles_skewed_null_and_unmatched_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END"
    skewed_df = project(spark.range(9000), "id", key=key_expr)
    lookup_df = project(spark.range(-1, 6000), key="nullif(id, -1)", value="id * id")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
    assert rows(joined_df.drop("salt")) == rows(
        join_lookup(skewed_df, lookup_df, ["key"])
    )

    bucket_counts = rows(aggregate(joined_df, ["key", "salt"], n_rows="count(*)"))
    assert {key for key, salt, _ in bucket_counts if salt} == {0, None}
    assert max(
        n_rows for *_, n_rows in bucket_counts
    ) < 1.2 * 9000 / get_shuffle_partitions(skewed_df)
