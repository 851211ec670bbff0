"""Tests comparing the shared operators with brute-force results."""

import random
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from chalkline.operators.frames import project
from chalkline.operators.joins import (
    DuplicateKeyError,
    join_on_unique_keys,
    join_lookup,
    require_unique_keys,
)
from chalkline.operators.ranking import with_percentiles, with_rank
from chalkline.operators.scoring import (
    GRADE_COLUMNS,
    targeted_support,
    with_weighted_average,
)
from chalkline.operators.subgroups import (
    fill_missing_subgroups,
    explode_subgroups,
    select_underserved_rows,
)
from chalkline.operators.suppression import suppress_small_cells
from chalkline.rules import PREVIEW_RULES
from chalkline.storage.outputs import build_columns_ddl
from chalkline.vocabulary import STANDARD_SUBGROUP_NAMES
from tests.support import create_df, round_half_up, sort_rows, collect_by_key, rows


@pytest.fixture(scope="module")
def scores():
    """Return (id, pool, score) rows. About a third share one score; pool and score are nullable."""
    rng = random.Random(1)
    values = [*(tenths / 10 for tenths in range(40)), *[2.0] * 20, *[None] * 5]
    return [
        (i, rng.choice(["HS", "K8", "K8", None]), rng.choice(values))
        for i in range(400)
    ]


def get_pool_scores(scores, pool):
    return [
        value for _, row_pool, value in scores if row_pool == pool and value is not None
    ]


def test_ties_share_the_highest_percentile(spark, scores):
    df = create_df(spark, "id int, pool string, x double", scores)
    percentiles = collect_by_key(
        with_percentiles(df, ["pool"], up="x", down="-x"), "id", "up", "down"
    )
    for i, pool, x in scores:
        peers = get_pool_scores(scores, pool)
        counts = (
            []
            if x is None
            else [sum(p <= x for p in peers), sum(p >= x for p in peers)]
        )
        expected = tuple(round_half_up(Fraction(100 * n, len(peers))) for n in counts)
        assert percentiles[i] == (expected or (None, None))


def test_ties_share_the_lowest_rank(spark, scores):
    df = create_df(spark, "id int, pool string, x double", scores)
    ranks = collect_by_key(
        with_rank(df, ["pool"], "x", "place"), "id", "place", "n_peers"
    )
    for i, pool, x in scores:
        peers = get_pool_scores(scores, pool)
        expected = (
            (None, None) if x is None else (1 + sum(p < x for p in peers), len(peers))
        )
        assert ranks[i] == expected


def test_join_lookup_matches_null_keys(spark):
    left_df = create_df(
        spark, "k int, a string", [(1, "one"), (None, "none"), (2, "two"), (0, "zero")]
    )
    right_df = create_df(spark, "k int, b int", [(1, 10), (None, 99)])
    actual = collect_by_key(join_lookup(left_df, right_df, ["k"]), "a", "b")
    assert actual == {"one": 10, "none": 99, "two": None, "zero": None}


def test_join_on_unique_keys_keeps_only_keys_from_driving_tables(spark):
    first_df = create_df(spark, "k int, a int", [(1, 10), (2, None)])
    second_df = create_df(spark, "k int, b string", [(2, "x"), (3, "y")])
    lookup_df = create_df(spark, "k int, c boolean", [(3, False), (4, True)])
    joined_df = join_on_unique_keys(
        ["k"], {"first": first_df, "second": second_df}, {"extra": lookup_df}
    )
    assert rows(joined_df) == [
        (1, 10, None, None),
        (2, None, "x", None),
        (3, None, "y", False),
    ]


def test_join_on_unique_keys_rejects_duplicate_key_even_if_unmatched(spark):
    driving_df = create_df(spark, "k int, a int", [(1, 10)])
    duplicates_df = create_df(spark, "k int, b int", [(7, 1), (7, 1)])
    with pytest.raises(PySparkException, match=r"growth repeats the key \{7\}"):
        join_on_unique_keys(
            ["k"], {"achievement": driving_df}, {"growth": duplicates_df}
        ).select("a").collect()


def test_require_unique_keys_reports_duplicate_key(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (1, 2), (2, 2)])
    require_unique_keys(df, ["a", "b"], "pairs")
    with pytest.raises(DuplicateKeyError, match=r"pairs repeats the key \(1,\)"):
        require_unique_keys(df, ["a"], "pairs")


def test_small_cells_are_zeroed_without_dropping_rows(spark):
    cells_df = create_df(
        spark, "id int, n int, hits int", [(1, 29, 20), (2, 30, 20), (3, None, 40)]
    )
    assert rows(suppress_small_cells(cells_df, 30, "n", "hits")) == [
        (1, 0, 0),
        (2, 30, 20),
        (3, 0, 0),
    ]


def test_explode_subgroups_emits_one_row_per_matching_subgroup(spark):
    students_df = create_df(
        spark, "id int, poor boolean", [(1, True), (2, False), (3, None)]
    )
    exploded_df = explode_subgroups(students_df, [("all", "true"), ("poor", "poor")])
    assert rows(exploded_df, "id", "subgroup") == [
        (1, "all"),
        (1, "poor"),
        (2, "all"),
        (3, "all"),
    ]


def test_fill_missing_subgroups_adds_observed_subgroups_to_each_school(spark):
    schema = "system long, school long, subgroup string, x int"
    records = [(1, 1, "Asian", 5), (1, 1, "White", None), (2, 1, "White", 7)]
    assert rows(fill_missing_subgroups(create_df(spark, schema, records))) == sort_rows(
        [*records, (2, 1, "Asian", None)]
    )


def test_super_subgroup_is_used_only_as_fallback(spark):
    averages = {
        1: {"super": 2.0, "ed": None, "all": 3.0, "white": 3.0},
        2: {"super": 2.0, "ed": 1.0},
        3: {"super": None, "ed": 1.0},
    }
    df = create_df(
        spark,
        "system long, school long, code string, subgroup string, subgroup_average double",
        [
            (1, school, code, STANDARD_SUBGROUP_NAMES[code], average)
            for school, subgroups in averages.items()
            for code, average in subgroups.items()
        ],
    )
    actual = rows(select_underserved_rows(df), "school", "code")
    assert actual == [(1, "ed"), (1, "super"), (2, "ed"), (3, "ed"), (3, "super")]


@pytest.mark.parametrize(
    "pool, points, total_weight, average",
    [
        ("K8", (4, 2, None, None, 0, 1), 100, 2.6),
        ("K8", (4, 2, None, None, 0, None), 100, 2.8),
        ("K8", (4, 2, 0, 0, 0, None), 100, 2.8),
        ("HS", (4, 3, 2, 1, 0, 4), 100, 2.7),
        ("HS", (4, 3, 2, 1, 0, None), 100, 2.6),
        ("HS", (None, None, 4, 3, None, None), 25, 3.2),
        ("HS", (None,) * 6, 0, None),
    ],
)
def test_weights_adjust_for_missing_indicators(
    spark, pool, points, total_weight, average
):
    df = create_df(
        spark,
        f"pool string, {build_columns_ddl(GRADE_COLUMNS, 'int')}",
        [(pool, *points)],
    )
    scored_df = with_weighted_average(df, PREVIEW_RULES)
    assert rows(scored_df, "total_weight", "subgroup_average") == [
        (total_weight, average)
    ]


def test_targeted_support_counts_unranked_schools_in_cutoff_and_flags_all_ties(spark):
    failing_id, ineligible_id, low_weight_id = 1, 2, 3
    averages = {
        failing_id: 0.0,
        ineligible_id: 0.1,
        low_weight_id: 0.2,
        4: 1.0,
        5: 1.5,
        6: 1.5,
    }
    averages.update(dict.fromkeys(range(7, 23), 3.0))
    scores_df = project(
        create_df(spark, "school long, subgroup_average double", averages.items()),
        "*",
        system="1L",
        pool="'K8'",
        subgroup="'Asian'",
        designation_ineligible=f"int(school = {ineligible_id})",
        total_weight=f"IF(school = {low_weight_id}, 55, 60)",
    )
    failing_records = [(1, failing_id, True), (1, 99, True)]
    schools_df = create_df(
        spark, "system long, school long, failing boolean", failing_records
    )
    flags_df = targeted_support(
        scores_df, schools_df, STANDARD_SUBGROUP_NAMES, PREVIEW_RULES
    )
    assert collect_by_key(flags_df, "school", "targeted_support") == {
        **dict.fromkeys((failing_id, ineligible_id, low_weight_id, 99)),
        **dict.fromkeys((4, 5, 6), 1),
        **dict.fromkeys(range(7, 23), 0),
    }
