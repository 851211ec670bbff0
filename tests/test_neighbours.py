"""Grid-based nearest neighbour search matches brute force without comparing all pairs."""

import random
import re

import pytest

from chalkline.operators.neighbours import find_nearest_neighbours
from tests.support import create_df, sort_rows, get_physical_plan, rows

POINTS_SCHEMA = "id int, pool string, x bigint, y bigint, z bigint"


def brute_force_knn(records, k):
    valid_records = [record for record in records if None not in record[2:]]
    for query_id, pool, *point in valid_records:
        candidates = sorted(
            (
                sum((a - b) ** 2 for a, b in zip(point, other_point, strict=True)),
                other_id,
            )
            for other_id, other_pool, *other_point in valid_records
            if other_pool == pool and other_id != query_id
        )
        yield from (
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(candidates[:k], 1)
        )


@pytest.mark.parametrize("remote", [5000, -(10**12)], ids=["in 64 bits", "in decimals"])
def test_knn_matches_brute_force_with_clusters_ties_and_outliers(spark, remote):
    rng = random.Random(remote)
    points = [
        ("a", *(round(rng.gauss(0, stddev)) for _ in "xyz"))
        for stddev in (1, 9, 300) * 150
    ]
    points += [("a", 7, 7, 7)] * 200 + [("a", remote, 0, remote), ("a", 0, None, 0)]
    points += [(None, *(rng.choice([0, 63, 64]) for _ in "xyz")) for _ in range(30)]
    points += [
        ("few", 0, 0, 0),
        ("few", remote, 1, 1),
        ("few", 0, 0, 0),
        ("alone", 1, 1, 1),
    ]
    records = [
        (row_id, *point) for row_id, point in enumerate(rng.sample(points, len(points)))
    ]
    neighbours_df = find_nearest_neighbours(
        create_df(spark, POINTS_SCHEMA, records), "pool", ["id"], "xyz", 5
    )
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(neighbours_df))
    result_df = neighbours_df.selectExpr(
        "id", "rank", "squared_distance", "neighbour.id AS other"
    )
    assert rows(result_df) == sort_rows(brute_force_knn(records, 5))


def test_empty_and_single_row_inputs_have_no_neighbours(spark):
    for records in ([], [(1, "a", 0, 0, 0)]):
        assert find_nearest_neighbours(
            create_df(spark, POINTS_SCHEMA, records), "pool", ["id"], "xyz", 3
        ).isEmpty()
