"""Tests comparing sweep-line interval operators with brute-force daily calculations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest

from chalkline.operators.intervals import (
    coverage,
    interval_join,
    merge_intervals,
    with_overlaps,
)
from chalkline.students.concurrent import concurrent_enrolment_days
from chalkline.students.membership import classmate_absence_exposure, monthly_membership
from tests.support import create_df, sort_rows, collect_by_key, rows, write_sources

INTERVALS_SCHEMA = "id int, key int, first_day date, last_day date"


def date_from_offset(offset):
    return None if offset is None else date(2016, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def intervals(spark):
    """Return a DataFrame of random intervals and a (key, day range) pair for each interval."""
    rng = random.Random(1)
    records = []
    day_ranges = []
    for row_id in range(900):
        key = rng.choice([None, 0, 0, 0, *range(150)])
        start = rng.randrange(40)
        end = rng.choice([None, *range(start - 2, start + 12)])
        records.append((row_id, key, date_from_offset(start), date_from_offset(end)))
        day_ranges.append((key, range(start, start if end is None else end + 1)))
    return create_df(spark, INTERVALS_SCHEMA, records).repartition(3), day_ranges


def test_coverage_and_merged_intervals_match_daily_counts(intervals):
    df, day_ranges = intervals
    depths = Counter((key, day) for key, days in day_ranges for day in days)

    def iter_runs(transform):
        for key in {key for key, _ in day_ranges}:
            for value, run in groupby(
                range(60), lambda day: transform(depths[key, day])
            ):
                if value and (run := list(run)):
                    yield key, date_from_offset(run[0]), date_from_offset(
                        run[-1]
                    ), value

    columns = ("key", "first_day", "last_day")
    assert rows(coverage(df, ["key"]), *columns, "depth") == sort_rows(iter_runs(int))
    assert rows(merge_intervals(df, ["key"])) == sort_rows(
        run[:3] for run in iter_runs(bool)
    )


def test_overlaps_match_daily_counts(intervals):
    df, day_ranges = intervals
    depths = Counter((key, day) for key, days in day_ranges for day in days)
    expected = {}
    for row_id, (key, days) in enumerate(day_ranges):
        shared_dates = [date_from_offset(day) for day in days if depths[key, day] > 1]
        apportioned_days = pytest.approx(sum(1 / depths[key, day] for day in days))
        if days:
            expected[row_id] = (
                len(shared_dates),
                *(shared_dates[:1] + shared_dates[-1:] or [None] * 2),
                apportioned_days,
            )
    columns = ("shared_days", "first_shared", "last_shared", "apportioned_days")
    assert collect_by_key(with_overlaps(df, ["key"]), "id", *columns) == expected


def test_interval_join_matches_nested_loop_join(intervals):
    df, day_ranges = intervals
    right_rows = [
        (key, days, n % 7 - 2)
        for n, (key, days) in enumerate(day_ranges)
        if n % 3 and n % 5
    ]
    expected = {}
    for row_id, (key, left_days) in enumerate(day_ranges):
        matches = [
            (days, weight)
            for right_key, days, weight in right_rows
            if right_key == key and {*left_days} & {*days}
        ]
        expected[row_id] = {
            "met": sum(weight for _, weight in matches),
            "begun": sum(weight for days, weight in matches if days[0] in left_days),
            "ended": sum(weight for days, weight in matches if days[-1] in left_days),
            "days": sum(
                weight * len({*left_days} & {*days}) for days, weight in matches
            ),
        }
    weight_expr = "IF(id % 5 > 0, id % 7 - 2, NULL)"
    joined_df = interval_join(df, df.filter("id % 3 > 0"), ["key"], sums=weight_expr)
    assert collect_by_key(joined_df, "id", "sums") == expected


def test_interval_join_does_not_materialize_row_pairs(spark):
    n_rows = 200_000
    n_days = (date.max - date(1960, 1, 1)).days + 1
    interval_exprs = (
        "1 AS key",
        "DATE '1960-01-01' AS first_day",
        f"DATE '{date.max}' AS last_day",
    )
    df = spark.range(n_rows).selectExpr(*interval_exprs)
    joined_df = interval_join(df, df, ["key"], crowd="1").select(
        "crowd.met", "crowd.days"
    )
    assert rows(joined_df.groupBy("met", "days").count()) == [
        (n_rows, n_rows * n_days, n_rows)
    ]


def test_monthly_membership_and_classmate_absence_exposure(spark, tmp_path):
    spans = [
        dict(begin_date=date_from_offset(0), end_date=date_from_offset(19)),
        dict(begin_date=date_from_offset(10), end_date=date_from_offset(39)),
        dict(
            student_key=2,
            begin_date=date_from_offset(30),
            end_date=date_from_offset(34),
            isp_days=5,
            cnt_total=1,
        ),
        dict(student_key=2, begin_date=date_from_offset(38), isp_days=5),
        dict(
            student_key=3,
            begin_date=date_from_offset(0),
            end_date=date_from_offset(4),
            grade="06",
            isp_days=0,
        ),
        dict(student_key=4, begin_date=None),
    ]
    source_dir = write_sources(tmp_path, attendance_spans=spans)
    assert rows(
        monthly_membership(
            spark,
            source_dir,
            year_start=date_from_offset(1),
            year_end=date_from_offset(50),
        )
    ) == [
        (1, 1, "05", date_from_offset(0), 2, 1, 0, 31, 31 / 30),
        (1, 1, "05", date_from_offset(31), 3, 1, 3, 26, 26 / 20),
        (1, 1, "06", date_from_offset(0), 1, 0, 1, 4, 4 / 30),
        (1, 1, "06", date_from_offset(31), 0, 0, 0, 0, 0),
    ]
    assert rows(
        classmate_absence_exposure(spark, source_dir, year_end=date_from_offset(50))
    ) == [
        (1, 1, "05", 1, False, 40, 7, 7, 7 / 40, 1),
        (1, 1, "05", 2, True, 18, 7, 0, 7 / 18, 0),
        (1, 1, "06", 3, None, 5, 0, 0, 0, None),
    ]


def test_concurrent_enrolment_days(spark, tmp_path):
    may = [None, *(date(2016, 5, day) for day in range(1, 32))]
    spans = [
        dict(begin_date=may[1], end_date=may[20]),
        dict(begin_date=may[11], end_date=may[25], grade="06"),
        dict(school_no=2, begin_date=may[22]),
        dict(school_no=3, begin_date=may[25], end_date=date.max),
        dict(school_no=4, begin_date=may[9], end_date=may[8]),
        dict(school_no=5, begin_date=None),
        dict(student_key=2, end_date=may[9]),
        dict(student_key=2, school_no=2, begin_date=may[10]),
    ]
    result_df = concurrent_enrolment_days(
        spark, write_sources(tmp_path, attendance_spans=spans)
    )
    days_to_max_date = (date.max - may[24]).days
    assert rows(result_df) == [
        (1, 1, 1, 25, 4, may[22], may[25], pytest.approx(21 + 3 / 2 + 1 / 3)),
        (1, 2, 1, 10, 10, may[22], may[31], pytest.approx(9 / 2 + 1 / 3)),
        (
            1,
            3,
            1,
            days_to_max_date,
            7,
            may[25],
            may[31],
            pytest.approx(days_to_max_date - 4 + 1 / 3, abs=1e-6),
        ),
    ]
