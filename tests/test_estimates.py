"""Sketch-based estimates match the exact values within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from chalkline.operators.frames import project
from chalkline.reports import estimates
from chalkline.statements import prepend_dependency_ctes
from tests.support import connect_duckdb, rows


def assert_percentiles(result, exact_rows):
    """Check approximate percentiles against `exact_rows`, given as (*group_keys, value) tuples."""
    groups = defaultdict(list)
    for *key, value in exact_rows:
        groups[tuple(key)].append(value)
    percentiles_by_group = defaultdict(dict)
    for *key, percentile, size, value in rows(result):
        values = sorted(groups[tuple(key)])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 1 + size / estimates.QUANTILE_ACCURACY
        assert size == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance
        percentiles_by_group[tuple(key)][percentile] = value
    assert percentiles_by_group.keys() == groups.keys()
    for by_percentile in percentiles_by_group.values():
        assert [by_percentile[p] for p in sorted(by_percentile)] == sorted(
            by_percentile.values()
        )


def test_quintile_cuts(spark, messy_dir):
    exact_sql = """
        SELECT year, pool, subgroup, pct_prof_adv
        FROM modeling_success_rates JOIN modeling_grade_pools USING (system, school)
        WHERE subject = 'Success Rate' AND designation_ineligible = 0 AND valid_tests > 0"""
    rates = connect_duckdb(messy_dir).sql(prepend_dependency_ctes(exact_sql)).fetchall()
    assert_percentiles(estimates.approx_quintile_cuts(spark, messy_dir), rates)


def test_absence_quantiles(spark, messy_dir):
    exact_sql = """
        SELECT unnest(['district', 'state']), unnest([system, NULL]), grade_band,
               100 * n_absences / isp_days
        FROM student_chronic_absence WHERE half_year"""
    absence_rates = (
        connect_duckdb(messy_dir).sql(prepend_dependency_ctes(exact_sql)).fetchall()
    )
    assert_percentiles(
        estimates.approx_absence_quantiles(spark, messy_dir), absence_rates
    )


def test_headcounts(spark, messy_dir):
    exact_sql = """
        SELECT system, school, count(*), count(DISTINCT student_key)
        FROM graded_attendance GROUP BY ROLLUP (system, school)"""
    exact_counts = {
        row[:2]: row[2:]
        for row in connect_duckdb(messy_dir)
        .sql(prepend_dependency_ctes(exact_sql))
        .fetchall()
    }
    estimated = rows(estimates.approx_student_headcounts(spark, messy_dir))
    assert len(estimated) == len(exact_counts)
    for scope, system, school, n_rows, n_students in estimated:
        assert scope == ["school", "district", "state"][[system, school].count(None)]
        assert n_rows == exact_counts[system, school][0]
        assert n_students == pytest.approx(exact_counts[system, school][1], rel=0.03)


def test_headcounts_are_unaffected_by_duplicates_and_row_order(spark):
    def estimate(n_rows, n_partitions):
        spans_df = project(
            spark.range(n_rows, numPartitions=n_partitions),
            student_key="id * 7 % 100000",
            district_no="1L",
            school_no="IF(student_key < 70000, 0L, student_key % 3)",
            grade="'K'",
            cnt_total="0",
        )
        return rows(
            estimates.estimate_headcounts(spans_df), "scope", "school", "n_students"
        )

    assert estimate(100_000, 1) == estimate(300_000, 7)
