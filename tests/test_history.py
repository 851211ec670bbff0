"""Tests for multi-year grade history and grade probabilities under sampling noise."""

import math
from itertools import accumulate

import numpy as np
import pytest
from chalkline.plans.preview import history
from chalkline.rules import PREVIEW_RULES
from chalkline.sources.tables import Sources
from chalkline.statements import build_statement
from tests.support import (
    assert_results_equal,
    connect_duckdb,
    create_df,
    collect_by_key,
    rows,
    write_sources,
)

GRADES_SCHEMA = """year int, system bigint, school bigint, final_average double, final_grade string,
    targeted_support int"""


def test_support_streaks_and_exits(spark):
    expected = {
        (2017, "D", 1): (1, False),
        (2018, "C-", 1): (2, False),
        (2019, "C", 0): (0, True),
        (2020, "A", 0): (0, False),
        (2021, "D", 1): (1, False),
        (2023, "D", 1): (1, False),
        (2024, None, 0): (0, False),
        (2025, "D", 1): (1, False),
        (2027, "B", 0): (0, False),
    }
    grades_df = create_df(
        spark,
        GRADES_SCHEMA,
        [(year, 1, 1, None, *outcome) for year, *outcome in expected],
    )
    streaks = collect_by_key(
        history.with_support_streaks(grades_df), "year", "support_years", "exited"
    )
    assert streaks == {case[0]: outcome for case, outcome in expected.items()}


def test_later_year_grades_match_2017_reference_on_shifted_data(spark, messy_dir):
    conn = connect_duckdb(messy_dir)
    # Use 2018 as both prior years, and remap 2017 so it only counts toward the bottom five.
    conn.sql(f"""CREATE OR REPLACE VIEW school_base AS
        SELECT * EXCLUDE (shifted)
            REPLACE (shifted AS year, n_on_track AS n_prof, n_mastered AS n_adv)
        FROM (FROM '{messy_dir}/school_base.parquet' UNION ALL BY NAME FROM later_school_base)
        JOIN (VALUES (2019, 2017), (2018, 2016), (2018, 2015), (2017, 2018)) t(year, shifted)
        USING (year)""")
    conn.sql("""CREATE OR REPLACE VIEW value_added AS
        SELECT * REPLACE (year - 2 AS year) FROM later_value_added""")
    conn.sql("""CREATE OR REPLACE VIEW reported_rates AS
        SELECT * REPLACE (year - 2 AS year), (n_students >= 30)::INT AS eligible,
            if(n_students >= 30, rate, NULL)::DECIMAL(18, 6) AS prior,
            round(prior + (100 - prior) * 0.0625, 1)::DOUBLE AS amo_target,
            round(prior + (100 - prior) * 0.125, 1)::DOUBLE AS amo_target_double
        FROM later_reported_rates""")
    absence_sql = """SELECT *, rate AS pct_chronically_absent FROM reported_rates
        WHERE measure_name = 'chronic_absence' AND year = 2016"""
    expected = conn.sql(
        build_statement(
            "preview_final_grades", school_chronic_absence_rates=absence_sql
        )
    )
    grades_df = history.grade_year(Sources(spark, messy_dir), 2019, PREVIEW_RULES).drop(
        "year"
    )
    assert_results_equal(grades_df, expected.to_arrow_table().select(grades_df.columns))


def test_adding_a_year_does_not_recompute_existing_partitions(
    spark, tmp_path, monkeypatch
):
    graded_years = []

    def fake_grade_year(sources, year, rules):
        graded_years.append(year)
        return create_df(spark, GRADES_SCHEMA, [(year, 1, 1, 1.0, "D", 1)])

    def compute_support_years(*later_years):
        source_dir = write_sources(
            tmp_path, later_school_base=[dict(year=y) for y in later_years]
        )
        history_df = history.multi_year_grade_history(
            spark, source_dir, str(tmp_path / "out")
        )
        return collect_by_key(history_df, "year", "support_years")

    monkeypatch.setattr(history, "grade_year", fake_grade_year)
    assert compute_support_years(2018) == {2017: 1, 2018: 2}
    initial_files = set(tmp_path.glob("out/*/*/year=*/*.parquet"))
    assert compute_support_years(2018, 2019, 2021) == {
        2017: 1,
        2018: 2,
        2019: 3,
        2021: 1,
    }
    assert sorted(graded_years) == [2017, 2018, 2019, 2021]
    assert initial_files and initial_files < set(
        tmp_path.glob("out/*/*/year=*/*.parquet")
    )
    assert compute_support_years(2018, 2019, 2020, 2021)[2021] == 5


def test_changed_source_year_is_logged_and_can_be_regraded(
    spark, tmp_path, monkeypatch, caplog
):
    def compute_support_years(support_flag, n_tests, **options):
        def fake_grade_year(sources, year, rules):
            return create_df(
                spark, GRADES_SCHEMA, [(year, 1, 1, 1.0, "D", support_flag)]
            )

        monkeypatch.setattr(history, "grade_year", fake_grade_year)
        counts = [dict(year=2018, valid_tests=n_tests), dict(year=2019)]
        source_dir = write_sources(tmp_path, later_school_base=counts)
        history_df = history.multi_year_grade_history(
            spark, source_dir, str(tmp_path / "out"), **options
        )
        return [years for _, years in rows(history_df, "year", "support_years")]

    assert compute_support_years(1, 30) == compute_support_years(0, 30) == [1, 2, 3]
    assert "changed" not in caplog.text
    assert compute_support_years(0, 31) == [1, 2, 3]
    assert (
        compute_support_years(0, 31, regrade_from=2018)
        == compute_support_years(1, 31)
        == [1, 0, 0]
    )
    assert caplog.text.count("changed") == caplog.text.count("2018 changed") == 1
