"""Check the student panel, cross-source audits and absence cube against hand-computed results."""

from collections import Counter
from decimal import Decimal

import pytest

from chalkline.operators.frames import project
from chalkline.operators.frequent import find_heavy_hitter_candidates
from chalkline.reports.absence_cube import build_absence_cube
from chalkline.reports.placeholders import audit_placeholder_ids
from chalkline.reports.untested import (
    audit_untested_students,
    get_untested_students_table,
)
from chalkline.students.panel import get_panel_table, student_year_panel
from tests.support import (
    create_df,
    sort_rows,
    collect_by_key,
    get_physical_plan,
    rows,
    write_sources,
)


def make_assessment_record(student_key, year, **overrides):
    return (
        dict(student_key=student_key, year=year, system=1, school=1, grade=4)
        | overrides
    )


def test_panel_joins_sources_and_is_overwritten_on_rerun(spark, tmp_path):
    spans = [
        dict(school_no=3, isp_days=70, cnt_total=2),
        *(dict(school_no=4, isp_days=40, grade=grade) for grade in ("05", "06")),
        dict(student_key=2, school_no=9, isp_days=None),
    ]
    input_dir = write_sources(
        tmp_path / "in",
        attendance_spans=spans,
        student_scores=[
            make_assessment_record(2, 2016, math_score=score)
            for score in (300, 310, None)
        ]
        + [make_assessment_record(1, 2015, system=2, math_score=700)],
        student_bands=[make_assessment_record(1, 2015, school=8)],
        elpa_records=[
            dict(statestudentid=key, performancelevelcomposite=" 4 ")
            for key in (3, None)
        ],
        student_demographics=[dict(student_key=1, directcertecondis="Y")],
    )
    output_dir = str(tmp_path / "out")
    panel_df = student_year_panel(spark, input_dir, output_dir)
    assert rows(panel_df, *panel_df.columns[:7], "composite", "is_ed") == [
        (1, 2015, 1, 8, None, None, 700, None, True),
        (1, 2016, 1, 4, 150, 2, None, None, True),
        (2, 2016, 1, 9, 0, 0, 310, None, False),
        (3, 2016, None, None, None, None, None, Decimal(4), False),
    ]
    student_year_panel(
        spark, write_sources(tmp_path / "in", attendance_spans=spans[-1:]), output_dir
    )
    assert rows(get_panel_table(spark, output_dir).read(), "student_key", "year") == [
        (2, 2016)
    ]
    assert [path.name for path in tmp_path.glob("out/*/version=*/year=*")] == [
        "year=2016"
    ]


def test_untested_students_are_listed_with_prior_percentile(spark, tmp_path):
    spans = [dict(student_key=key) for key in (1, 2, 3)] + [
        dict(student_key=1, grade="06")
    ]
    spans += [dict(student_key=4, isp_days=89), dict(student_key=5, grade="10")]
    scores = [
        make_assessment_record(key, 2015, math_score=score)
        for key, score in ((1, 9), (2, 5), (4, 5), (5, 7))
    ]
    scores += [
        make_assessment_record(2, 2015, math_score=99, grade=None),
        make_assessment_record(2, 2015, math_score=5, grade=3),
    ]
    scores += [
        make_assessment_record(1, 2016, math_score=1, school=7),
        make_assessment_record(2, 2016, ela_score=1),
    ]
    tables = dict(attendance_spans=spans, student_scores=scores, school_calendars=[{}])
    audit_df = audit_untested_students(
        spark, write_sources(tmp_path, **tables), str(tmp_path)
    )
    assert rows(audit_df) == [
        (1, 1, "ELA", 3, 2, 0, None, None),
        (1, 1, "Math", 3, 2, 1, 100, 50),
    ]
    untested_rows = rows(
        get_untested_students_table(spark, str(tmp_path))
        .read()
        .drop("system", "school")
    )
    assert untested_rows == [
        ("ELA", 1, None),
        ("ELA", 3, None),
        ("Math", 2, 50),
        ("Math", 3, None),
    ]


def test_cube_distinguishes_totals_from_null_values(spark):
    records = [("B", True, True), ("B", False, False), (None, True, False)]
    students_df = create_df(
        spark, "race string, is_ed boolean, chronic boolean", records
    )
    cube_df = build_absence_cube(students_df, ["race", "is_ed"])
    assert get_physical_plan(cube_df).count("Scan") == 1
    assert rows(cube_df.filter("race IS NULL").drop("race")) == sort_rows(
        [
            (True, 0, 1, 0, 0.0),
            (None, 1, 1, 0, 0.0),
            (True, 2, 2, 1, 50.0),
            (False, 2, 1, 0, 0.0),
            (None, 3, 3, 1, 33.3),
        ]
    )


def test_saturated_sketch_finds_all_heavy_hitters_within_error_bound(spark):
    value_expr = "CASE WHEN id % 100 < 30 THEN -1 WHEN id % 100 < 40 THEN -(id % 100) ELSE id END"
    values_df = project(spark.range(0, 300_000, 1, 7), value=value_expr)
    exact_counts = Counter(values_df.toArrow()["value"].to_pylist())
    estimates = collect_by_key(
        find_heavy_hitter_candidates(values_df, [], "value", 100), "value", "estimate"
    )
    assert estimates == {
        value: pytest.approx(n, abs=1500)
        for value, n in exact_counts.items()
        if n >= 3000
    }


def test_placeholder_ids_are_counted_exactly(spark, tmp_path):
    spans = [dict(student_key=0, school_no=n % 3) for n in range(20)] + [
        dict(student_key=1)
    ] * 19
    input_dir = write_sources(
        tmp_path,
        attendance_spans=spans,
        student_bands=[make_assessment_record(0, 2015)],
    )
    assert rows(audit_placeholder_ids(spark, input_dir)) == [
        ("attendance_spans", 39, 20, 0, 20, 3),
        ("student_bands", 1, 20, None, None, None),
    ]
