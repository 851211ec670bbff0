"""Tests for audits and reports, using hand-computed cases."""

from datetime import date

import pytest

from chalkline.plans.modeling.plan import ModelingRun
from chalkline.plans.preview import outputs
from chalkline.plans.preview.plan import PreviewRun
from chalkline.reports import audits, districts, margins, outcomes, sensitivity
from chalkline.students.transfers import student_transfer_flows
from chalkline.vocabulary import IS_ALL_STUDENTS
from tests.support import collect_by_key, rows, create_df_from_dicts, write_sources
from tests.test_preview_rules import create_evidence_df


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on sources containing only the given rows."""
    return lambda job, **records: job(spark, write_sources(tmp_path, **records))


@pytest.fixture
def assume(spark, monkeypatch):
    """Return a function that stubs a preview output's step with the given rows for all runs."""

    def stub_step(output, records, run_class=PreviewRun):
        df = create_df_from_dicts(spark, output.schema, records, system=1)
        monkeypatch.setattr(run_class, output.name.removeprefix("preview_"), df)

    return stub_step


def test_school_key_audit_reports_directory_mismatches(run):
    base = [
        dict(year=2015, system_name="D", school_name=name) for name in ("S", "s", None)
    ]
    result = run(
        audits.audit_school_keys,
        school_directory=[{}, dict(school=2)],
        school_base=[*base, {}, dict(school=3), dict(school=3)],
    )
    assert collect_by_key(
        result.filter("source = 'school_base'"), "school", "problem", "n_rows"
    ) == {
        1: ("name_mismatch", 2),
        2: ("not_in_source", 0),
        3: ("not_in_directory", 2),
    }


def test_subgroup_labels_require_exact_match(run):
    base = [dict(subgroup="ED", system=system) for system in (1, 1, 2)] + [
        dict(subgroup="ed")
    ]
    result = run(audits.audit_subgroup_labels, school_base=base)
    assert collect_by_key(result, "label", "standard_name", "n_rows", "n_schools") == {
        "ED": ("Economically Disadvantaged", 3, 2),
        "ed": (None, 1, 1),
    }


def test_count_audit_reports_rule_violations(run):
    base = [
        *[dict(valid_tests=10, n_on_track=6, n_mastered=5)] * 2,
        dict(valid_tests=10, n_mastered=10, enrolled=9, tested=10, grade=None),
        dict(n_mastered=1, enrolled=9, tested=9, grad_cohort=1, grad_count=2),
        dict(valid_tests=33, grade="All Grades"),
    ]
    assert collect_by_key(
        run(audits.audit_test_counts, school_base=base), "rule", "amount"
    ) == {
        "successes_over_tests": 2,
        "tested_over_enrolled": 1,
        "graduates_over_cohort": 1,
        "repeated_row": 1,
        "subtotal_mismatch": -3,
    }


def test_attendance_funnel_counts_rows_at_each_stage(run):
    spans = [
        dict(student_key=1, grade="P3"),
        dict(student_key=2),
        dict(student_key=2, isp_days=None),
        dict(student_key=3, isp_days=45),
        dict(student_key=3, isp_days=45, begin_date=None),
        dict(student_key=4, isp_days=89),
        dict(student_key=5),
    ]
    demographics = [dict(student_key=3)]
    funnel = run(
        audits.audit_attendance_funnel,
        attendance_spans=spans,
        school_calendars=[{}],
        student_demographics=demographics,
    )
    assert rows(funnel) == [(1, 1, 7, 6, 5, 4, 3, 2, 1)]


def test_double_enrolment_audit(run):
    enrolments = [(1, 1, 90), (1, 2, 90), (2, 1, 171), (2, 2, 10), (3, 1, 180)]
    result = run(
        audits.audit_double_enrolment,
        attendance_spans=[
            dict(student_key=k, school_no=s, isp_days=d) for k, s, d in enrolments
        ],
        school_calendars=[{}, dict(school_no=2)],
    )
    assert rows(result) == [(1, 1, 3, 1, 1), (1, 2, 2, 1, 1)]


def test_transfer_flows_merge_consecutive_spans_at_same_school(run):
    autumn = date(2015, 8, 3)
    winter = date(2015, 12, 1)
    spring = date(2016, 3, 1)
    enrolments = [
        # Two spans merge into exactly half a year with 10% absence; the student re-enrols later.
        (1, 1, autumn, 45, 9),
        (1, 1, winter, 45, 0),
        (1, 2, winter, 10, 1),
        (1, 3, winter, None, 5),
        (1, 1, spring, 10, 0),
        (2, 1, autumn, 89, 9),
        (2, 2, winter, 10, 0),
        (3, 1, None, 10, 5),
        (3, 2, winter, 10, 0),
    ]
    spans = [
        dict(
            student_key=key,
            school_no=school,
            begin_date=day,
            isp_days=days,
            cnt_total=absent,
        )
        for key, school, day, days, absent in enrolments
    ]
    calendars = [{}, dict(school_no=3)]
    assert rows(
        run(student_transfer_flows, attendance_spans=spans, school_calendars=calendars)
    ) == [
        (1, 1, 1, 2, 2, 2, 2, 1, 1),
        (1, 2, 1, 3, 1, 1, 1, 0, 0),
        (1, 3, 1, 1, 1, 1, 0, 1, 0),
    ]


def test_transfer_student_counts_for_state_but_neither_district(run):
    enrolments = [(1, 1, 45, 9), (1, 2, 45, 0), (2, 1, 90, 8), (3, 1, 180, 18)]
    spans = [
        dict(student_key=k, district_no=s, isp_days=d, cnt_total=a)
        for k, s, d, a in enrolments
    ]
    calendars = [{}, dict(district_no=2)]
    rates = run(
        districts.district_state_chronic_absence,
        attendance_spans=spans,
        school_calendars=calendars,
    )
    actual = collect_by_key(
        rates.filter(IS_ALL_STUDENTS), "system", "n_students", "pct_chronically_absent"
    )
    assert actual == {None: (3, 66.7), 1: (2, 50.0)}


def test_subgroup_below_min_n_at_every_school_has_district_gap(run):
    base = [
        dict(school=school, subgroup="Asian", valid_tests=15, n_mastered=5)
        for school in (1, 2)
    ]
    base += [
        dict(valid_tests=80, n_on_track=41),
        dict(subgroup="White", valid_tests=29),
    ]
    gaps = run(
        districts.district_state_success_gaps,
        school_base=base,
        school_directory=[{}, dict(school=2)],
    )
    assert collect_by_key(
        gaps.filter("scope = 'district'"), "subgroup", "pct_on_mastered", "gap"
    ) == {
        "All Students": (51.3, 0.0),
        "Asian": (33.3, -18.0),
        "White": (None, None),
    }


def test_minimum_n_sensitivity(run):
    base = [
        dict(valid_tests=10),
        dict(subject="ELA", valid_tests=29),
        dict(school=2, valid_tests=30),
    ]
    result = run(
        sensitivity.minimum_n_sensitivity,
        school_base=base,
        school_directory=[{}, dict(school=2)],
    )
    assert collect_by_key(
        result, "min_n", "n_rated", "tests_counted", "pct_tests_counted"
    ) == {
        10: (2, 69, 100.0),
        20: (2, 59, 85.5),
        30: (1, 30, 43.5),
        40: (0, 0, 0.0),
    }


def test_absence_threshold_sensitivity(run):
    spans = [
        dict(isp_days=100, cnt_total=15),
        dict(student_key=2, isp_days=45, cnt_total=4),
    ]
    result = run(
        sensitivity.absence_rule_sensitivity,
        attendance_spans=spans,
        school_calendars=[{}],
    )
    two_student_rates = (100.0, 50.0, 50.0, 0.0)
    one_student_rates = (100.0, 100.0, 100.0, 0.0)
    assert set(
        rows(result, "min_enrolled_pct", "absent_pct", "pct_chronically_absent")
    ) == {
        (min_enrolled_pct, absent_pct, rate)
        for min_enrolled_pct, rates in (
            (0, two_student_rates),
            (25, two_student_rates),
            (50, one_student_rates),
        )
        for absent_pct, rate in zip((5, 10, 15, 20), rates)
    }


def test_blend_weight_sensitivity_and_grade_levers(spark, run, monkeypatch):
    school = dict(school=1, all_achievement=4.0, subgroups_achievement=1.0)
    monkeypatch.setattr(
        PreviewRun, "school_evidence", create_evidence_df(spark, [school])
    )
    blends = run(sensitivity.blend_weight_sensitivity)
    assert collect_by_key(
        blends, "all_students_pct", "final_average", "final_grade", "regraded"
    ) == {
        40: (2.2, "B", False),
        50: (2.5, "B", False),
        60: (2.8, "B", False),
        80: (3.4, "A", True),
        100: (4.0, "A", True),
    }
    assert rows(run(margins.preview_grade_levers)) == [
        (1, 1, "achievement", 50, 2.8, "B", 3.2, "A")
    ]


def test_borderline_schools_have_cutoff_within_confidence_interval(run, assume):
    schools = [(1, 1, 30.0), (2, 1, 40.4), (3, 0, 50.0), (4, 0, 60.0)]
    eligible = dict(pool="K8", designation_ineligible=0, valid_tests=100)
    records = [
        dict(eligible, school=s, bottom_five=flag, pct_on_mastered=r)
        for s, flag, r in schools
    ]
    assume(outputs.BOTTOM_FIVE, records)
    assert collect_by_key(
        run(margins.bottom_five_borderline), "school", "lower_bound_ci"
    ) == {
        2: 31.3,
        3: 40.4,
    }


def test_outcome_reports(run, assume):
    graded = [(1, "A-", 1, 3.5), (2, "D", 1, 1.0), (3, "F", 0, 3.0), (4, None, 0, None)]
    preview_grades = [
        dict(school=s, final_grade=g, targeted_support=t, final_average=a)
        for s, g, t, a in graded
    ]
    modeling_grades = [
        dict(school=school, final_grade="D", targeted_support=1) for school in (1, 3, 5)
    ]
    assume(outputs.FINAL_GRADES, preview_grades)
    assume(outputs.FINAL_GRADES, modeling_grades, ModelingRun)
    assume(outputs.BOTTOM_FIVE, [dict(school=3, bottom_five=1)])
    participation = [
        dict(school=3, subgroup=name, meet_95_participation=int(name == "c"))
        for name in "bca"
    ]
    assume(outputs.PARTICIPATION_SUBGROUPS, participation)

    school_sizes = [
        dict(measure_name="chronic_absence", school=n, n_students=10**n)
        for n in (1, 2, 3)
    ]
    report = run(outcomes.district_grade_report, reported_rates=school_sizes)
    assert rows(report) == [(1, 4, 1, 0, 0, 1, 1, 1, 2, 1110, 1100, 2.5)]

    title_1_sources = dict(
        school_directory=[dict(school=3)], title_1_list=[dict(school_id="001-0003")]
    )
    reasons = run(outcomes.failing_school_reasons, **title_1_sources)
    assert rows(reasons) == [(1, 3, True, False, ["a", "b"], "B", 1)]

    assert rows(run(outcomes.grade_transitions)) == [
        ("D", "A", 1, 1, 33.3),
        ("D", "F", 1, 0, 33.3),
        ("D", "absent", 1, 0, 33.3),
        ("absent", "D", 1, 0, 50.0),
        ("absent", "ungraded", 1, 0, 50.0),
    ]
