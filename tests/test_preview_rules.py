"""Tests for preview letter grades, using hand-computed cases on both sides of each threshold."""

from chalkline.operators.scoring import WEIGHT_COLUMNS
from chalkline.plans.preview import grades, outputs, reported
from chalkline.rules import PREVIEW_RULES
from chalkline.storage.outputs import build_columns_ddl
from chalkline.vocabulary import ALL_STUDENTS, INDICATORS
from tests.support import collect_by_key, rows, source, create_df_from_dicts

EVIDENCE_SCHEMA = f"""system bigint, school bigint, designation_ineligible int, bottom_five int,
    meet_all_participation int, priority_grad int, any_flag int, total_weight int,
    {build_columns_ddl(WEIGHT_COLUMNS, "int")},
    {build_columns_ddl((f"{side}_{name}" for side in ("all", "subgroups") for name in INDICATORS), "double")}"""


def create_evidence_df(spark, records):
    """Create an evidence DataFrame, defaulting to eligible schools graded on achievement only."""
    weights = dict(weight_achievement=50, total_weight=50)
    return create_df_from_dicts(
        spark, EVIDENCE_SCHEMA, records, system=1, designation_ineligible=0, **weights
    )


def test_final_grade_and_minus_suffix(spark):
    cases = [
        (3.1, {}, "A", 0),
        (3.0, {}, "B", 0),
        (2.1, {}, "B", 0),
        (2.0, dict(any_flag=0), "C", 0),
        (1.1, dict(bottom_five=0, meet_all_participation=1, priority_grad=0), "C", 0),
        (1.0, {}, "D", 1),
        (0.0, dict(any_flag=1), "D", 1),
        (None, dict(any_flag=1, weight_achievement=None, total_weight=0), None, 0),
        (4.0, dict(any_flag=1), "A-", 1),
        (3.0, dict(any_flag=1), "B-", 1),
        (2.0, dict(any_flag=1), "C-", 1),
        (4.0, dict(bottom_five=1), "F", 0),
        (4.0, dict(meet_all_participation=0, any_flag=1), "F", 1),
        (4.0, dict(priority_grad=1, any_flag=1), "F", 0),
        (
            None,
            dict(designation_ineligible=None, meet_all_participation=0, any_flag=1),
            "F",
            0,
        ),
        (0.0, dict(designation_ineligible=1, bottom_five=1, any_flag=1), None, 0),
    ]
    records = [
        dict(case[1], school=n, all_achievement=case[0]) for n, case in enumerate(cases)
    ]
    graded = grades.grade_schools(create_evidence_df(spark, records), 60, PREVIEW_RULES)
    expected = {n: case[2:] for n, case in enumerate(cases)}
    assert (
        collect_by_key(graded, "school", "final_grade", "targeted_support") == expected
    )


def create_two_year_df(spark, measure, cases, **prior_year):
    """Create two years of reported rates. Each case is the current year's (n_students, rate)."""
    records = []
    for school, (n_students, rate) in enumerate(cases):
        records.append(
            dict(measure_name=measure, school=school, n_students=n_students, rate=rate)
        )
        records.append(dict(prior_year, measure_name=measure, school=school, year=2016))
    return source(spark, "reported_rates", records)


def build_paired_reports(spark, measure, cases, **prior_year):
    return reported.pair_current_and_prior_reports(
        create_two_year_df(spark, measure, cases, **prior_year), measure, PREVIEW_RULES
    )


def test_graduation_grades(spark):
    # With ten million students, the confidence bound equals the rate.
    large_n = 10_000_000
    expected = {
        (30, 95.0): ("A", "A", "A"),
        (29, 95.0): (None, None, None),
        (30, 90.0): ("B", "A", "A"),
        (30, 82.5): ("C", "A", "A"),
        (30, 82.4): ("C", "B", "B"),
        (large_n, 81.3): ("C", "C", "C"),
        (large_n, 81.2): ("C", "D", "C"),
        (large_n, 80.0): ("C", "F", "C"),
        (100, 79.9): ("D", "C", "C"),
        (large_n, 67.0): ("D", "F", "D"),
        (large_n, 66.9): ("F", "F", "F"),
        (None, 66.9): ("F", None, None),
        (30, None): (None, None, None),
    }
    prior_year = dict(
        n_students=30, rate=80.0, amo_target=81.25, amo_target_double=82.4999
    )
    graded = reported.compute_grad_grades(
        build_paired_reports(spark, "graduation", expected, **prior_year), PREVIEW_RULES
    )
    actual = collect_by_key(
        graded, "school", "grade_grad_abs", "grade_grad_target", "grade_grad"
    )
    assert actual == dict(enumerate(expected.values()))


def test_ready_graduate_grades(spark):
    expected = {
        (1, 40.0): ("A", "A", "A"),
        (1, 39.9): ("B", "A", "A"),
        (1, 30.0): ("B", "A", "A"),
        (1, 29.9): ("C", "B", "B"),
        (1, 25.0): ("C", "B", "B"),
        (1, 24.9): ("D", "C", "C"),
        (1, 20.0): ("D", "D", "D"),
        (1, 16.0): ("D", "F", "D"),
        (None, 15.9): ("F", "F", "F"),
        (1, None): (None, None, None),
    }
    prior_year = dict(rate=20.0, amo_target=25.0, amo_target_double=30.0)
    grade_columns = (
        "grade_ready_grad_abs",
        "grade_ready_grad_target",
        "grade_ready_grad",
    )
    rates = build_paired_reports(
        spark, "ready_graduate", expected, eligible=1, **prior_year
    )
    actual = collect_by_key(
        reported.compute_ready_grad_grades(rates, PREVIEW_RULES),
        "school",
        *grade_columns,
    )
    assert actual == dict(enumerate(expected.values()))
    no_baseline = build_paired_reports(
        spark, "ready_graduate", [(1, 24.9)], eligible=0, **prior_year
    )
    assert rows(
        reported.compute_ready_grad_grades(no_baseline, PREVIEW_RULES), *grade_columns
    ) == [("D", None, None)]


def test_absence_targets_require_thirty_students(spark):
    schema = """system int, school int, subgroup string, n_students int,
        pct_chronically_absent double"""
    records = [
        dict(school=n, n_students=n, pct_chronically_absent=10.0) for n in (29, 30)
    ]
    targets = reported.absenteeism_targets(
        create_df_from_dicts(spark, schema, records), PREVIEW_RULES
    )
    assert collect_by_key(targets, "school", "amo_target", "amo_target_4") == {
        29: (None, None),
        30: (9.4, 8.8),
    }


def test_absenteeism_grades(spark):
    large_n = 10_000_000
    expected = {
        ("K8", 30, 6.0): ("A", "A", "A"),
        ("K8", 29, 6.0): (None, None, None),
        ("K8", large_n, 8.8): ("B", "A", "A"),
        ("K8", large_n, 9.0): ("B", "B", "B"),
        ("K8", large_n, 9.4): ("C", "C", "C"),
        ("K8", large_n, 9.9): ("C", "D", "C"),
        ("K8", large_n, 13.0): ("C", "F", "C"),
        ("K8", 30, 13.1): ("D", "C", "C"),
        ("K8", large_n, 20.1): ("F", "F", "F"),
        ("HS", large_n, 10.0): ("A", "F", "A"),
        ("HS", large_n, 14.0): ("B", "F", "B"),
        ("HS", large_n, 20.0): ("C", "F", "C"),
        ("HS", large_n, 30.0): ("D", "F", "D"),
        ("HS", None, 30.1): ("F", None, None),
        (None, large_n, 6.0): (None, "A", None),
    }
    pools = [dict(school=school, pool=case[0]) for school, case in enumerate(expected)]
    prior_year = dict(
        pct_ca_prior=10.0, amo_target=9.4, amo_target_4=8.8, subgroup=ALL_STUDENTS
    )
    graded = reported.compute_absenteeism_grades(
        create_two_year_df(spark, "chronic_absence", [case[1:] for case in expected]),
        create_df_from_dicts(
            spark, outputs.ABSENTEEISM_TARGETS.schema, pools, system=1, **prior_year
        ),
        source(spark, "school_directory", pools),
        PREVIEW_RULES,
    )
    grade_columns = (
        "grade_absenteeism_abs",
        "grade_absenteeism_reduction",
        "grade_absenteeism",
    )
    assert collect_by_key(graded, "school", *grade_columns) == dict(
        enumerate(expected.values())
    )
