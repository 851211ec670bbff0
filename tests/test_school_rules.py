"""Edge case tests for school-level rules that typical data rarely exercises."""

from dataclasses import replace

import pytest

from chalkline.operators.frames import project
from chalkline.operators.scoring import GRADE_COLUMNS, with_weighted_average
from chalkline.plans.modeling import absenteeism, schools
from chalkline.plans.modeling import achievement as modeling_achievement
from chalkline.plans.modeling import grades as modeling_grades
from chalkline.plans.preview import (
    achievement,
    grades,
    growth,
    participation,
    reported,
    success,
)
from chalkline.reports.audits import audit_delivered_targets
from chalkline.rules import MODELING_RULES, PREVIEW_RULES
from chalkline.storage.outputs import build_columns_ddl
from chalkline.vocabulary import SCHOOL_KEY, STANDARD_SUBGROUP_NAMES
from tests.support import create_df, collect_by_key, rows, source, write_source


def test_early_course_takers_count_toward_core_subject_minimum(spark):
    counts = [
        dict(grade="8", subject="Math", valid_tests=20, n_on_track=10),
        dict(grade="8", subject="Geometry", valid_tests=10, n_mastered=5, n_prof=99),
        dict(grade="9", subject="Geometry", valid_tests=29, n_mastered=29),
        dict(grade="All Grades", subject="Math", valid_tests=500),
    ]
    cells_df = success.subject_cells(
        source(spark, "school_base", counts), PREVIEW_RULES
    )
    result_df = success.subject_counts(
        cells_df, source(spark, "school_directory", [{}]), PREVIEW_RULES
    )
    assert rows(result_df, "subject", "valid_tests", "n_success") == [
        ("Geometry", 0, 0),
        ("Math", 30, 15),
    ]


def test_participation_is_rounded_before_threshold_check(spark):
    counts = [
        dict(school=1, enrolled=200, tested=189),
        dict(school=1, enrolled=29, tested=0, subgroup="ED"),
        dict(school=2, enrolled=1000, tested=944),
        dict(school=3, enrolled=29, tested=0),
    ]
    directory_df = source(
        spark, "school_directory", [dict(school=n) for n in (1, 2, 3)]
    )
    enrolment_df = participation.compute_enrolment_counts(
        source(spark, "school_base", counts), PREVIEW_RULES
    )
    subgroups_df = participation.compute_subgroup_participation(
        enrolment_df, directory_df, PREVIEW_RULES
    )
    met_by_school = collect_by_key(
        participation.compute_school_participation(subgroups_df),
        "school",
        "meet_all_participation",
    )
    assert met_by_school == {1: 1, 2: 0, 3: None}


def test_bottom_five_flags_ties_and_leaves_unpooled_schools_undetermined(spark):
    cases = {
        1: ("K8", 0, 10.0, 1),
        2: ("K8", 0, 10.0, 1),
        3: ("K8", 0, 10.1, 0),
        4: ("K8", 1, 1.0, 0),
        5: ("K8", 0, None, None),
        6: (None, 0, 5.0, None),
        7: (None, 0, 6.0, 0),
    }
    rates_df = create_df(
        spark,
        "system long, school long, pool string, designation_ineligible int, pct_on_mastered double",
        [(1, school, *case[:3]) for school, case in cases.items()],
    )
    flags = collect_by_key(
        success.bottom_five(rates_df, rates_df, PREVIEW_RULES), "school", "bottom_five"
    )
    assert flags == {school: case[3] for school, case in cases.items()}


def test_maintaining_top_percentile_earns_grade_b(spark):
    paired_rates_df = project(
        spark.range(1, 21),
        system="1L",
        school="id",
        subgroup="'Asian'",
        pool="'K8'",
        pct_on_mastered_prior="double(id)",
        pct_on_mastered="double(CASE id WHEN 1 THEN 4 WHEN 4 THEN 1 ELSE id END)",
        upper_bound_ci="0D",
    )
    change_df = achievement.compute_k8_percentile_change(paired_rates_df, PREVIEW_RULES)
    grades_by_school = collect_by_key(change_df, "school", "grade_achievement_target")
    assert grades_by_school == {
        **dict.fromkeys(range(1, 21), "C"),
        1: "A",
        4: "F",
        19: "B",
        20: "B",
    }


def test_null_propagates_only_to_dependent_growth_metrics(spark):
    def make_estimate(
        school, n_students, growth_measure, standard_error, subject="Algebra I"
    ):
        metrics = dict(
            number_of_students=n_students,
            growth_measure=growth_measure,
            standard_error=standard_error,
        )
        return dict(school_number=school, subject=subject, **metrics)

    estimates = [
        make_estimate(1, 30, 2.0, 1.0),
        make_estimate(1, 10, 4.0, 4.0),
        make_estimate(1, 500, -9.0, 1.0, "US History"),
        make_estimate(2, 30, 2.0, 1.0),
        make_estimate(2, 10, 4.0, None),
        make_estimate(3, 30, 2.0, 0.0),
        make_estimate(4, 0, 2.0, 1.0),
    ]
    composites_df = growth.compute_hs_composites(
        source(spark, "value_added", estimates), PREVIEW_RULES
    )
    assert collect_by_key(
        composites_df, "school", "estimate", "standard_error", "growth_level"
    ) == {
        1: (2.5, 1.25, "Level 5"),
        2: (2.5, None, None),
        3: (2.0, 0.0, None),
        4: (None, None, None),
    }


def test_first_label_takes_precedence_for_duplicate_subgroup(spark):
    metrics_by_label = {
        "EL/T1/T2": (None, 60.0),
        "English Learners": (50, 10.0),
        "Migrant": (9, 70.0),
        "Non-Migrant": (50, 70.0),
        "Unidentified": (50, 70.0),
    }
    reports = [
        dict(measure_name="elpa_growth", subgroup=label, n_students=n, rate=rate)
        for label, (n, rate) in metrics_by_label.items()
    ]
    paired_reports_df = reported.pair_current_and_prior_reports(
        source(spark, "reported_rates", reports), "elpa_growth", PREVIEW_RULES
    )
    graded_df = reported.compute_elpa_grades(paired_reports_df, PREVIEW_RULES)
    assert collect_by_key(graded_df, "subgroup", "grade_elpa") == {
        "English Learners": "A",
        "Migrant": None,
    }


def test_blended_score_rounds_half_up(spark):
    """The blended scores are 0.6 * 3 + 0.4 * 3/4 for ELPA and 2 for absenteeism, averaging 2.05."""
    elpa_points = {"all": 3, "bhn": 1, "ed": 1, "swd": 1, "el": 0, "super": 4}
    points_df = create_df(
        spark,
        f"subgroup string, {build_columns_ddl(GRADE_COLUMNS, 'int')}",
        [
            (STANDARD_SUBGROUP_NAMES[subgroup], None, None, None, None, 2, points)
            for subgroup, points in elpa_points.items()
        ],
    )
    constants = dict(
        pool="'K8'", designation_ineligible="0", grade_grad_abs="int(NULL)"
    )
    school_df = project(points_df, "*", system="1L", school="1L", **constants)
    heat_map_df = grades.heat_map(with_weighted_average(school_df, PREVIEW_RULES))
    blended_df = grades.with_blended_scores(grades.school_points(heat_map_df), 60)
    assert rows(blended_df, "grade_elpa", "final_average") == [(2.1, 2.1)]


def test_title_1_ids_require_digits_at_fixed_positions(spark):
    school_ids = [
        "001-0001",
        "001 0002 (closed)",
        "001-3",
        " 001-0004",
        "1-0005",
        "001-6 x",
        "001-",
        None,
    ]
    title_1_df = source(
        spark,
        "title_1_list",
        [dict(school_id=raw_id) for raw_id in (*school_ids, school_ids[0])],
    )
    directory_df = source(spark, "school_directory", [dict(school=n) for n in range(7)])
    flags = collect_by_key(
        schools.title_1_status(directory_df, title_1_df), "school", "title_1"
    )
    assert flags == {0: 0, 1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_remapped_schools_keep_absence_history_unless_keys_collide(spark):
    reports = [
        dict(
            districtnumber=system,
            schoolnumber=school,
            pct_chronically_absent_prior=rate,
        )
        for system, school, rate in [
            (792, 1, 16.0),
            (792, 2, 8.0),
            (792, 5, 32.0),
            (793, 5, None),
        ]
    ]
    counts_df = source(spark, "absence_counts", reports)
    assert rows(
        absenteeism.absence_targets(counts_df, MODELING_RULES),
        *SCHOOL_KEY,
        "amo_target",
    ) == [
        (792, 2, 7.5),
        (793, 1, 15.0),
        (793, 5, None),
    ]
    legacy_df = absenteeism.absence_targets(
        counts_df, replace(MODELING_RULES, legacy_absence_targets=True)
    )
    assert collect_by_key(legacy_df, "school", "amo_target")[1] == 21.3


def test_safe_harbor_moves_bottom_five_flag_to_next_school(spark):
    metrics_df = create_df(
        spark,
        "school long, pct_prof_adv double, growth_level string, growth_level_lag string",
        [
            (1, 5.0, "Level 4", "Level 5"),
            (2, 6.0, "Level 5", None),
            (3, 7.0, None, None),
        ],
    )
    accountability_df = project(
        metrics_df,
        "*",
        system="1L",
        pool="'K8'",
        designation_ineligible="0",
        subject="'Success Rate'",
        subgroup="'All Students'",
        year="explode(array('2015', '3 Year'))",
    )
    flags_df = modeling_achievement.bottom_five(accountability_df, MODELING_RULES)
    assert collect_by_key(flags_df, "school", "bottom_five") == {
        1: False,
        2: True,
        3: False,
    }


@pytest.mark.parametrize(
    "legacy, expected",
    [
        (False, [("F", 0), ("F", 0), ("D", 1), ("F", 0), (None, 0), ("A", 1)]),
        (True, [("B", 0), ("F", 0), (None, 0), ("F", 0), (None, 0), ("A", 1)]),
    ],
)
def test_modeling_final_grade_rule_precedence(spark, legacy, expected):
    cases_df = create_df(
        spark,
        """school long, subgroup_average double, bottom_five boolean, priority_grad boolean,
        designation_ineligible int, targeted_support int""",
        [
            (1, 2.5, True, None, 0, None),
            (2, 0.0, True, None, 0, None),
            (3, 0.0, False, False, 0, 0),
            (4, 4.0, False, True, 0, 1),
            (5, 4.0, False, False, 1, 1),
            (6, 3.1, False, None, 0, 1),
        ],
    )
    constants = dict(
        system_name="'D'", school_name="'S'", pool="'HS'", subgroup="'All Students'"
    )
    input_df = project(cases_df, "*", system="1L", **constants)
    final_df = modeling_grades.final_grades(
        scores=input_df,
        gaps=project(input_df, *SCHOOL_KEY, gap_closure_average="double(NULL)"),
        bottom_five=input_df,
        support=project(input_df, *SCHOOL_KEY, "targeted_support"),
        title_1=project(input_df, *SCHOOL_KEY, title_1="0"),
        directory=input_df,
        rules=replace(MODELING_RULES, legacy_bottom_five_last=legacy),
    )
    assert (
        list(
            collect_by_key(
                final_df, "school", "final_grade", "targeted_support"
            ).values()
        )
        == expected
    )


def test_target_audit_allows_tolerance_of_one_tenth(spark, tmp_path):
    expected_findings = {
        (50, 21.25): "ok",
        (50, 21.4): "ok",
        (50, 21.5): "off_formula",
        (50, None): "missing_target",
        (29, None): "too_small",
    }
    baseline = dict(
        measure_name="graduation", year=2016, rate=16.0, amo_target_double=26.5
    )
    reports = [
        dict(baseline, school=school, n_students=n, amo_target=target)
        for school, (n, target) in enumerate(expected_findings)
    ]
    write_source(tmp_path / "reported_rates.parquet", "reported_rates", reports)
    audit_df = audit_delivered_targets(spark, str(tmp_path))
    assert collect_by_key(audit_df, "school", "finding") == dict(
        enumerate(expected_findings.values())
    )
