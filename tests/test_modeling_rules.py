"""Tests for the modeling rules, with hand-calculated cases on both sides of each threshold."""

from chalkline.plans.modeling import (
    achievement,
    grades,
    graduation,
    jobs,
    outputs,
    schools,
)
from chalkline.rules import MODELING_RULES
from chalkline.vocabulary import (
    ALL_STUDENTS,
    ACT_SUBJECT,
    GRADUATION_SUBJECT,
    STANDARD_SUBGROUP_NAMES,
)
from tests.support import (
    collect_by_key,
    rows,
    source,
    create_df_from_dicts,
    write_sources,
)

ROW_DEFAULTS = dict(year=2015, system_name="D", school_name="S")


def create_accountability_df(spark, records):
    schema = outputs.ACCOUNTABILITY_FILE.schema
    return create_df_from_dicts(
        spark, schema, records, system=1, subgroup=ALL_STUDENTS, valid_tests=30
    )


def test_high_school_pool_requires_a_cohort_of_at_least_thirty(spark):
    cohorts = [
        (1, 30, {}),
        (2, 29, {}),
        (2, 29, {}),
        (3, None, {}),
        (4, 99, dict(year=2014)),
    ]
    cohorts.append((5, 99, dict(subgroup="White")))
    records = [
        dict(
            ROW_DEFAULTS,
            school=s,
            subject=GRADUATION_SUBJECT,
            grad_cohort=n,
            **overrides
        )
        for s, n, overrides in cohorts
    ]
    directory_df = source(
        spark, "school_directory", [dict(school=n, pool="HS") for n in range(1, 7)]
    )
    pools_df = schools.grade_pools(
        directory_df, source(spark, "school_base", records), MODELING_RULES
    )
    assert collect_by_key(pools_df, "school", "pool") == {
        1: "HS",
        **dict.fromkeys(range(2, 7), "K8"),
    }


def test_lagged_growth_level_uses_only_one_year_trend(spark):
    one_year = "One-Year Trend"
    three_year = "Three-Year Trend"
    levels = [
        (1, 2015, three_year, "Level 2"),
        (1, 2015, one_year, "Level 4"),
        (1, 2014, one_year, "Level 1"),
        (1, 2014, three_year, "Level 5"),
        (2, 2015, one_year, None),
        (2, 2014, one_year, "No Data"),
        (3, 2014, one_year, "Level 3"),
    ]
    records = [
        dict(
            school_number=s,
            year=y,
            trend=t,
            growth_level=level,
            test="Combined",
            subject="Overall",
        )
        for s, y, t, level in levels
    ]
    result_df = schools.growth_levels(
        source(spark, "value_added", records), MODELING_RULES
    )
    assert rows(result_df) == [(1, 1, "Level 4", "Level 1"), (1, 2, None, "No Data")]


def test_subject_counts(spark, tmp_path):
    records = [
        dict(valid_tests=20, n_prof=5, n_adv=1),
        dict(subject="Algebra I", grade="8", valid_tests=10, n_adv=4),
        dict(subject="Algebra I", grade="9", valid_tests=29, n_prof=29),
        dict(subject="RLA", grade=None, valid_tests=30),
        dict(grade="All Grades", valid_tests=500),
        dict(grade="Missing Grade", valid_tests=500),
        dict(school_name="Other", valid_tests=500),
        dict(year=2016, valid_tests=500),
        dict(
            subject=GRADUATION_SUBJECT,
            grade="All Grades",
            grad_cohort=40,
            grad_count=36,
        ),
        dict(subject=ACT_SUBJECT, grade="All Grades", valid_tests=35, n_21_and_above=7),
    ]
    source_dir = write_sources(
        tmp_path,
        school_directory=[{}],
        school_base=[ROW_DEFAULTS | row for row in records],
    )
    counts_df = jobs.modeling_subject_counts(spark, source_dir)
    assert collect_by_key(counts_df, "subject_label", "valid_tests", "n_success") == {
        "Math": (30, 10),
        "HS Math": (0, 0),
        "ELA": (30, 0),
        GRADUATION_SUBJECT: (40, 36),
        ACT_SUBJECT: (35, 7),
    }


def test_accountability_file_rates_and_targets(spark, tmp_path):
    counts = [
        (1, 2014, 100, 40),
        (1, 2015, 70, 35),
        (2, 2015, 100, 60),
        (3, 2015, 100, 50),
    ]
    counts += [(4, 2015, 100, 90), (5, 2015, 29, 29), (6, 2015, 30, 33)]
    act_defaults = dict(year=2015, system=1, school=1, subgroup=ALL_STUDENTS)
    source_dir = write_sources(
        tmp_path,
        school_directory=[
            dict(school=n, designation_ineligible=int(n == 4)) for n in range(1, 7)
        ],
        school_base=[
            dict(ROW_DEFAULTS, school=s, year=y, valid_tests=n, n_prof=k)
            for s, y, n, k in counts
        ],
        act_results=[
            dict(
                act_defaults,
                valid_tests_nogradcohort=n,
                num_21_orhigher_nogradcohort=15,
            )
            for n in (29, 30)
        ],
    )
    accountability_df = jobs.modeling_accountability_file(spark, source_dir)
    rate_columns = ("valid_tests", "pct_prof_adv", "upper_bound_ci", "pctile_rank")
    target_columns = ("pct_prof_adv_prior", "amo_target", "amo_target_4")
    assert collect_by_key(
        accountability_df.filter("year = '2015'"), "school", *rate_columns
    ) == {
        1: (100, 50.0, 59.6, 50.0),
        2: (100, 60.0, 69.1, 75.0),
        3: (100, 50.0, 59.6, 50.0),
        4: (100, 90.0, 94.5, None),
        5: (0, None, None, None),
        6: (30, 110.0, None, 100.0),
    }
    assert collect_by_key(
        accountability_df.filter("school = 1"),
        "year",
        *rate_columns[:3],
        *target_columns
    ) == {
        "2015": (100, 50.0, 59.6, 40.0, 43.8, 47.5),
        "3 Year": (200, 45.0, 51.9, None, None, None),
    }


def test_graduation_grades(spark):
    # Keys: (rate, upper CI bound, cohort size). A prior rate of 70 gives targets 71.9 and 73.8.
    expected = {
        (95.0, 99.0, 30): ("A", "A"),
        (94.9, 99.0, 30): ("B", "A"),
        (90.0, 99.0, 30): ("B", "A"),
        (89.9, 99.0, 30): ("C", "A"),
        (80.0, 99.0, 30): ("C", "A"),
        (79.9, 99.0, 30): ("D", "A"),
        (73.8, 99.0, 30): ("D", "A"),
        (73.7, 99.0, 30): ("D", "B"),
        (71.9, 99.0, 30): ("D", "C"),
        (67.0, 71.9, 30): ("D", "C"),
        (66.9, 71.8, 30): ("F", "D"),
        (60.0, 70.0, 30): ("F", "F"),
        (60.0, None, 30): ("F", None),
        (95.0, 99.0, 29): (None, None),
    }
    defaults = dict(
        subject=GRADUATION_SUBJECT,
        pct_prof_adv_prior=70.0,
        amo_target=71.9,
        amo_target_4=73.8,
    )
    records = [
        dict(
            defaults,
            school=school,
            pct_prof_adv=rate,
            upper_bound_ci=upper_bound,
            valid_tests=cohort_size,
        )
        for school, (rate, upper_bound, cohort_size) in enumerate(expected)
    ]
    grades_df = graduation.compute_grad_grades(
        create_accountability_df(spark, records), MODELING_RULES
    )
    assert collect_by_key(
        grades_df, "school", "grade_grad", "grade_grad_target"
    ) == dict(enumerate(expected.values()))


def test_ready_graduates(spark):
    # Keys: (graduation rate, ACT rate). Prior rates of 80 and 50 give 40, with targets 43.8 and 47.5.
    expected = {
        (100.0, 50.0): (50.0, "A", "A"),
        (99.9, 50.0): (50.0, "A", "A"),
        (99.8, 50.0): (49.9, "B", "A"),
        (95.0, 50.0): (47.5, "B", "A"),
        (94.8, 50.0): (47.4, "B", "B"),
        (87.6, 50.0): (43.8, "B", "B"),
        (87.4, 50.0): (43.7, "B", "C"),
        (80.0, 50.0): (40.0, "B", "D"),
        (79.8, 50.0): (39.9, "C", "F"),
        (60.0, 50.0): (30.0, "C", "F"),
        (59.8, 50.0): (29.9, "D", "F"),
        (50.0, 50.0): (25.0, "D", "F"),
        (49.8, 50.0): (24.9, "F", "F"),
        (90.0, None): (None, None, None),
    }
    records = [
        dict(
            school=school,
            subject=subject,
            pct_prof_adv=rate,
            pct_prof_adv_prior=prior_rate,
        )
        for school, rates in enumerate(expected)
        for subject, rate, prior_rate in zip(
            (GRADUATION_SUBJECT, ACT_SUBJECT), rates, (80.0, 50.0)
        )
    ]
    result_df = graduation.ready_graduate(
        create_accountability_df(spark, records), MODELING_RULES
    )
    actual = collect_by_key(
        result_df, "school", "act_grad", "grade_ready_grad", "grade_ready_grad_target"
    )
    assert actual == dict(enumerate(expected.values()))


def test_growth_quintiles_rank_eligible_schools_within_their_pool(spark):
    schema = """school int, subgroup string, pool string, designation_ineligible int,
        pct_moved_up double"""
    records = [dict(school=n, pct_moved_up=float(n)) for n in range(1, 11)]
    records += [dict(school=11, pct_moved_up=0.0, pool="HS"), dict(school=12)]
    records.append(dict(school=13, pct_moved_up=0.0, designation_ineligible=1))
    growth_df = create_df_from_dicts(
        spark, schema, records, subgroup="Asian", pool="K8", designation_ineligible=0
    )
    actual = collect_by_key(
        achievement.compute_growth_quintiles(growth_df, MODELING_RULES),
        "school",
        "grade_growth",
    )
    assert actual == dict(enumerate([*"FDDCCBBAAAA", None, None], 1))


def test_gap_closure(spark):
    expected = {
        (("ed", 3.0, 100), ("swd", 3.1, 100), ("super", 0.0, 100)): (3.1, "A"),
        (("ed", 4.0, 50), ("bhn", 2.5, 100), ("white", 0.0, 100)): (3.0, "B"),
        (("ed", 2.0, 100), ("super", 4.0, 100)): (2.0, "C"),
        (("ed", None, 0), ("super", 1.0, 90)): (1.0, "D"),
        (("el", 0.1, 10),): (0.1, "D"),
        (("el", 0.0, 10),): (0.0, "F"),
        (("el", None, 0),): (None, None),
    }
    records = [
        dict(
            school=school,
            subgroup=STANDARD_SUBGROUP_NAMES[code],
            subgroup_average=mean,
            total_weight=weight,
        )
        for school, subgroups in enumerate(expected)
        for code, mean, weight in subgroups
    ]
    gaps_df = grades.gap_closure(
        create_df_from_dicts(spark, outputs.HEAT_MAP.schema, records, system=1),
        MODELING_RULES,
    )
    actual = collect_by_key(
        gaps_df, "school", "gap_closure_average", "gap_closure_grade"
    )
    assert actual == dict(enumerate(expected.values()))
