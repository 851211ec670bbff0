"""Tests for student-level rules on small edge case inputs."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from chalkline.operators.frames import union_by_name
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, ProficiencyRules
from chalkline.students import attendance, bands, demographics, proficiency
from tests.support import (
    assert_results_equal,
    sort_rows,
    collect_by_key,
    received_after,
    rows,
    source,
)

REPORTED_COLUMNS = (
    "isp_days",
    "n_absences",
    "instructional_program_num",
    "ethnic_origin",
)


def generate_spans(n_rows, seed):
    """Generate low-cardinality span records to cover every combination of ties and nulls."""
    rng = random.Random(seed)
    return [
        dict(
            student_key=rng.randrange(n_rows // 6),
            begin_date=rng.choice([None, date(2015, 8, 3)]),
            isp_days=rng.choice([None, 0, *[90] * 4, *[180] * 8]),
            cnt_total=rng.choice([None, 0, 18, 18, 2**31 - 1]),
            instructional_program_num=rng.choice([None, -1, 1, 1, 2, 2]),
            ethnic_origin=rng.choice([None, "B", "W", "w", ""]),
            received_at=received_after(rng.randrange(2)),
        )
        for _ in range(n_rows)
    ]


def select_expected_version(versions):
    """Apply the deduplication criteria in order and return the retained span version, or None."""
    for column in ("isp_days", "n_absences", "instructional_program_num"):
        if len(versions) > 1:
            values = [version[column] for version in versions]
            if None in values:
                return None
            versions = [
                version for version in versions if version[column] == max(values)
            ]
    return min(
        versions,
        key=lambda v: (
            v["received_at"],
            v["ethnic_origin"] is None,
            v["ethnic_origin"] or "",
        ),
    )


def test_span_deduplication_matches_reference_implementation(spark):
    records = generate_spans(3000, seed=2)
    versions_by_span = defaultdict(list)
    for row in records:
        versions_by_span[row["student_key"], row["begin_date"]].append(
            {**row, "n_absences": row["cnt_total"] or 0}
        )
    selected_versions = {
        key: select_expected_version(versions)
        for key, versions in versions_by_span.items()
    }
    expected = [
        (*key, *map(version.get, REPORTED_COLUMNS))
        for key, version in selected_versions.items()
        if version
    ]
    assert 0 < len(expected) < len(versions_by_span)

    summaries_df = attendance.summarize_spans(
        source(spark, "attendance_spans", records)
    )
    usable_df = summaries_df.filter(attendance.IS_USABLE)
    assert rows(usable_df, "student_key", "begin_date", *REPORTED_COLUMNS) == sort_rows(
        expected
    )


def test_span_summary_merge_is_associative_and_commutative(spark):
    records = generate_spans(3000, seed=3)
    first_df, second_df, third_df = (
        attendance.summarize_spans(source(spark, "attendance_spans", records[i::3]))
        for i in range(3)
    )
    merged_df = attendance.merge_spans(
        union_by_name(
            [attendance.merge_spans(union_by_name([third_df, first_df])), second_df]
        )
    )
    assert_results_equal(
        merged_df,
        attendance.summarize_spans(source(spark, "attendance_spans", records)),
    )


def test_chronic_and_half_year_thresholds_are_inclusive(spark):
    days_and_absences = {1: (90, 9), 2: (90, 8), 3: (89, 9), 4: (0, 5), 5: (None, None)}
    records = [
        *(
            dict(student_key=key, isp_days=days, cnt_total=absences)
            for key, (days, absences) in days_and_absences.items()
        ),
        dict(student_key=6, isp_days=50, cnt_total=10),
        dict(student_key=6, isp_days=50, begin_date=date(2016, 1, 4)),
        dict(student_key=7, school_no=2),
        dict(student_key=8, school_no=3),
    ]
    calendars_df = source(
        spark, "school_calendars", [{}, dict(school_no=2, instructional_days=None)]
    )
    spans_df = attendance.summarize_spans(source(spark, "attendance_spans", records))
    classified_df = attendance.classify_enrolments(
        spans_df, calendars_df, PREVIEW_RULES.attendance
    )
    assert collect_by_key(classified_df, "student_key", "chronic", "half_year") == {
        1: (True, True),
        2: (False, True),
        3: (True, False),
        4: (None, False),
        5: (None, False),
        6: (True, True),
        7: (False, False),
    }


def test_status_flags_require_exact_y_value(spark):
    records = [
        dict(
            student_key=1,
            directcertecondis="y",
            p03="Y",
            p16="Y",
            englishlearner=" ",
            ed=1,
        ),
        dict(student_key=2, directcertecondis="Y", p18="N"),
        dict(student_key=2, directcertecondis="N", p18="Y", transitional2="Y"),
        dict(student_key=2**40),
    ]
    flags_df = demographics.compute_status_flags(
        source(spark, "student_demographics", records)
    )
    assert collect_by_key(flags_df, "student_key", "is_ed", "is_swd", "is_el") == {
        1: (False, False, False),
        2: (True, True, True),
        2**40: (False, False, False),
    }


@pytest.mark.parametrize(
    "delivered, parsed, cases",
    [
        (
            "performancelevelcomposite",
            "composite",
            {
                " 4.5 ": Decimal("4.5"),
                "5": Decimal("5.0"),
                **dict.fromkeys(
                    ["", "NA", "A2", "4.", ".5", "4.55", "10", "4.5\n", "\t4", "٤"]
                ),
            },
        ),
        (
            "districtcode",
            "system",
            {
                "ZQ0070": 70,
                **dict.fromkeys(["ZQ", "ZQ-1", "ZQ 7", "ZQ7\n", "ZQ" + "9" * 19]),
            },
        ),
        (
            "timeinlepellinus",
            "time_in_esl",
            {
                "<1": 0,
                "8M": 0,
                "2Y": 2,
                "5+": 5,
                "8y": 8,
                "  ": 4,
                " ": None,
                "3Y": None,
            },
        ),
    ],
)
def test_malformed_proficiency_values_parse_to_null(spark, delivered, parsed, cases):
    records = [
        dict(statestudentid=i, grade=4, **{delivered: raw_value})
        for i, raw_value in enumerate(cases)
    ]
    result_df = proficiency.parse_records(source(spark, "elpa_records", records))
    assert collect_by_key(result_df, "student_key", parsed) == dict(
        enumerate(cases.values())
    )


def make_elpa_record(student_key, composite, literacy="3.0", **extra_fields):
    scores = dict(
        performancelevelcomposite=composite, literacyperformancelevel=literacy
    )
    return dict(statestudentid=student_key, **scores, **extra_fields)


def test_null_composite_keeps_all_attempts_but_nullifies_prior_score(spark):
    records = [
        *(make_elpa_record(1, score) for score in ("3.0", "4.0", "4")),
        *(make_elpa_record(2, score) for score in ("3.0", "NA")),
        make_elpa_record(3, "3.0"),
        make_elpa_record(3, None, literacy=None),
        make_elpa_record(None, "6.0"),
        *(make_elpa_record(1, score, year=2015) for score in ("2.0", "2.5")),
        *(make_elpa_record(3, score, year=2015) for score in ("2.0", "NA")),
    ]
    elpa_df = source(spark, "elpa_records", records)
    current_df = proficiency.get_current_records(elpa_df, MODELING_RULES.proficiency)
    assert sorted(
        rows(current_df, "student_key", "composite", "composite_prior"), key=str
    ) == [
        (1, 4, 2.5),
        (1, 4, 2.5),
        (2, 3, None),
        (2, None, None),
        (3, 3, None),
    ]


def test_exit_and_growth_counts(spark):
    records = [
        make_elpa_record(1, "4.4", year=2015),
        make_elpa_record(
            1,
            "5.1",
            "5.0",
            timeinlepellinus="<1",
            ethnicityhispaniclatino="H",
            raceblack="Y",
        ),
        make_elpa_record(2, "4.5", year=2015),
        make_elpa_record(2, "5.1", "4.9", timeinlepellinus="4y"),
        make_elpa_record(3, "6.0", literacy=None),
    ]
    current_df = proficiency.get_current_records(
        source(spark, "elpa_records", records),
        MODELING_RULES.proficiency,
        source(spark, "student_demographics", [dict(student_key=2, ed=1)]),
    )
    count_columns = ("valid_tests", "exit_count", "exit_denom", "met_growth_standard")
    subgroup_counts = collect_by_key(
        proficiency.compute_subgroup_counts(current_df, MODELING_RULES),
        "subgroup",
        *count_columns
    )
    assert (
        subgroup_counts["All Students"]
        == subgroup_counts["English Learners"]
        == (2, 1, 2.4, 1)
    )
    assert subgroup_counts["Economically Disadvantaged"] == (1, 0, 1.0, 0)
    assert (
        subgroup_counts["Black/Hispanic/Native American"]
        == subgroup_counts["Hispanic"]
        == (1, 1, 0.2, 1)
    )

    legacy_df = proficiency.compute_subgroup_counts(
        current_df, replace(MODELING_RULES, legacy_hispanic_label=True)
    )
    mislabeled_counts = collect_by_key(legacy_df, "subgroup", *count_columns)
    assert "Hispanic" not in mislabeled_counts
    assert mislabeled_counts["Black"] == (2, 2, 0.4, 2)

    complete_only_rules = replace(
        MODELING_RULES, proficiency=ProficiencyRules(weigh_incomplete=False)
    )
    exit_denominators = collect_by_key(
        proficiency.compute_subgroup_counts(current_df, complete_only_rules),
        "subgroup",
        "exit_denom",
    )
    assert exit_denominators["All Students"] == 1.2


def test_bands_are_matched_across_schools_by_best_attempt(spark):
    records = [
        dict(year=2014, school=9, math_band=2, ela_band=4),
        dict(year=2014, school=8, math_band=1),
        dict(year=2015, school=1, math_band=3, ela_band=4, ethnic_origin="W"),
        dict(year=2015, school=1, math_band=1, ethnic_origin="H"),
        dict(year=2015, school=2, math_band=2, ethnic_origin="U"),
    ]
    bands_df = source(
        spark, "student_bands", [dict(row, student_key=1, system=1) for row in records]
    )
    assert rows(
        bands.compute_band_moves(bands_df, 2015),
        "school",
        "subject",
        "moved_up",
        "race",
    ) == [
        (1, "ELA", False, "H"),
        (1, "Math", True, "H"),
        (2, "Math", False, None),
    ]
