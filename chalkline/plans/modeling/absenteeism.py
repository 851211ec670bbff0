"""The absenteeism indicator, computed from school-reported counts."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import case_when, is_in, null_unless
from chalkline.functions.letters import grade_on_scale, grade_against_target
from chalkline.functions.rates import (
    growth_targets,
    lower_bound,
    percent,
    reduction_targets,
)
from chalkline.operators.frames import aggregate, project
from chalkline.operators.subgroups import filter_and_rename_subgroups
from chalkline.rules import ModelingRules
from chalkline.vocabulary import (
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
    map_labels_to_names,
)

# Labels for the main subgroups in the absence files. Other spellings are ignored.
ABSENCE_LABELS = ("All Students", "BHN", "ED", "EL/T1/T2", "SWD", "Super")


def absence_targets(counts_df: DataFrame, rules: ModelingRules) -> DataFrame:
    """Return the prior-year rate and current-year targets, keyed by the school's current district.

    If the new district already has a report for a moved school's number, that one takes precedence.
    """
    district_move_cases = (
        (
            f"districtnumber = {old_district} AND {is_in('schoolnumber', schools)}",
            f"{new_district}L",
        )
        for old_district, new_district, schools in rules.district_moves
    )
    reports_df = project(
        _reports(counts_df, rules.year - 1),
        "subgroup",
        "districtnumber",
        system=case_when(*district_move_cases, otherwise="districtnumber"),
        school="schoolnumber",
        figures="struct(pct_chronically_absent_prior AS rate, total_students_w_abs AS enrolled)",
    )
    deduplicated_df = aggregate(
        reports_df,
        SCHOOL_SUBGROUP_KEY,
        earlier="min_by(figures, struct(system <> districtnumber, districtnumber))",
    )
    build_targets = (
        growth_targets if rules.legacy_absence_targets else reduction_targets
    )
    return project(
        deduplicated_df,
        *SCHOOL_SUBGROUP_KEY,
        pct_chronically_absent_prior="earlier.rate",
        **build_targets(
            null_unless(f"earlier.enrolled >= {rules.min_n}", "earlier.rate"),
            rules.targets,
        ),
    )


def absenteeism_indicator(
    counts_df: DataFrame, targets_df: DataFrame, rules: ModelingRules
) -> DataFrame:
    """Grade this year's chronic absence rate on an absolute scale and against `absence_targets`."""
    rate_col = "pct_chronically_absent"
    rates_df = project(
        _reports(counts_df, rules.year),
        "subgroup",
        system="districtnumber",
        school="schoolnumber",
        enrolled="total_students_w_abs",
        pct_chronically_absent=percent(
            "bigint(num_chronic) + num_severe", "total_students_w_abs"
        ),
    )
    meets_min_n = f"enrolled >= {rules.min_n}"
    reduction_grade = grade_against_target(
        rate_col, "lower_bound_ci", f"{rate_col}_prior", lower_is_better=True
    )
    return project(
        rates_df.join(targets_df, list(SCHOOL_SUBGROUP_KEY), "left"),
        "*",
        lower_bound_ci=lower_bound(rate_col, "enrolled", rules),
        grade_absenteeism=null_unless(
            meets_min_n, grade_on_scale(rate_col, rules.absence_scale)
        ),
        grade_absenteeism_reduction=null_unless(meets_min_n, reduction_grade),
    )


def _reports(counts_df: DataFrame, year: int) -> DataFrame:
    names_by_label = map_labels_to_names(STANDARD_SUBGROUP_NAMES)
    accepted_names = {label: names_by_label[label] for label in ABSENCE_LABELS}
    return filter_and_rename_subgroups(
        counts_df.filter(f"year = {year}"), accepted_names
    )
