"""Combine indicator grades into the heat map, gap closure scores and final school grades."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import case_when, null_unless
from chalkline.functions.letters import best_grade, grade_on_scale, grade_to_points
from chalkline.functions.rates import rounded_ratio, to_tenths
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_on_unique_keys
from chalkline.operators.scoring import (
    support_status_expr,
    targeted_support,
    with_weighted_average,
)
from chalkline.operators.subgroups import select_underserved_rows
from chalkline.rules import ModelingRules
from chalkline.vocabulary import (
    IS_ALL_STUDENTS,
    NAME_COLUMNS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    SHORT_SUBGROUP_NAMES,
)


def heat_map(
    achievement: DataFrame,
    subgroup_growth: DataFrame,
    ready_graduate: DataFrame,
    absenteeism: DataFrame,
    elpa: DataFrame,
    rules: ModelingRules,
) -> DataFrame:
    """Compute points, weights and the weighted average for each row of `achievement`.

    Each indicator uses the better of its two grades. A duplicate join key in any indicator fails
    the query.
    """
    achievement_points_df = project(
        achievement,
        *SCHOOL_SUBGROUP_KEY,
        "pool",
        "designation_ineligible",
        grade_achievement=grade_to_points("grade_achievement"),
        school_growth=grade_to_points("grade_value_added"),
    )
    indicator_dfs = {
        "subgroup growth": _select_with_keys(
            subgroup_growth, subgroup_growth=grade_to_points("grade_growth")
        ),
        "ready graduate": _select_with_keys(
            ready_graduate,
            low_graduation="grade_grad = 'F'",
            grade_grad=grade_to_points(best_grade("grade_grad", "grade_grad_target")),
            grade_ready_grad=grade_to_points(
                best_grade("grade_ready_grad", "grade_ready_grad_target")
            ),
        ),
        "absenteeism": _select_with_keys(
            absenteeism,
            grade_absenteeism=grade_to_points(
                best_grade("grade_absenteeism", "grade_absenteeism_reduction")
            ),
        ),
        "elpa": _select_with_keys(
            elpa,
            grade_elpa=grade_to_points(
                best_grade("grade_exit", "grade_growth_standard")
            ),
        ),
    }
    points_df = project(
        join_on_unique_keys(
            SCHOOL_SUBGROUP_KEY, {"achievement": achievement_points_df}, indicator_dfs
        ),
        "* EXCEPT (school_growth, subgroup_growth, low_graduation)",
        priority_grad=null_unless(
            IS_ALL_STUDENTS, "designation_ineligible <> 1 AND low_graduation"
        ),
        grade_growth=f"IF({IS_ALL_STUDENTS}, school_growth, subgroup_growth)",
    )
    return with_weighted_average(points_df, rules)


def _select_with_keys(indicator: DataFrame, /, **columns: str) -> DataFrame:
    return project(indicator, *SCHOOL_SUBGROUP_KEY, **columns)


def compute_support_flags(
    scores: DataFrame, bottom_five: DataFrame, rules: ModelingRules
) -> DataFrame:
    """Compute targeted support flags. Bottom-five schools already fail, so they are not ranked."""
    schools_df = project(bottom_five, *SCHOOL_KEY, failing="bottom_five")
    return targeted_support(scores, schools_df, SHORT_SUBGROUP_NAMES, rules)


def gap_closure(scores: DataFrame, rules: ModelingRules) -> DataFrame:
    """Grade each school on the mean of its underserved subgroup scores, weighted by `total_weight`."""
    weighted_sum_expr = f"sum(total_weight * {to_tenths('subgroup_average')})"
    averages_df = aggregate(
        select_underserved_rows(scores),
        SCHOOL_KEY,
        gap_closure_average=rounded_ratio(weighted_sum_expr, "10 * sum(total_weight)"),
    )
    return project(
        averages_df,
        "*",
        gap_closure_grade=grade_on_scale("gap_closure_average", rules.score_scale),
    )


def final_grades(
    scores: DataFrame,
    gaps: DataFrame,
    bottom_five: DataFrame,
    support: DataFrame,
    title_1: DataFrame,
    directory: DataFrame,
    rules: ModelingRules,
) -> DataFrame:
    """Combine achievement and gap closure scores into each school's grade and support status."""
    achievement_df = project(
        scores.filter(IS_ALL_STUDENTS),
        *SCHOOL_KEY,
        "pool",
        "designation_ineligible",
        low_graduation="priority_grad",
        achievement_average="subgroup_average",
    )
    schools_df = join_on_unique_keys(
        SCHOOL_KEY,
        leading={
            "gap closure": gaps,
            "bottom five": project(bottom_five, *SCHOOL_KEY, "bottom_five"),
            "targeted support": support.withColumnRenamed(
                "targeted_support", "any_flag"
            ),
        },
        attached={
            "heat map": achievement_df,
            "title 1": title_1,
            "directory": project(directory, *SCHOOL_KEY, *NAME_COLUMNS),
        },
    )
    weighted_sum_expr = (
        f"{rules.all_students_pct} * {to_tenths('achievement_average')}"
        f" + {100 - rules.all_students_pct} * {to_tenths('gap_closure_average')}"
    )
    return project(
        schools_df,
        "*",
        priority_grad="low_graduation IS TRUE",
        achievement_grade=grade_on_scale("achievement_average", rules.score_scale),
        overall_average=f"coalesce({rounded_ratio(weighted_sum_expr, '1000')}, achievement_average)",
        final_grade=_final_grade_expr(rules),
        targeted_support=support_status_expr(
            "final_grade", "low_graduation", "any_flag"
        ),
    )


def _final_grade_expr(rules: ModelingRules) -> str:
    score_grade_expr = grade_on_scale("overall_average", rules.final_scale)
    override_cases = (("designation_ineligible = 1", "NULL"), ("low_graduation", "'F'"))
    if rules.legacy_bottom_five_last:
        return case_when(
            *override_cases,
            ("overall_average > 0", score_grade_expr),
            ("bottom_five", "'F'"),
        )
    return case_when(
        *override_cases, ("bottom_five", "'F'"), otherwise=score_grade_expr
    )
