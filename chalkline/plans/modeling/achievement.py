"""Compute achievement and growth grades and flag the lowest-performing schools."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import is_in, null_unless
from chalkline.functions.letters import (
    best_grade,
    grade_on_scale,
    growth_level_to_grade,
    grade_against_target,
)
from chalkline.functions.rates import percent, ceil_percent_of
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import require_unique_keys
from chalkline.operators.ranking import with_percentiles, with_rank
from chalkline.operators.subgroups import STUDENT_MEMBERSHIP, explode_subgroups
from chalkline.plans.modeling.accountability import IS_SUCCESS_RATE, MULTI_YEAR
from chalkline.rules import ModelingRules
from chalkline.students.demographics import get_flagged_students, with_status_flags
from chalkline.vocabulary import (
    IS_ALL_STUDENTS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    SHORT_SUBGROUP_NAMES,
)


def achievement_grades(accountability: DataFrame, rules: ModelingRules) -> DataFrame:
    """Grade the current-year success rate (by quintile and against target) and value-added level."""
    return project(
        accountability.filter(f"year = '{rules.year}' AND {IS_SUCCESS_RATE}"),
        *SCHOOL_SUBGROUP_KEY,
        "pool",
        "designation_ineligible",
        grade_relative_achievement=grade_on_scale("pctile_rank", rules.quintile_scale),
        grade_achievement_amo=grade_against_target(
            "pct_prof_adv", "upper_bound_ci", "pct_prof_adv_prior"
        ),
        grade_achievement=best_grade(
            "grade_relative_achievement", "grade_achievement_amo"
        ),
        grade_value_added=growth_level_to_grade("growth_level"),
    )


def bottom_five(accountability: DataFrame, rules: ModelingRules) -> DataFrame:
    """Flag the eligible schools with the lowest multi-year success rate in each pool.

    A school with high growth in both of the last two years is exempt under the safe harbor rule,
    and the next-lowest school is flagged instead. All schools tied at the cutoff are flagged.
    """
    overall_df = accountability.filter(f"{IS_SUCCESS_RATE} AND {IS_ALL_STUDENTS}")
    has_high_growth = " AND ".join(
        is_in(name, rules.safe_harbor_levels)
        for name in ("growth_level", "growth_level_lag")
    )
    schools_df = project(
        overall_df.filter(f"year = '{MULTI_YEAR}'"),
        *SCHOOL_KEY,
        "pool",
        "designation_ineligible",
        "pct_prof_adv",
        safe_harbor=f"({has_high_growth}) IS TRUE",
    )
    partition_cols = ["pool", "designation_ineligible", "safe_harbor"]
    cutoffs_df = aggregate(
        overall_df.filter(f"year = '{rules.year}'"),
        ["pool"],
        cut=ceil_percent_of("count(*)", rules.lowest_pct),
    )
    # Broadcast the cutoffs, which have only one row for each of the two pools.
    ranked_df = with_rank(schools_df, partition_cols, "pct_prof_adv", "rate_rank").join(
        cutoffs_df.hint("broadcast"), "pool", "left"
    )
    is_flagged = (
        "(designation_ineligible = 0 AND NOT safe_harbor AND rate_rank <= cut) IS TRUE"
    )
    return project(ranked_df, *schools_df.columns, "rate_rank", bottom_five=is_flagged)


def subgroup_growth(
    band_moves: DataFrame,
    demographics: DataFrame,
    pools: DataFrame,
    rules: ModelingRules,
) -> DataFrame:
    """Compute the percentage of matched results that moved up a band, by school and subgroup.

    Only schools in the directory are included. This is a proxy for value-added growth, which the
    vendor estimates only for the all-students group.
    """
    subgroup_conditions = (
        (SHORT_SUBGROUP_NAMES[code], condition)
        for code, condition in STUDENT_MEMBERSHIP.items()
        if code != "all"
    )
    counts_df = aggregate(
        explode_subgroups(
            with_status_flags(band_moves, get_flagged_students(demographics)),
            subgroup_conditions,
        ),
        SCHOOL_SUBGROUP_KEY,
        n_matched="count(*)",
        n_moved_up="count_if(moved_up)",
    )
    return project(
        counts_df.join(
            project(pools, *SCHOOL_KEY, "pool", "designation_ineligible"),
            list(SCHOOL_KEY),
        ),
        "*",
        pct_moved_up=null_unless(
            f"n_matched >= {rules.min_n}", percent("n_moved_up", "n_matched")
        ),
    )


def compute_growth_quintiles(
    subgroup_growth: DataFrame, rules: ModelingRules
) -> DataFrame:
    """Add a percentile rank and letter grade to the output of `subgroup_growth`.

    Eligible schools are ranked within each subgroup and pool.
    """
    eligible_rate_expr = null_unless("designation_ineligible = 0", "pct_moved_up")
    ranked_df = with_percentiles(
        subgroup_growth, ["subgroup", "pool"], pctile_rank=eligible_rate_expr
    )
    return project(
        ranked_df, "*", grade_growth=grade_on_scale("pctile_rank", rules.quintile_scale)
    )


def normalize_delivered_growth(growth_grades: DataFrame) -> DataFrame:
    """Conform externally supplied growth grades to the growth quintiles output schema.

    Metric columns are null, as is any grade that is not exactly A, B, C, D or F. Raises
    `DuplicateKeyError` if a school and subgroup key appears more than once.
    """
    require_unique_keys(growth_grades, SCHOOL_SUBGROUP_KEY, "subgroup_growth")
    return project(
        growth_grades,
        *SCHOOL_SUBGROUP_KEY,
        **dict.fromkeys(("n_matched", "n_moved_up"), "bigint(NULL)"),
        **dict.fromkeys(("pct_moved_up", "pctile_rank"), "double(NULL)"),
        grade_growth=null_unless(is_in("grade_growth", "ABCDF"), "grade_growth"),
    )
