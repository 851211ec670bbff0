"""Build the heat map and final school grades from indicator letter grades."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.expressions import (
    case_when,
    null_unless,
    row_total,
    value_where,
)
from chalkline.functions.letters import grade_on_scale, grade_to_points
from chalkline.functions.rates import rounded_ratio
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_on_unique_keys
from chalkline.operators.scoring import (
    GRADE_COLUMNS,
    WEIGHT_COLUMNS,
    support_status_expr,
    targeted_support,
    with_weighted_average,
)
from chalkline.operators.subgroups import select_underserved_rows
from chalkline.plans.preview.success import with_pool
from chalkline.rules import PreviewRules
from chalkline.vocabulary import (
    ALL_STUDENTS,
    INDICATORS,
    IS_ALL_STUDENTS,
    MAIN_SUBGROUPS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
)

SUMMARY_SUBGROUP = "Subgroups"
SCORE_COLUMNS = (
    *SCHOOL_KEY,
    "pool",
    "designation_ineligible",
    "priority_grad",
    *GRADE_COLUMNS,
    "final_average",
)

# A summary value is the mean of at most five integers, so scaling it by 60 yields an integer.
_POINT_SCALE_FACTOR = math.lcm(*range(1, len(MAIN_SUBGROUPS)))


def subgroup_averages(
    indicators: Mapping[str, DataFrame], directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Compute points, weights and the weighted average for each achievement indicator row.

    `indicators` maps the six indicator names to their results. Growth is measured at school level
    and applies only to the all-students row. Duplicate join keys in an indicator fail the query.
    """
    growth = project(indicators["growth"], "*", subgroup=f"'{ALL_STUDENTS}'")
    points = {
        name: _convert_grades_to_points(df)
        for name, df in {**indicators, "growth": growth}.items()
    }
    joined = join_on_unique_keys(
        SCHOOL_SUBGROUP_KEY, {"achievement": points.pop("achievement")}, points
    )
    scored = project(
        with_pool(joined, directory, "designation_ineligible"),
        *SCHOOL_SUBGROUP_KEY,
        "pool",
        "designation_ineligible",
        *GRADE_COLUMNS,
        *(
            name
            for name in joined.columns
            if name not in (*SCHOOL_SUBGROUP_KEY, *GRADE_COLUMNS)
        ),
    )
    return with_weighted_average(scored, rules)


def _convert_grades_to_points(indicator: DataFrame) -> DataFrame:
    grade_columns = (name for name in indicator.columns if name.startswith("grade_"))
    return project(
        indicator,
        *SCHOOL_SUBGROUP_KEY,
        **{name: grade_to_points(name) for name in grade_columns},
    )


def heat_map(averages: DataFrame) -> DataFrame:
    """Append a row per school to `subgroup_averages` with its underserved subgroups' mean points."""
    summaries = aggregate(
        select_underserved_rows(averages),
        [*SCHOOL_KEY, "pool"],
        subgroup=f"'{SUMMARY_SUBGROUP}'",
        **{name: f"avg({name})" for name in GRADE_COLUMNS},
    )
    return union_by_name([averages, summaries])


def compute_support_flags(
    averages: DataFrame,
    bottom_five: DataFrame,
    rules: PreviewRules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute targeted-support flags. Bottom-five schools already fail and are not ranked."""
    failing_schools = project(
        bottom_five.filter("bottom_five = 1"), *SCHOOL_KEY, failing="true"
    )
    return targeted_support(
        averages, failing_schools, STANDARD_SUBGROUP_NAMES, rules, within
    )


def school_points(heat_map: DataFrame) -> DataFrame:
    """Pivot to one row per school with weights and per-indicator `all_` and `subgroups_` points."""
    is_summary = f"subgroup = '{SUMMARY_SUBGROUP}'"
    passthrough_columns = (
        "designation_ineligible",
        "grade_grad_abs",
        *WEIGHT_COLUMNS,
        "total_weight",
    )
    schools = aggregate(
        heat_map.filter(f"{IS_ALL_STUDENTS} OR {is_summary}"),
        [*SCHOOL_KEY, "pool"],
        has_all_students=f"bool_or({IS_ALL_STUDENTS})",
        **{name: value_where(IS_ALL_STUDENTS, name) for name in passthrough_columns},
        **{
            f"all_{name}": value_where(IS_ALL_STUDENTS, f"grade_{name}")
            for name in INDICATORS
        },
        **{
            f"subgroups_{name}": value_where(is_summary, f"grade_{name}")
            for name in INDICATORS
        },
    )
    low_graduation_flag = "int(designation_ineligible <> 1 AND grade_grad_abs = 0)"
    return project(
        schools.filter("has_all_students"),
        "* EXCEPT (has_all_students, grade_grad_abs)",
        priority_grad=null_unless("pool = 'HS'", low_graduation_flag),
    )


def with_blended_scores(schools: DataFrame, all_students_pct: int | str) -> DataFrame:
    """Add each indicator's blended score and their weighted mean to `school_points`.

    `all_students_pct` is an integer percentage or a column containing one. Scores use fixed-point
    arithmetic, so `final_average` is rounded from its exact value.
    """
    scale_factor = 100 * _POINT_SCALE_FACTOR
    blended_exprs = {
        name: f"({all_students_pct} * {_to_fixed_point_expr(f'all_{name}')} + (100 - {all_students_pct})"
        f" * {_to_fixed_point_expr(f'coalesce(subgroups_{name}, all_{name})')})"
        for name in INDICATORS
    }
    weighted_sum = row_total(
        *(f"weight_{name} * {expr}" for name, expr in blended_exprs.items())
    )
    return project(
        schools,
        "*",
        **{
            f"grade_{name}": f"{expr} / {scale_factor}D"
            for name, expr in blended_exprs.items()
        },
        final_average=rounded_ratio(weighted_sum, f"{scale_factor} * total_weight"),
    )


def _to_fixed_point_expr(value: str) -> str:
    return f"bigint(rint({_POINT_SCALE_FACTOR} * {value}))"


def school_evidence(
    schools: DataFrame,
    participation: DataFrame,
    support: DataFrame,
    bottom_five: DataFrame,
) -> DataFrame:
    """Join all grading inputs into one row per school. Duplicate school keys fail the query."""
    return join_on_unique_keys(
        SCHOOL_KEY,
        leading={
            "heat map": schools,
            "participation": participation,
            "targeted support": support.withColumnRenamed(
                "targeted_support", "any_flag"
            ),
        },
        attached={"bottom five": project(bottom_five, *SCHOOL_KEY, "bottom_five")},
    )


def grade_schools(
    evidence: DataFrame, all_students_pct: int | str, rules: PreviewRules
) -> DataFrame:
    """Add blended scores, `targeted_support` and `final_grade` to `school_evidence`.

    A low average alone never results in an F, which is reserved for the bottom five percent, low
    participation and low graduation. Targeted support appends a minus to an A, B or C.
    """
    is_failing = "bottom_five = 1 OR meet_all_participation = 0 OR priority_grad = 1"
    needs_minus = "targeted_support = 1 AND plain_grade IN ('A', 'B', 'C')"
    return project(
        with_blended_scores(evidence, all_students_pct),
        "*",
        plain_grade=case_when(
            ("designation_ineligible = 1", "NULL"),
            (is_failing, "'F'"),
            otherwise=grade_on_scale("final_average", rules.final_scale),
        ),
        targeted_support=support_status_expr(
            "plain_grade", "priority_grad = 1", "any_flag"
        ),
        final_grade=f"IF({needs_minus}, plain_grade || '-', plain_grade)",
    )
