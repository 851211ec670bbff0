"""Compute graduation grades and the ready-graduate indicator from the accountability file."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import null_unless, value_where
from chalkline.functions.letters import (
    grade_on_scale,
    grade_progress,
    grade_ready_graduate_rate,
    grade_against_target,
)
from chalkline.functions.rates import growth_targets, rounded_ratio, to_tenths
from chalkline.operators.frames import aggregate, project
from chalkline.rules import ModelingRules
from chalkline.vocabulary import (
    ACT_SUBJECT,
    GRADUATION_SUBJECT,
    IS_GRADUATION_OR_ACT,
    SCHOOL_SUBGROUP_KEY,
)

_IS_GRADUATION = f"subject = '{GRADUATION_SUBJECT}'"


def compute_grad_grades(accountability: DataFrame, rules: ModelingRules) -> DataFrame:
    """Grade graduation rates on the absolute scale and against their targets."""
    return project(
        accountability.filter(_IS_GRADUATION),
        *SCHOOL_SUBGROUP_KEY,
        grad_cohort="valid_tests",
        grad_rate="pct_prof_adv",
        **_grad_grade_exprs(rules),
    )


def ready_graduate(accountability: DataFrame, rules: ModelingRules) -> DataFrame:
    """Compute and grade the percentage of each cohort that graduates and meets the ACT benchmark."""
    grade_exprs = _grad_grade_exprs(rules)
    cohorts_df = aggregate(
        accountability.filter(IS_GRADUATION_OR_ACT),
        SCHOOL_SUBGROUP_KEY,
        **{
            name: value_where(_IS_GRADUATION, expr)
            for name, expr in grade_exprs.items()
        },
        act_grad_prior=_ready_grad_rate_expr("pct_prof_adv_prior"),
        act_grad=_ready_grad_rate_expr("pct_prof_adv"),
        grad_cohort=value_where(_IS_GRADUATION, "valid_tests"),
    )
    baseline_expr = null_unless(f"grad_cohort >= {rules.min_n}", "act_grad_prior")
    return project(
        cohorts_df,
        "* EXCEPT (grad_cohort)",
        **growth_targets(baseline_expr, rules.targets),
        grade_ready_grad=grade_ready_graduate_rate("act_grad", rules),
        grade_ready_grad_target=grade_progress("act_grad", "act_grad_prior"),
    )


def _grad_grade_exprs(rules: ModelingRules) -> dict[str, str]:
    grade_exprs = {
        "grade_grad": grade_on_scale("pct_prof_adv", rules.grad_scale),
        "grade_grad_target": grade_against_target(
            "pct_prof_adv", "upper_bound_ci", "pct_prof_adv_prior"
        ),
    }
    meets_min_n = f"valid_tests >= {rules.min_n}"
    return {name: null_unless(meets_min_n, expr) for name, expr in grade_exprs.items()}


def _ready_grad_rate_expr(rate_col: str) -> str:
    """Build an aggregate expression for the graduation rate times the ACT rate, as a percentage."""
    grad_rate_expr, act_rate_expr = (
        to_tenths(value_where(f"subject = '{subject}'", rate_col))
        for subject in (GRADUATION_SUBJECT, ACT_SUBJECT)
    )
    return rounded_ratio(f"{grad_rate_expr} * {act_rate_expr}", "10000")
