"""The achievement indicator, which grades the absolute success rate and its improvement.

High schools are graded against targets based on the prior year. K8 schools changed tests, so their
prior and current rates are not comparable; they are graded on the change in statewide percentile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.expressions import null_unless, value_where
from chalkline.functions.letters import best_grade, grade_on_scale, grade_against_target
from chalkline.functions.rates import from_tenths, growth_targets, to_tenths
from chalkline.operators.frames import aggregate, project
from chalkline.operators.ranking import with_percentiles
from chalkline.operators.subgroups import fill_missing_subgroups
from chalkline.rules import PreviewRules
from chalkline.vocabulary import SCHOOL_SUBGROUP_KEY

_RATE_COLUMNS = ("pct_on_mastered_prior", "pct_on_mastered", "upper_bound_ci")
_PERCENTILE_COLUMNS = ("pctile_current", "pctile_prior")
_TARGET_GRADE_EXPR = grade_against_target(
    "pct_on_mastered", "upper_bound_ci", "pct_on_mastered_prior"
)


def join_prior_rates(rates: DataFrame, rules: PreviewRules) -> DataFrame:
    """Pair each current-year success rate with the school's rate in its pool's baseline year."""
    is_current = f"year = {rules.year}"
    is_prior = f"year = IF(pool = 'K8', {rules.k8_prior_year}, {rules.year - 1})"
    paired_rates_df = aggregate(
        rates,
        [*SCHOOL_SUBGROUP_KEY, "pool"],
        pct_on_mastered_prior=value_where(is_prior, "pct_on_mastered"),
        pct_on_mastered=value_where(is_current, "pct_on_mastered"),
        upper_bound_ci=value_where(is_current, "upper_bound_ci"),
        is_current=f"bool_or({is_current})",
    )
    return paired_rates_df.filter("is_current").drop("is_current")


def compute_hs_target_grades(paired_rates: DataFrame, rules: PreviewRules) -> DataFrame:
    """Compute high school targets and grade the success rates against them."""
    return project(
        paired_rates.filter("pool = 'HS'"),
        *SCHOOL_SUBGROUP_KEY,
        *_RATE_COLUMNS,
        **growth_targets("pct_on_mastered_prior", rules.targets),
        grade_achievement_target=_TARGET_GRADE_EXPR,
    )


def compute_k8_percentile_change(
    paired_rates: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Compute current and prior percentile ranks for K8 schools and grade the change."""
    return project(
        _with_k8_percentiles(paired_rates.filter("pool = 'K8'")),
        *SCHOOL_SUBGROUP_KEY,
        *_RATE_COLUMNS,
        *_PERCENTILE_COLUMNS,
        "pctile_change",
        grade_achievement_target=_change_grade_expr(rules),
    )


def achievement_grades(
    paired_rates: DataFrame, rules: PreviewRules, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute absolute and improvement grades for every school and subgroup in both pools."""
    grades_df = project(
        _with_k8_percentiles(paired_rates, partition_cols),
        *SCHOOL_SUBGROUP_KEY,
        *_RATE_COLUMNS,
        *_PERCENTILE_COLUMNS,
        **growth_targets(
            null_unless("pool = 'HS'", "pct_on_mastered_prior"), rules.targets
        ),
        grade_achievement_abs=grade_on_scale(
            "pct_on_mastered", rules.achievement_scale
        ),
        grade_achievement_target=f"IF(pool = 'HS', {_TARGET_GRADE_EXPR}, {_change_grade_expr(rules)})",
        grade_achievement=best_grade(
            "grade_achievement_abs", "grade_achievement_target"
        ),
    )
    return fill_missing_subgroups(grades_df)


def _with_k8_percentiles(
    paired_rates: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    is_rankable = "pool = 'K8' AND pct_on_mastered IS NOT NULL AND pct_on_mastered_prior IS NOT NULL"
    ranked_df = with_percentiles(
        paired_rates,
        [*partition_cols, "subgroup"],
        pctile_current=null_unless(is_rankable, "pct_on_mastered"),
        pctile_prior=null_unless(is_rankable, "pct_on_mastered_prior"),
    )
    change_expr = from_tenths(to_tenths("pctile_current - pctile_prior"))
    return project(ranked_df, "*", pctile_change=change_expr)


def _change_grade_expr(rules: PreviewRules) -> str:
    is_top_in_both_years = " AND ".join(
        f"{name} >= {rules.top_percentile}" for name in _PERCENTILE_COLUMNS
    )
    return f"IF({is_top_in_both_years}, 'B', {grade_on_scale('pctile_change', rules.percentile_change_scale)})"
