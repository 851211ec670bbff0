"""Sensitivity analysis of the preview results: borderline schools and what-if grade scenarios."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import explode_records
from chalkline.functions.letters import GRADE_POINTS
from chalkline.functions.rates import lower_bound, upper_bound
from chalkline.operators.frames import aggregate, project, update
from chalkline.plans.preview import grades
from chalkline.plans.preview.plan import PreviewRun
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.vocabulary import INDICATORS, SCHOOL_KEY


def bottom_five_borderline(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Return eligible schools whose confidence interval contains the bottom five percent cutoff.

    The cutoff, `cut_rate`, is the highest success rate among the flagged schools in the same pool.
    """
    schools = PreviewRun(Sources(spark, source_dir), rules).bottom_five
    cutoffs = aggregate(
        schools.filter("bottom_five = 1"), ["pool"], cut_rate="max(pct_on_mastered)"
    )
    # The cutoffs are safe to broadcast: one row for each of the two pools.
    return project(
        schools.filter("designation_ineligible = 0").join(
            cutoffs.hint("broadcast"), "pool"
        ),
        *SCHOOL_KEY,
        "pool",
        "valid_tests",
        "pct_on_mastered",
        "cut_rate",
        "bottom_five",
        lower_bound_ci=lower_bound("pct_on_mastered", "valid_tests", rules),
        upper_bound_ci=upper_bound("pct_on_mastered", "valid_tests", rules),
    ).filter("cut_rate BETWEEN lower_bound_ci AND upper_bound_ci")


def preview_grade_levers(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Recompute each school's grade with one indicator raised a letter for all student groups.

    Returns one row per school and applicable indicator. Automatic failures and support flags are
    held constant.
    """
    evidence = PreviewRun(Sources(spark, source_dir), rules).school_evidence
    scenarios = project(
        grades.grade_schools(evidence, rules.all_students_pct, rules),
        *evidence.columns,
        explode_records(
            {"indicator": f"'{name}'", "weight": f"weight_{name}"}
            for name in INDICATORS
        ),
        average_now="final_average",
        grade_now="final_grade",
    ).filter("weight IS NOT NULL")
    raised_scores = {
        score_col: f"{score_col} + IF(indicator = '{name}', least({GRADE_POINTS['A']} - {score_col}, 1), 0)"
        for name in INDICATORS
        for score_col in (f"all_{name}", f"subgroups_{name}")
    }
    return project(
        grades.grade_schools(
            update(scenarios, **raised_scores), rules.all_students_pct, rules
        ),
        *SCHOOL_KEY,
        "indicator",
        "weight",
        "average_now",
        "grade_now",
        average_then="final_average",
        grade_then="final_grade",
    )
