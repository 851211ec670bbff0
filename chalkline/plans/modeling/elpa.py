"""The English language proficiency (ELPA) indicator."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import null_unless
from chalkline.functions.letters import grade_on_scale
from chalkline.functions.rates import percent, to_tenths
from chalkline.operators.frames import project
from chalkline.rules import ModelingRules


def elpa_indicator(counts: DataFrame, rules: ModelingRules) -> DataFrame:
    """Add exit and growth percentages and their grades to the ELPA counts per school and subgroup.

    The exit percentage uses a weighted denominator, so it can exceed 100.
    """
    exit_pct_expr = percent("10 * exit_count", to_tenths("exit_denom"))
    growth_pct_expr = percent("met_growth_standard", "growth_standard_denom")
    return project(
        counts,
        "*",
        exit_percent=null_unless(f"valid_tests >= {rules.elpa_min_n}", exit_pct_expr),
        grade_exit=grade_on_scale("exit_percent", rules.elpa_exit_scale),
        met_growth_percent=null_unless(
            f"growth_standard_denom >= {rules.elpa_min_n}", growth_pct_expr
        ),
        grade_growth_standard=grade_on_scale(
            "met_growth_percent", rules.elpa_growth_scale
        ),
    )
