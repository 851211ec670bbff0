"""Compute the growth indicator from the vendor's value-added estimates."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import null_unless, total
from chalkline.functions.letters import growth_level, grade_growth_index
from chalkline.operators.frames import aggregate, project
from chalkline.rules import PreviewRules
from chalkline.vocabulary import SCHOOL_KEY


def compute_hs_composites(value_added: DataFrame, rules: PreviewRules) -> DataFrame:
    """Aggregate end-of-course estimates into a student-weighted growth index and level per school.

    US History is excluded. Errors are assumed to be independent across subjects, and a null input
    for any subject propagates to the metrics that depend on it.
    """
    eoc_estimates = _get_current_estimates(value_added, rules).filter(
        "test = 'EOC' AND subject <> 'US History'"
    )
    totals = aggregate(
        eoc_estimates,
        SCHOOL_KEY,
        n_students=total("number_of_students"),
        growth=_sum_if_complete_expr("number_of_students * growth_measure"),
        variance=_sum_if_complete_expr("pow(number_of_students * standard_error, 2)"),
    )
    return project(
        totals,
        *SCHOOL_KEY,
        "n_students",
        estimate="try_divide(growth, n_students)",
        standard_error="try_divide(sqrt(variance), n_students)",
        growth_index="try_divide(estimate, standard_error)",
        growth_level=growth_level(
            grade_growth_index("growth_index", rules.growth_index_scale)
        ),
    )


def compute_growth_grades(
    composites: DataFrame,
    value_added: DataFrame,
    directory: DataFrame,
    rules: PreviewRules,
) -> DataFrame:
    """Grade each school's growth, using `composites` for high schools and the vendor index for K8."""
    school_wide = _get_current_estimates(value_added, rules).filter(
        "test = 'Combined' AND subject = 'School-Wide'"
    )
    growth_indexes = project(
        composites, *SCHOOL_KEY, "growth_index", pool="'HS'"
    ).unionByName(
        aggregate(
            school_wide, SCHOOL_KEY, growth_index="max(composite_index)", pool="'K8'"
        )
    )
    return project(
        growth_indexes.join(directory, [*SCHOOL_KEY, "pool"]),
        *SCHOOL_KEY,
        "growth_index",
        grade_growth=grade_growth_index("growth_index", rules.growth_index_scale),
    )


def _get_current_estimates(value_added: DataFrame, rules: PreviewRules) -> DataFrame:
    column_mapping = {"district_number": "system", "school_number": "school"}
    return value_added.filter(f"year = {rules.year}").withColumnsRenamed(column_mapping)


def _sum_if_complete_expr(value: str) -> str:
    return null_unless(f"count({value}) = count(*)", f"sum({value})")
