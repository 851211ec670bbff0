"""Estimate expected exits from language services with a fitted model instead of fixed weights."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.fitting import (
    fit_logistic,
    linear_predictor_expr,
    create_literal_df,
    sigmoid_expr,
)
from chalkline.operators.frames import aggregate, project
from chalkline.rules import MODELING_RULES, ModelingRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir, settle
from chalkline.storage.tables import StoredTable
from chalkline.students import proficiency
from chalkline.vocabulary import SCHOOL_KEY

# The time indicators take the place of an intercept; prior scores are centered on 3.
PREDICTORS = {
    **{f"years_{years}": f"int(time_in_esl <=> {years})" for years in range(5)},
    "years_other": "int((time_in_esl IN (0, 1, 2, 3, 4)) IS NOT TRUE)",
    "prior_score": "double(coalesce(composite_prior - 3, 0))",
    "no_prior_score": "int(composite_prior IS NULL)",
}


def get_exit_coefficients_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table that stores the exit model's coefficients."""
    return StoredTable(
        spark, f"{output_dir}/elpa_exit_model", "term string, coefficient double"
    )


def elpa_exit_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
) -> DataFrame:
    """Return actual and expected exits per school.

    Fits a logistic regression on years in ESL and prior score, and saves its coefficients.
    """
    records = proficiency.get_current_records(
        Sources(spark, source_dir)["elpa_records"], rules.proficiency
    )
    training = project(records.filter(proficiency.HAS_BOTH_SCORES), "*", **PREDICTORS)
    exit_count = f"count_if({proficiency.has_exited(rules.proficiency)})"
    school_counts = settle(
        aggregate(
            training, [*SCHOOL_KEY, *PREDICTORS], trials="count(*)", events=exit_count
        )
    )

    # Safe to collect: 6 service durations x 101 prior scores (including null) is at most 606 cells.
    cells = aggregate(
        school_counts, list(PREDICTORS), trials="sum(trials)", events="sum(events)"
    )
    coefficients = fit_logistic(cells.collect(), list(PREDICTORS))
    coefficients_table = get_exit_coefficients_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    coefficients_table.replace(
        create_literal_df(spark, coefficients_table.schema, list(coefficients.items()))
    )

    return aggregate(
        school_counts,
        SCHOOL_KEY,
        valid_tests="sum(trials)",
        exit_count="sum(events)",
        expected_exits=f"sum(trials * {sigmoid_expr(linear_predictor_expr(coefficients))})",
    )
