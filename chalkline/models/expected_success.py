"""Estimate each school's expected success rate from its student demographics."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import (
    case_when,
    literal,
    is_in,
    null_unless,
    total,
)
from chalkline.models.fitting import linear_predictor_expr, create_literal_df
from chalkline.operators.frames import aggregate, project
from chalkline.plans.preview import success
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir, settle
from chalkline.storage.tables import StoredTable
from chalkline.vocabulary import (
    IS_ALL_STUDENTS,
    POOLS,
    SCHOOL_KEY,
    STANDARD_SUBGROUP_NAMES,
    UNDERSERVED_SUBGROUPS,
)

MODEL_TERMS = ("intercept", *(f"share_{code}" for code in UNDERSERVED_SUBGROUPS))


def get_success_coefficients_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table that stores each pool's model coefficients."""
    schema = "pool string, term string, coefficient double"
    return StoredTable(spark, f"{output_dir}/expected_success_model", schema)


def count_subgroup_tests(
    school_base: DataFrame, directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Return this year's subgroup test counts and unsuppressed success rate per pooled school."""
    test_counts = {
        f"tests_{code}": total(
            null_unless(f"subgroup = '{STANDARD_SUBGROUP_NAMES[code]}'", "valid_tests")
        )
        for code in ("all", *UNDERSERVED_SUBGROUPS)
    }
    schools = aggregate(
        success.subject_cells(school_base.filter(f"year = {rules.year}"), rules),
        SCHOOL_KEY,
        successes=total(null_unless(IS_ALL_STUDENTS, "n_success")),
        **test_counts,
    )
    pooled_schools = directory.filter(is_in("pool", POOLS))
    return project(
        success.with_pool(
            schools.filter(f"tests_all >= {rules.min_n}"), pooled_schools
        ),
        *SCHOOL_KEY,
        "pool",
        *(f"tests_{code}" for code in UNDERSERVED_SUBGROUPS),
        valid_tests="tests_all",
        success_rate="100D * successes / tests_all",
    )


def compute_subgroup_shares(
    school_base: DataFrame, directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Compute the `MODEL_TERMS` columns for each school returned by `count_subgroup_tests`."""
    shares = {
        f"share_{code}": f"tests_{code} / valid_tests" for code in UNDERSERVED_SUBGROUPS
    }
    base_columns = (*SCHOOL_KEY, "pool", "valid_tests", "success_rate")
    return project(
        count_subgroup_tests(school_base, directory, rules),
        *base_columns,
        intercept="1D",
        **shares,
    )


def fit_by_pool(schools: DataFrame) -> dict[str, dict[str, float]]:
    """Fit a least squares regression per pool, weighted by test count.

    Collects one row of cross products for each of the two pools. If the shares are collinear, the
    minimum-norm solution is used.
    """
    columns = (*MODEL_TERMS, "success_rate")
    cross_products = ", ".join(
        f"sum(valid_tests * {a} * {b})" for a in MODEL_TERMS for b in columns
    )
    pool_models = {}
    for pool, sums in aggregate(
        schools, ["pool"], sums=f"array({cross_products})"
    ).collect():
        normal_equations = np.reshape(sums, (len(MODEL_TERMS), len(columns)))
        solution = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-13
        )[0]
        pool_models[pool] = dict(zip(MODEL_TERMS, solution.tolist(), strict=True))
    return pool_models


def expected_success_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Fit and save a model per pool; return each school's actual and expected success rates."""
    sources = Sources(spark, source_dir)
    schools = settle(
        compute_subgroup_shares(
            sources["school_base"], sources["school_directory"], rules
        )
    )
    pool_models = fit_by_pool(schools)
    coefficients_table = get_success_coefficients_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    rows = [
        (pool, *coefficient)
        for pool, model in pool_models.items()
        for coefficient in model.items()
    ]
    coefficients_table.replace(
        create_literal_df(spark, coefficients_table.schema, rows)
    )

    pool_cases = (
        (f"pool = {literal(pool)}", linear_predictor_expr(model))
        for pool, model in pool_models.items()
    )
    return project(
        schools, "*", expected_rate=f"double({case_when(*pool_cases)})"
    ).drop(*MODEL_TERMS)
