"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import array_literal, explode_records
from chalkline.operators.frames import aggregate, project
from chalkline.operators.scopes import (
    SCOPE_KEYS,
    expand_to_district_and_state,
    expand_to_school_district_and_state,
)
from chalkline.plans.modeling.accountability import IS_SUCCESS_RATE
from chalkline.plans.modeling.plan import ModelingRun
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, ModelingRules, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.students import attendance
from chalkline.vocabulary import SCHOOL_KEY

# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# Headcounts are exact up to 2^14 students; beyond that the standard error is 0.8 percent.
HEADCOUNT_SKETCH_BITS = 14


def compute_approx_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    size: str,
) -> DataFrame:
    """Compute approximate percentiles of `value_col`, with one row per group and percentile.

    Values are not interpolated. `size` names the output column for the group's exact row count.
    """
    fractions = array_literal(percentile / 100 for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx({value_col}, {fractions}, {QUANTILE_ACCURACY})"
    )
    explode_expr = explode_records(
        {"percentile": str(percentile), size: "n", value_col: f"cuts[{i}]"}
        for i, percentile in enumerate(percentiles)
    )
    return project(
        aggregate(df, group_keys, n="count(*)", cuts=percentiles_expr),
        *group_keys,
        explode_expr,
    )


def approx_quintile_cuts(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Estimate the success rate cutoffs for the bottom five percent and each quintile."""
    run = ModelingRun(Sources(spark, source_dir), rules)
    rates = run.success_rates.filter(f"{IS_SUCCESS_RATE} AND pct_prof_adv IS NOT NULL")
    eligible_rates = rates.join(
        run.grade_pools.filter("designation_ineligible = 0"), list(SCHOOL_KEY)
    )
    return compute_approx_percentiles(
        eligible_rates.withColumnRenamed("pct_prof_adv", "cut_rate"),
        ["year", "pool", "subgroup"],
        "cut_rate",
        (5, 20, 40, 60, 80),
        size="n_schools",
    )


def approx_absence_quantiles(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Estimate quantiles of student absence rates by grade band for each district and the state."""
    students = attendance.read_enrolments(Sources(spark, source_dir), rules.attendance)
    absence_rates = project(
        students.filter("half_year"),
        "system",
        "grade_band",
        absence_pct="try_divide(100D * n_absences, isp_days)",
    )
    return compute_approx_percentiles(
        expand_to_district_and_state(absence_rates),
        [*SCOPE_KEYS, "grade_band"],
        "absence_pct",
        (50, 75, 90, 99),
        size="n_students",
    )


def estimate_headcounts(spans: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct student counts per school, district and state.

    Theta sketches keep the smallest hashes of the student keys, so duplicates and row order do not
    affect the estimate, and school sketches can be merged to the district and state levels.
    """
    school_sketches = aggregate(
        attendance.select_k12_rows(spans),
        SCHOOL_KEY,
        n_rows="count(*)",
        students=f"theta_sketch_agg(student_key, {HEADCOUNT_SKETCH_BITS})",
    )
    return aggregate(
        expand_to_school_district_and_state(school_sketches),
        ["scope", *SCHOOL_KEY],
        n_rows="sum(n_rows)",
        n_students=f"theta_sketch_estimate(theta_union_agg(students, {HEADCOUNT_SKETCH_BITS}))",
    )


def approx_student_headcounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct student counts for schools, districts and the state from raw spans."""
    return estimate_headcounts(Sources(spark, source_dir)["attendance_spans"])
