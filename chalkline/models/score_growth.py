"""Estimate school growth in scale scores from students' full test histories.

Bands are coarse and a single prior year is noisy, so each score is predicted from all of the
student's earlier scores in any subject. Scores are first standardised within year, subject and
grade, which keeps histories comparable when tests change.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal, null_unless, explode_records
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.vocabulary import SCHOOL_KEY

SCORE_COLUMNS = {"Math": "math_score", "ELA": "ela_score", "Science": "science_score"}

# Scores are only comparable within the same test.
TEST_KEYS = ("year", "subject", "grade")


def compute_z_scores(scores: DataFrame) -> DataFrame:
    """Convert each student's highest score per school and test to a within-test z-score, `z`."""
    max_exprs = {column: f"max({column})" for column in SCORE_COLUMNS.values()}
    keys = ("student_key", *SCHOOL_KEY, "year", "grade")
    max_scores = settle(
        aggregate(scores.filter("grade IS NOT NULL"), keys, **max_exprs)
    )
    unpivot_expr = explode_records(
        {"subject": literal(subject), "score": column}
        for subject, column in SCORE_COLUMNS.items()
    )
    results = project(max_scores, *keys, unpivot_expr).filter("score IS NOT NULL")
    test_stats = aggregate(
        results, TEST_KEYS, mean="avg(score)", spread="stddev_pop(score)"
    )
    with_stats = join_lookup(
        results, settle(test_stats.filter("spread > 0")), TEST_KEYS, "inner"
    )
    return project(with_stats, *keys, "subject", z="(score - mean) / spread")


def with_prior_mean(results: DataFrame) -> DataFrame:
    """Add `prior`, the student's mean z-score over earlier years, dropping rows with no history."""
    # Each window partition has only one row per year.
    cumulative_window = (
        "OVER (PARTITION BY student_key ORDER BY year ROWS UNBOUNDED PRECEDING)"
    )
    prior_means = project(
        aggregate(results, ["student_key", "year"], n="count(*)", z_sum="sum(z)"),
        "student_key",
        "year",
        prior=f"try_divide(sum(z_sum) {cumulative_window} - z_sum, sum(n) {cumulative_window} - n)",
    ).filter("prior IS NOT NULL")
    return join_lookup(
        results, disable_broadcast(prior_means), ["student_key", "year"], "inner"
    )


def compute_score_growth(scores: DataFrame, min_n: int) -> DataFrame:
    """Compute growth as the mean residual (actual minus predicted) per year, school and subject.

    A separate regression on `prior` is fitted for each test where at least `min_n` students have
    one. The growth measure and its standard error are in standard deviations of the test.
    """
    results = settle(with_prior_mean(compute_z_scores(scores)))
    regressions = aggregate(
        results,
        TEST_KEYS,
        slope=null_unless(
            f"count(*) >= {min_n} AND var_pop(prior) > 1e-9", "regr_slope(z, prior)"
        ),
        intercept="regr_intercept(z, prior)",
        variance="greatest(var_pop(z) - slope * covar_pop(z, prior), 0)",
    )
    school_growth = aggregate(
        join_lookup(
            results, settle(regressions.filter("slope IS NOT NULL")), TEST_KEYS, "inner"
        ),
        ["year", *SCHOOL_KEY, "subject"],
        n_students="count(*)",
        growth_measure="avg(z - intercept - slope * prior)",
        standard_error="sqrt(sum(variance)) / count(*)",
    )
    return project(
        school_growth, "*", growth_index="try_divide(growth_measure, standard_error)"
    )


def scale_score_growth(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Return yearly growth per school and subject, using scale scores from all earlier years."""
    return compute_score_growth(
        Sources(spark, source_dir)["student_scores"], rules.min_n
    )
