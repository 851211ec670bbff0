"""In-house value-added estimates for cross-checking the vendor's results."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import lookup, is_in
from chalkline.functions.letters import (
    growth_level,
    grade_growth_index,
    growth_level_to_grade,
    grade_to_points,
)
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, ModelingRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.students.bands import BAND_COLUMNS, match_prior_year_results
from chalkline.vocabulary import SCHOOL_KEY

# Students with the same values in these columns are expected to reach the same band.
HISTORY_COLUMNS = (
    "subject",
    "grade",
    *(f"{column}_prior" for column in BAND_COLUMNS.values()),
)

# Maps the vendor's composites to the corresponding tested subjects.
VENDOR_SUBJECTS = {"Numeracy": "Math", "Literacy": "ELA"}


def estimate_growth(bands: DataFrame, year: int) -> DataFrame:
    """Estimate the growth measure, standard error, index and level per school and subject.

    The measure is the mean band difference between a school's students and students at other
    schools with the same test history. Histories unique to one school are excluded. The standard
    error covers the sampling variance of both groups, so it is defined even for a single student.
    """
    school_stats = settle(
        aggregate(
            match_prior_year_results(bands, year),
            [*SCHOOL_KEY, *HISTORY_COLUMNS],
            n="count(*)",
            band_sum="sum(band)",
            square_sum="sum(bigint(band) * band)",
        )
    )
    history_stats = aggregate(
        school_stats,
        HISTORY_COLUMNS,
        n_all="sum(n)",
        all_bands="sum(band_sum)",
        variance="greatest(sum(square_sum) / sum(n) - pow(sum(band_sum) / sum(n), 2), 0)",
    )
    school_growth = aggregate(
        join_lookup(school_stats, history_stats, HISTORY_COLUMNS).filter("n < n_all"),
        [*SCHOOL_KEY, "subject"],
        n_students="sum(n)",
        growth_measure="sum(band_sum - (all_bands - band_sum) / (n_all - n) * n) / sum(n)",
        standard_error="sqrt(sum(variance * n * n_all / (n_all - n))) / sum(n)",
    )
    return project(
        school_growth,
        "*",
        growth_index="try_divide(growth_measure, standard_error)",
        growth_level=growth_level(
            grade_growth_index("growth_index", PREVIEW_RULES.growth_index_scale)
        ),
    )


def get_vendor_levels(value_added: DataFrame, year: int) -> DataFrame:
    """Return the vendor's growth level per school and subject, taking the highest on conflict."""
    composites = project(
        value_added.filter(
            f"year = {year} AND test = 'Combined' AND {is_in('subject', VENDOR_SUBJECTS)}"
        ),
        system="district_number",
        school="school_number",
        grade=growth_level_to_grade("growth_level"),
        subject=lookup("subject", VENDOR_SUBJECTS),
    )
    return aggregate(
        composites, [*SCHOOL_KEY, "subject"], vendor_level=growth_level("min(grade)")
    )


def value_added_estimates(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Compare in-house estimates with vendor levels; `level_gap` is in-house minus vendor."""
    sources = Sources(spark, source_dir)
    comparison = estimate_growth(sources["student_bands"], rules.year).join(
        get_vendor_levels(sources["value_added"], rules.year),
        [*SCHOOL_KEY, "subject"],
        "left",
    )
    in_house_points, vendor_points = (
        grade_to_points(growth_level_to_grade(level))
        for level in ("growth_level", "vendor_level")
    )
    return project(comparison, "*", level_gap=f"{in_house_points} - {vendor_points}")
