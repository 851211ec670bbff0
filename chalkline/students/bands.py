"""State test proficiency bands, matched by student across two years."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal, is_in, null_unless, explode_records
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.rules import MODELING_RULES, ModelingRules
from chalkline.sources.tables import Sources
from chalkline.vocabulary import RACE_CODES, SCHOOL_KEY, STUDENT_SCHOOL_KEY

BAND_COLUMNS = {"Math": "math_band", "ELA": "ela_band"}


def match_prior_year_results(bands: DataFrame, year: int) -> DataFrame:
    """Return one row per school, student and subject with results in `year` and the prior year.

    The highest band across attempts is used, and the prior-year result may come from any school.
    Besides `band` and `band_prior`, rows include race, grade and prior bands in all subjects.
    """
    # Compare the race code as a number so that Spark can still use hash aggregation.
    race_code_expr = null_unless(
        is_in("ethnic_origin", RACE_CODES.values()), "ascii(ethnic_origin)"
    )
    current = aggregate(
        bands.filter(f"year = {year}"),
        STUDENT_SCHOOL_KEY,
        race=f"char(min({race_code_expr}))",
        grade="max(grade)",
        **{column: f"max({column})" for column in BAND_COLUMNS.values()},
    )
    prior = aggregate(
        bands.filter(f"year = {year - 1}"),
        ["student_key"],
        **{f"{column}_prior": f"max({column})" for column in BAND_COLUMNS.values()},
    )
    subjects_expr = explode_records(
        {"subject": literal(subject), "band_prior": f"{column}_prior", "band": column}
        for subject, column in BAND_COLUMNS.items()
    )
    results = project(
        join_lookup(current, disable_broadcast(prior), ["student_key"], "inner"),
        "*",
        subjects_expr,
    )
    return results.filter("band IS NOT NULL AND band_prior IS NOT NULL")


def compute_band_moves(bands: DataFrame, year: int) -> DataFrame:
    """Flag the rows of `match_prior_year_results` where the student reached a higher band."""
    return project(
        match_prior_year_results(bands, year),
        *SCHOOL_KEY,
        "student_key",
        "subject",
        "band_prior",
        "band",
        "band > band_prior AS moved_up",
        "race",
    )


def student_band_moves(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Match students' test results across two years and flag moves to a higher band."""
    return compute_band_moves(Sources(spark, source_dir)["student_bands"], rules.year)
