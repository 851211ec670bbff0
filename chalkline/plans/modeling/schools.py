"""School attributes, one row per school: comparison pool, growth levels and Title I status."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import value_where
from chalkline.operators.frames import aggregate, project
from chalkline.rules import ModelingRules
from chalkline.vocabulary import (
    GRADUATION_SUBJECT,
    IS_ALL_STUDENTS,
    NAME_COLUMNS,
    SCHOOL_KEY,
)

# Matches Title I list IDs such as "067-0039": district in characters 1-3, school in characters 5-8.
_TITLE_1_ID_PATTERN = r"(?s)\A[0-9]{3}.(?:[0-9]{4}|[0-9]{1,3}\z)"


def grade_pools(
    directory: DataFrame, school_base: DataFrame, rules: ModelingRules
) -> DataFrame:
    """Assign each directory school to HS if its graduating cohort meets the minimum size, else K8."""
    cohorts_df = school_base.filter(
        f"year = {rules.year} AND subject = '{GRADUATION_SUBJECT}' AND {IS_ALL_STUDENTS}"
        f" AND grad_cohort >= {rules.high_school_cohort}"
    )
    schools_df = project(
        directory, *SCHOOL_KEY, *NAME_COLUMNS, "designation_ineligible"
    )
    high_schools_df = aggregate(cohorts_df, SCHOOL_KEY, pool="'HS'")
    return schools_df.join(high_schools_df, list(SCHOOL_KEY), "left").fillna(
        "K8", ["pool"]
    )


def growth_levels(value_added: DataFrame, rules: ModelingRules) -> DataFrame:
    """Return the current and prior overall value-added levels for each school rated this year.

    The prior level comes from the one-year trend. Conflicting levels resolve to the lexicographic
    maximum.
    """
    is_current = f"year = {rules.year}"
    is_prior = f"year = {rules.year - 1} AND trend = 'One-Year Trend'"
    overall_df = value_added.filter("test = 'Combined' AND subject = 'Overall'")
    levels_df = aggregate(
        project(overall_df, "*", system="district_number", school="school_number"),
        SCHOOL_KEY,
        growth_level=value_where(is_current, "growth_level"),
        growth_level_lag=value_where(is_prior, "growth_level"),
        is_current=f"bool_or({is_current})",
    )
    return levels_df.filter("is_current").drop("is_current")


def title_1_status(directory: DataFrame, title_1_list: DataFrame) -> DataFrame:
    """Return a 0/1 `title_1` flag for each directory school, ignoring entries with malformed IDs."""
    parsed_ids_df = project(
        title_1_list.filter(f"school_id RLIKE r'{_TITLE_1_ID_PATTERN}'"),
        system="try_cast(substring(school_id, 1, 3) AS BIGINT)",
        school="try_cast(substring(school_id, 5, 4) AS BIGINT)",
    )
    title_1_df = aggregate(parsed_ids_df, SCHOOL_KEY, title_1="1")
    return (
        project(directory, *SCHOOL_KEY)
        .join(title_1_df, list(SCHOOL_KEY), "left")
        .fillna(0, ["title_1"])
    )
