"""Poverty, disability and English learner status per student."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import aggregate
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.sources.schemas import SPECIAL_EDUCATION_CODES
from chalkline.sources.tables import Sources

# Special education codes that are not disabilities.
NON_DISABILITY_CODES = ("p03", "p16")

# A student has a status if any of its columns equals exactly "Y".
STATUS_COLUMNS = {
    "is_ed": ("directcertecondis",),
    "is_swd": tuple(
        code for code in SPECIAL_EDUCATION_CODES if code not in NON_DISABILITY_CODES
    ),
    "is_el": ("englishlearner", "transitional1", "transitional2"),
}

_STATUS_CONDITIONS = {
    flag: f"('Y' IN ({', '.join(columns)})) IS TRUE"
    for flag, columns in STATUS_COLUMNS.items()
}


def compute_status_flags(demographics: DataFrame) -> DataFrame:
    """Return one row per student; a flag is true if any of the student's rows sets it."""
    flag_aggs = {
        flag: f"bool_or({condition})" for flag, condition in _STATUS_CONDITIONS.items()
    }
    return aggregate(demographics, ["student_key"], **flag_aggs)


def get_flagged_students(demographics: DataFrame) -> DataFrame:
    """Return status flags for students with at least one status; joins need only these rows."""
    return compute_status_flags(
        demographics.filter(" OR ".join(_STATUS_CONDITIONS.values()))
    )


def with_status_flags(
    df: DataFrame, flagged_students: DataFrame, *, gathered: bool = False
) -> DataFrame:
    """Join the three status flags on `student_key`, defaulting to false for unmatched students.

    Set `gathered` if `df` is already partitioned by student with no hot or null keys, so that the
    join reuses its partitioning.
    """
    flags = disable_broadcast(flagged_students)
    join_keys = ["student_key"]
    joined = (
        df.join(flags, join_keys, "left")
        if gathered
        else join_lookup(df, flags, join_keys)
    )
    return joined.fillna(False, list(STATUS_COLUMNS))


def student_subgroup_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the demographics extract to one set of status flags per student."""
    return compute_status_flags(Sources(spark, source_dir)["student_demographics"])
