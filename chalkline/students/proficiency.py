"""Clean English language proficiency (ELPA) records and compute exit and growth counts."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import lookup, null_unless
from chalkline.functions.rates import from_tenths
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.operators.subgroups import explode_subgroups
from chalkline.rules import MODELING_RULES, ModelingRules, ProficiencyRules
from chalkline.sources.tables import Sources
from chalkline.vocabulary import (
    BHN_RACES,
    RACE_CODES,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    SHORT_SUBGROUP_NAMES,
    STUDENT_SCHOOL_KEY,
)

# Whole years in language services, mapped to the raw labels that schools enter. A value of two
# spaces means "as long as the student has been in school".
SERVICE_YEAR_LABELS = {
    0: ("<1", "0.1", "0.3", "0.5", "0.7", "3m", "8M"),
    1: ("1y", "1+"),
    2: ("2y", "2Y", "2+"),
    3: ("3y", "3+"),
    4: ("4y", "4+"),
    5: ("5y", "5+"),
    6: ("6y",),
    7: ("7y",),
    8: ("8y",),
}

# Each flag's source column and the value that makes it true.
FLAG_SOURCES = {
    "is_swd": ("iepstatus", "Y"),
    "is_hispanic": ("ethnicityhispaniclatino", "H"),
    "is_black": ("raceblack", "Y"),
    "is_native": ("raceamericanindianalaskanative", "Y"),
    "is_hpi": ("racepacificislander", "Y"),
    "is_asian": ("raceasian", "Y"),
    "is_white": ("racewhite", "Y"),
}

RECORD_COLUMNS = (
    *SCHOOL_KEY,
    "student_key",
    "time_in_esl",
    "literacy",
    "composite",
    "composite_prior",
)
HAS_BOTH_SCORES = "literacy IS NOT NULL AND composite IS NOT NULL"


def score(column: str) -> str:
    """Return SQL that parses a score such as "4.5" or " 5 " as a decimal, or null if invalid."""
    is_score = rf"{column} RLIKE r'\A *[0-9](\.[0-9])? *\z'"
    return null_unless(is_score, f"try_cast(trim({column}) AS DECIMAL(3, 1))")


def has_exited(rules: ProficiencyRules) -> str:
    """Return a SQL predicate for scores that meet the threshold to exit language services."""
    return f"(literacy >= {rules.exit_score} AND composite >= {rules.exit_score})"


def has_met_growth(rules: ProficiencyRules) -> str:
    """Return a SQL predicate for gains over `composite_prior` that meet the growth standard.

    Scores are decimals to avoid floating-point error, so 5.1 - 4.4 is exactly 0.7.
    """
    return f"(composite - composite_prior >= {rules.growth_standard})"


def max_if_complete(value: str, condition: str = "true") -> str:
    """Return SQL for the max `value` over rows matching `condition`, or null if any is null."""
    has_no_nulls = f"count_if({condition} AND {value} IS NULL) = 0"
    return null_unless(has_no_nulls, f"max({null_unless(condition, value)})")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records that have a student ID into typed columns. Invalid values become null."""
    district = "substring(districtcode, 3)"
    is_numeric = rf"{district} RLIKE r'\A[0-9]{{1,18}}\z'"
    years_by_label = {
        label: years
        for years, labels in SERVICE_YEAR_LABELS.items()
        for label in labels
    }
    return project(
        records.filter("statestudentid IS NOT NULL"),
        "year",
        system=null_unless(is_numeric, f"try_cast({district} AS BIGINT)"),
        school="schoolcode",
        student_key="statestudentid",
        time_in_esl=lookup(
            "timeinlepellinus",
            years_by_label,
            null_unless("timeinlepellinus = '  '", "grade"),
        ),
        literacy=score("literacyperformancelevel"),
        composite=score("performancelevelcomposite"),
        **{
            flag: f"{column} <=> '{value}'"
            for flag, (column, value) in FLAG_SOURCES.items()
        },
    )


def get_prior_scores(records: DataFrame, rules: ProficiencyRules) -> DataFrame:
    """Return each student's highest prior-year composite, omitting the student if any is null."""
    attempts = parse_records(records).filter(f"year = {rules.year - 1}")
    prior_scores = aggregate(
        attempts, ["student_key"], composite_prior=max_if_complete("composite")
    )
    return prior_scores.filter("composite_prior IS NOT NULL")


def get_current_records(
    records: DataFrame, rules: ProficiencyRules, demographics: DataFrame | None = None
) -> DataFrame:
    """Return the best current-year test attempts per school and student, with the prior score.

    Ties are kept, as are all of a student's attempts at a school if any has a null composite. If
    `demographics` is provided, also add the economically disadvantaged flag `is_ed`.
    """
    attempts = parse_records(records).filter(
        f"year = {rules.year} AND (literacy IS NOT NULL OR composite IS NOT NULL)"
    )
    students = get_prior_scores(records, rules)
    ed_columns = []
    if demographics is not None:
        ed_students = aggregate(
            demographics.filter("ed = 1"), ["student_key"], is_poor="true"
        )
        students = students.join(ed_students, "student_key", "full")
        ed_columns = ["is_poor IS TRUE AS is_ed"]
    # Use joins instead of a window so that rows for a skewed placeholder ID can be split across tasks.
    best_scores = aggregate(
        attempts, STUDENT_SCHOOL_KEY, best=max_if_complete("composite")
    )
    best_scores = join_lookup(best_scores, disable_broadcast(students), ["student_key"])
    joined = join_lookup(attempts, disable_broadcast(best_scores), STUDENT_SCHOOL_KEY)
    best_attempts = joined.filter("best IS NULL OR composite = best")
    return project(best_attempts, *RECORD_COLUMNS, *ed_columns, *FLAG_SOURCES)


def compute_subgroup_counts(records: DataFrame, rules: ModelingRules) -> DataFrame:
    """Count exits and growth results per school and subgroup from `get_current_records` output.

    Every tested student is an English learner. The exit denominator weights records by time in
    services, so that newcomers are not expected to exit.
    """
    names = dict(SHORT_SUBGROUP_NAMES)
    if rules.legacy_hispanic_label:
        names["hispanic"] = names["black"]
    predicates = {
        "all": "true",
        "el": "true",
        "bhn": " OR ".join(f"is_{code}" for code in BHN_RACES),
        **{code: f"is_{code}" for code in ("ed", "swd", *RACE_CODES)},
    }
    *weights_by_year, default_weight = rules.proficiency.exit_weight_tenths
    weight = lookup(
        "time_in_esl", dict(enumerate(weights_by_year)), str(default_weight)
    )
    if not rules.proficiency.weigh_incomplete:
        weight = f"IF({HAS_BOTH_SCORES}, {weight}, 0)"
    return aggregate(
        explode_subgroups(
            records,
            ((names[code], condition) for code, condition in predicates.items()),
        ),
        SCHOOL_SUBGROUP_KEY,
        valid_tests=f"count_if({HAS_BOTH_SCORES})",
        exit_count=f"count_if({has_exited(rules.proficiency)})",
        exit_denom=from_tenths(f"sum({weight})"),
        growth_standard_denom="count(composite, composite_prior)",
        met_growth_standard=f"count_if({has_met_growth(rules.proficiency)})",
    )


def elpa_prior_scores(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Return one prior-year proficiency score per student, deduplicating retests and repeated rows."""
    return get_prior_scores(
        Sources(spark, source_dir)["elpa_records"], rules.proficiency
    )


def elpa_current_records(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Return cleaned current-year proficiency records with the prior score and `is_ed` flag."""
    sources = Sources(spark, source_dir)
    return get_current_records(
        sources["elpa_records"], rules.proficiency, sources["student_demographics"]
    )


def elpa_subgroup_counts(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Count language program exits and growth-standard results per school and subgroup."""
    return compute_subgroup_counts(
        elpa_current_records(spark, source_dir, rules), rules
    )
