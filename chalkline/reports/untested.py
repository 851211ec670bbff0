"""Audit whether enrolled students without a state test score were a school's lower performers.

A school can meet the participation rule and still inflate its success rate by excluding a few
low-performing students from testing. Their prior-year percentiles reveal this selection bias.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import (
    array_literal,
    literal,
    is_in,
    null_unless,
    explode_records,
    value_where,
)
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.operators.ranking import with_rank
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir, settle
from chalkline.storage.tables import StoredTable
from chalkline.students.attendance import read_enrolments
from chalkline.students.panel import ATTENDANCE_YEAR
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

# Grades for which the score extract covers all students.
COVERED_GRADES = tuple(f"{grade:02d}" for grade in range(3, 10))
SCORE_COLUMNS = {"Math": "math_score", "ELA": "ela_score"}


def get_untested_students_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of students found by `audit_untested_students`, by school and subject."""
    schema = "system bigint, school bigint, subject string, student_key bigint, prior_pctile double"
    return StoredTable(spark, f"{output_dir}/untested_students", schema)


def compute_student_test_status(scores_df: DataFrame, year: int) -> DataFrame:
    """Compute `is_tested` for `year` and `prior_pctile` per student and subject.

    `prior_pctile` is the percentage of students statewide in the same grade whose best prior-year
    score was no higher than this student's.
    """
    subject_records = (
        {"subject": literal(subject), "score": score_col}
        for subject, score_col in SCORE_COLUMNS.items()
    )
    recent_scores_df = scores_df.filter(f"year IN ({year - 1}, {year})")
    subject_scores_df = project(
        recent_scores_df,
        "student_key",
        "year",
        "grade",
        explode_records(subject_records),
    )
    students_df = aggregate(
        subject_scores_df.filter("score IS NOT NULL"),
        ["student_key", "subject"],
        is_tested=f"bool_or(year = {year})",
        best=value_where(
            f"year < {year} AND grade IS NOT NULL", "struct(score, grade)"
        ),
    )
    ranked_df = with_rank(
        settle(students_df), ["subject", "best.grade"], "-bigint(best.score)", "place"
    )
    pctile_expr = "100D * (n_peers - place + 1) / n_peers"
    return project(
        ranked_df, "student_key", "subject", "is_tested", prior_pctile=pctile_expr
    )


def audit_untested_students(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Write out enrolled but untested students and compare tested and untested prior percentiles."""
    sources = Sources(spark, source_dir)
    is_eligible = f"half_year AND {is_in('grade', COVERED_GRADES)}"
    enrolled_df = (
        read_enrolments(sources, rules.attendance)
        .filter(is_eligible)
        .select(*STUDENT_SCHOOL_KEY)
    )
    expected_tests_df = project(
        enrolled_df.distinct(), "*", subject=f"explode({array_literal(SCORE_COLUMNS)})"
    )
    test_status_df = disable_broadcast(
        compute_student_test_status(sources["student_scores"], ATTENDANCE_YEAR)
    )
    students_df = settle(
        join_lookup(
            expected_tests_df, test_status_df, ["student_key", "subject"]
        ).fillna(False, ["is_tested"])
    )

    untested_table = get_untested_students_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    untested_table.replace(
        students_df.filter("NOT is_tested").orderBy(
            *SCHOOL_KEY, "subject", "student_key"
        )
    )
    return aggregate(
        students_df,
        [*SCHOOL_KEY, "subject"],
        n_enrolled="count(*)",
        n_untested="count_if(NOT is_tested)",
        n_untested_with_prior=f"count({null_unless('NOT is_tested', 'prior_pctile')})",
        prior_pctile_tested=f"avg({null_unless('is_tested', 'prior_pctile')})",
        prior_pctile_untested=f"avg({null_unless('NOT is_tested', 'prior_pctile')})",
    )
