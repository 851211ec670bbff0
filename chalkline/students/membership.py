"""Class membership metrics: monthly class size and exposure to chronically absent classmates.

A class is one grade at a school, and a stay is a contiguous range of calendar days in which a student
is enrolled in it. Overlapping spans in one class never double-count a day. A virtual school's class
may contain a large share of all students, so both jobs aggregate overlaps without a pairwise join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import total
from chalkline.operators.frames import aggregate, project, union_by_name, update
from chalkline.operators.gathering import partition_with_totals, materialize_parts
from chalkline.operators.intervals import interval_join, merge_intervals
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.storage.scratch import settle
from chalkline.students.attendance import (
    ENROLMENT_KEYS,
    attendance_span_dedup,
    is_chronic_expr,
    load_spans_by_student,
)
from chalkline.students.concurrent import YEAR_END, with_interval_bounds
from chalkline.vocabulary import SCHOOL_KEY

YEAR_START = date(2015, 8, 1)
SCHOOL_GRADE_KEY = (*SCHOOL_KEY, "grade")

_LENGTH_DAYS_EXPR = "(datediff(last_day, first_day) + 1)"


def monthly_membership(
    spark: SparkSession,
    source_dir: str,
    year_start: date = YEAR_START,
    year_end: date = YEAR_END,
) -> DataFrame:
    """Compute average daily membership, entries and exits per class and month.

    Every class with a stay has a row for every month, with the first and last months clipped to the
    school year. An exit is the last day of a stay, so a stay ending on `year_end` counts as an exit.
    """
    span_parts = (
        with_interval_bounds(part, year_end)
        for part in load_spans_by_student(spark, source_dir)
    )
    stays = materialize_parts(
        merge_intervals(part, ENROLMENT_KEYS) for part in span_parts
    )
    start = f"DATE '{year_start}'"
    end = f"DATE '{year_end}'"
    months_expr = f"explode(sequence(trunc({start}, 'month'), {end}, INTERVAL 1 MONTH))"
    periods = project(
        project(stays.select(*SCHOOL_GRADE_KEY).distinct(), "*", month=months_expr),
        "*",
        first_day=f"greatest(month, {start})",
        last_day=f"least(last_day(month), {end})",
    )
    return project(
        interval_join(periods, stays, SCHOOL_GRADE_KEY, stays="1"),
        *SCHOOL_GRADE_KEY,
        "month",
        n_stays="stays.met",
        n_entries="stays.begun",
        n_exits="stays.ended",
        student_days="stays.days",
        average_membership=f"stays.days / {_LENGTH_DAYS_EXPR}",
    )


def classmate_absence_exposure(
    spark: SparkSession,
    source_dir: str,
    rules: PreviewRules = PREVIEW_RULES,
    year_end: date = YEAR_END,
) -> DataFrame:
    """Compute each student's exposure to chronically absent classmates.

    Returns one row per class and student with a stay. Classmates are weighted by overlapping days,
    so one who left before the student enrolled is not counted. `chronic` is computed from all of a
    student's spans in the class. `exposure` is null for a student without classmates.
    """
    spans = with_interval_bounds(attendance_span_dedup(spark, source_dir), year_end)
    spans = settle(
        spans.select(*ENROLMENT_KEYS, "first_day", "last_day", "isp_days", "n_absences")
    )
    span_parts = partition_with_totals(
        spans, ENROLMENT_KEYS, days=total("isp_days"), missed=total("n_absences")
    )
    parts_with_totals = (
        update(part, isp_days="days", n_absences="missed") for part in span_parts
    )
    chronic_expr = is_chronic_expr(rules.attendance.absent_pct)
    classified_parts = (
        project(part, "*", chronic=chronic_expr) for part in parts_with_totals
    )
    stays = settle(
        union_by_name(
            merge_intervals(part, [*ENROLMENT_KEYS, "chronic"])
            for part in classified_parts
        )
    )
    # A student's stays in a class are disjoint, so only each stay's self-match must be subtracted.
    students = aggregate(
        interval_join(
            stays, stays, SCHOOL_GRADE_KEY, everyone="1", absentees="int(chronic)"
        ),
        [*SCHOOL_GRADE_KEY, "student_key", "chronic"],
        enrolled_days=f"sum({_LENGTH_DAYS_EXPR})",
        classmate_days=f"sum(everyone.days - {_LENGTH_DAYS_EXPR})",
        chronic_classmate_days=f"sum(absentees.days - IF(chronic, {_LENGTH_DAYS_EXPR}, 0))",
    )
    return project(
        students,
        "*",
        mean_classmates="classmate_days / enrolled_days",
        exposure="try_divide(chronic_classmate_days, classmate_days)",
    )
