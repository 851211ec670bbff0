"""Detection of students enrolled at multiple schools concurrently.

The absence rules sum the days of all spans, so a day covered by two spans is double-counted. These
jobs identify the exact overlapping days, for data cleanup and for apportioning funding among schools.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.gathering import (
    partition_by_key,
    materialize_parts,
    with_key_totals,
)
from chalkline.operators.intervals import coverage, merge_intervals, with_overlaps
from chalkline.students.attendance import load_spans_by_student
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

# Default end date for open-ended spans.
YEAR_END = date(2016, 5, 31)


def with_interval_bounds(spans: DataFrame, year_end: date = YEAR_END) -> DataFrame:
    """Add the interval bounds `first_day` and `last_day` to each span."""
    last_day_expr = f"coalesce(end_date, DATE '{year_end}')"
    return project(spans, "*", first_day="begin_date", last_day=last_day_expr)


def find_multi_school_stays(
    span_parts: Sequence[DataFrame], year_end: date = YEAR_END
) -> DataFrame:
    """Return the stays (contiguous enrolment intervals per school) of multi-school students.

    `span_parts` must be split by student with `partition_by_key`. The result is materialized.
    """
    intervals = [
        with_interval_bounds(part, year_end).filter("first_day <= last_day")
        for part in span_parts
    ]
    school_expr = f"struct({', '.join(SCHOOL_KEY)})"
    with_school_range = with_key_totals(
        intervals,
        ["student_key"],
        lowest=f"min({school_expr})",
        highest=f"max({school_expr})",
    )
    multi_school_parts = (part.filter("lowest < highest") for part in with_school_range)
    return materialize_parts(
        merge_intervals(part, STUDENT_SCHOOL_KEY) for part in multi_school_parts
    )


def compute_concurrent_enrolments(
    span_parts: Sequence[DataFrame], year_end: date = YEAR_END
) -> DataFrame:
    """Compute enrolled, shared and apportioned days per school and concurrently enrolled student."""
    stay_parts = partition_by_key(
        find_multi_school_stays(span_parts, year_end), ["student_key"]
    )
    enrolments = aggregate(
        union_by_name(with_overlaps(part, ["student_key"]) for part in stay_parts),
        [*SCHOOL_KEY, "student_key"],
        enrolled_days="sum(datediff(last_day, first_day) + 1)",
        shared_days="sum(shared_days)",
        first_shared="min(first_shared)",
        last_shared="max(last_shared)",
        apportioned_days="sum(apportioned_days)",
    )
    return enrolments.filter("shared_days > 0")


def concurrent_enrolment_days(
    spark: SparkSession, source_dir: str, year_end: date = YEAR_END
) -> DataFrame:
    """Count each student's concurrent enrolment days and apportion them among the schools."""
    return compute_concurrent_enrolments(
        load_spans_by_student(spark, source_dir), year_end
    )


def concurrent_enrolment_periods(
    spark: SparkSession, source_dir: str, year_end: date = YEAR_END
) -> DataFrame:
    """List each student's concurrent enrolment periods, with the number of schools in each."""
    stay_parts = partition_by_key(
        find_multi_school_stays(load_spans_by_student(spark, source_dir), year_end),
        ["student_key"],
    )
    overlaps = union_by_name(
        coverage(part, ["student_key"]) for part in stay_parts
    ).filter("depth > 1")
    return project(overlaps, "student_key", "first_day", "last_day", n_schools="depth")
