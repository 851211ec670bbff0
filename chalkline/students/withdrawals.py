"""Classify the outcomes of mid-year student withdrawals.

A student who is not enrolled anywhere is excluded from every absence rate. This job lists each
withdrawal with the student's next enrolment, so districts can follow up on those who have none.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import case_when, null_if
from chalkline.operators.as_of import as_of_join
from chalkline.operators.frames import project, update
from chalkline.operators.gathering import materialize_parts
from chalkline.operators.intervals import interval_join, merge_intervals
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.storage.scratch import settle
from chalkline.students.attendance import load_spans_by_student
from chalkline.students.concurrent import YEAR_END, with_interval_bounds
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

_STUDENT_KEY = ["student_key"]


def withdrawal_follow_ups(
    spark: SparkSession,
    source_dir: str,
    within_days: int = 30,
    year_end: date = YEAR_END,
) -> DataFrame:
    """Match each mid-year withdrawal to the next enrolment to find unaccounted-for students.

    A withdrawal is the last day of a continuous enrolment at a school, at least `within_days`
    before `year_end`. Its `outcome` is `held_elsewhere` if a concurrent enrolment is still active
    the next day. Otherwise it is `returned` or `moved`, based on the first enrolment within
    `within_days` (ties go to the lowest school key), or `unaccounted` if there is none.
    `days_away` counts the days strictly between the withdrawal and that enrolment.
    """
    spans = (
        with_interval_bounds(part, year_end)
        for part in load_spans_by_student(spark, source_dir)
    )
    enrolments = materialize_parts(
        merge_intervals(part, STUDENT_SCHOOL_KEY) for part in spans
    )
    tolerance = timedelta(within_days)
    exits = enrolments.filter(f"last_day <= DATE '{year_end - tolerance}'")
    withdrawn_students = disable_broadcast(exits.select(*_STUDENT_KEY).distinct())
    enrolments = settle(
        join_lookup(enrolments, withdrawn_students, _STUDENT_KEY, "left_semi")
    )

    exit_overlaps = interval_join(
        update(exits, first_day="last_day"), enrolments, _STUDENT_KEY, held="1"
    )
    exits = project(
        exit_overlaps,
        *STUDENT_SCHOOL_KEY,
        day="last_day",
        is_held="held.met > held.ended",
    )
    entries = project(enrolments, *STUDENT_SCHOOL_KEY, day="first_day")
    join_options = {"strict": True, "forward": True, "tolerance": tolerance}
    joined = as_of_join(
        settle(exits), entries, _STUDENT_KEY, "day", "arrival", **join_options
    )
    return project(
        update(joined, arrival=null_if("is_held", "arrival")),
        *SCHOOL_KEY,
        "student_key",
        last_day="day",
        outcome=case_when(
            ("is_held", "'held_elsewhere'"),
            ("arrival IS NULL", "'unaccounted'"),
            ("arrival.system = system AND arrival.school = school", "'returned'"),
            otherwise="'moved'",
        ),
        next_system="arrival.system",
        next_school="arrival.school",
        days_away="datediff(arrival.day, day) - 1",
    )
