"""Compute mid-year student transfers between schools.

A student who leaves before half the year is over never counts toward the school's chronic absence
rate. Transfer flows show which schools lose many chronically absent students that early, and which
schools receive them.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import total, value_where
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.rules import PREVIEW_RULES, AttendanceRules, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.students import attendance
from chalkline.vocabulary import SCHOOL_KEY

_PERIOD_KEY = ("student_key", "begin_date", "end_date")
_NEXT_SCHOOL_COLUMNS = {f"to_{name}": name for name in SCHOOL_KEY}
_ATTENDANCE_AGGREGATES = {
    "isp_days": total("isp_days"),
    "n_absences": total("n_absences"),
}


def find_transfers(spans: DataFrame) -> DataFrame:
    """Return the student, school, days, absences and next school for each non-final enrolment.

    An enrolment is a run of a student's consecutive spans at one school, ordered by date. Spans
    with identical dates are first ordered within their period, where only the first and last can
    be part of a longer enrolment. This avoids sorting all spans of a skewed placeholder ID in a
    single task.
    """
    period_window = (
        f"OVER (PARTITION BY {', '.join(_PERIOD_KEY)} ORDER BY system, school)"
    )
    period_spans = project(
        aggregate(
            spans.filter("begin_date IS NOT NULL"),
            [*_PERIOD_KEY, *SCHOOL_KEY],
            **_ATTENDANCE_AGGREGATES,
        ),
        "*",
        is_first=f"row_number() {period_window} = 1",
        **{
            alias: f"lead({name}) {period_window}"
            for alias, name in _NEXT_SCHOOL_COLUMNS.items()
        },
    )
    is_interior = "NOT is_first AND to_school IS NOT NULL"

    student_window = "PARTITION BY student_key ORDER BY begin_date, end_date NULLS LAST, system, school"
    boundary_spans = project(
        period_spans.filter(f"NOT ({is_interior})"),
        *_PERIOD_KEY,
        *SCHOOL_KEY,
        *_ATTENDANCE_AGGREGATES,
        **{
            alias: f"coalesce({alias}, lead({name}) OVER ({student_window}))"
            for alias, name in _NEXT_SCHOOL_COLUMNS.items()
        },
    )
    is_transfer = "(to_system <> system OR to_school <> school)"
    preceding_window = (
        f"OVER ({student_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    enrolments = aggregate(
        project(
            boundary_spans, "*", stay=f"count_if({is_transfer}) {preceding_window}"
        ),
        ["student_key", "stay", *SCHOOL_KEY],
        **_ATTENDANCE_AGGREGATES,
        **{alias: value_where(is_transfer, alias) for alias in _NEXT_SCHOOL_COLUMNS},
    ).drop("stay")
    interior_spans = period_spans.filter(is_interior).select(enrolments.columns)
    return enrolments.filter("to_school IS NOT NULL").union(interior_spans)


def compute_transfer_flows(
    spans: DataFrame, calendars: DataFrame, rules: AttendanceRules
) -> DataFrame:
    """Count total, chronically absent and early transfers per sending and receiving school."""
    transfers = project(
        join_lookup(
            find_transfers(spans),
            attendance.get_instructional_days(calendars),
            SCHOOL_KEY,
        ),
        "student_key",
        *_NEXT_SCHOOL_COLUMNS,
        from_system="system",
        from_school="school",
        chronic=attendance.is_chronic_expr(rules.absent_pct),
        early=f"100L * isp_days < {rules.min_enrolled_pct}L * instructional_days",
    )
    return aggregate(
        transfers,
        ["from_system", "from_school", *_NEXT_SCHOOL_COLUMNS],
        n_transfers="count(*)",
        n_students="count(DISTINCT student_key)",
        n_chronic="count_if(chronic)",
        n_early="count_if(early)",
        n_chronic_early="count_if(chronic AND early)",
    )


def student_transfer_flows(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Compute transfer flows to find schools whose absent students leave before being counted."""
    sources = Sources(spark, source_dir)
    spans = attendance.summarize_spans(sources["attendance_spans"]).filter(
        attendance.IS_USABLE
    )
    return compute_transfer_flows(spans, sources["school_calendars"], rules.attendance)
