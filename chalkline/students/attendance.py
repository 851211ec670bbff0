"""Chronic absence rates computed from enrolment spans.

Districts send a span once per program, and again with every correction. The rows are deduplicated to
one summary per span, aggregated to one row per student and school, then rolled up to subgroup rates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import array_literal, is_in, null_unless, total
from chalkline.functions.rates import percent
from chalkline.operators.frames import aggregate, project
from chalkline.operators.gathering import partition_by_key
from chalkline.operators.joins import join_lookup
from chalkline.operators.subgroups import STUDENT_MEMBERSHIP, explode_subgroups
from chalkline.rules import PREVIEW_RULES, AttendanceRules, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.students.demographics import get_flagged_students, with_status_flags
from chalkline.vocabulary import (
    ENROLMENT_GRADES,
    HIGH_SCHOOL_GRADES,
    RACE_CODES,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
    STUDENT_SCHOOL_KEY,
)

# `student_key` comes first because sorting is fastest when the leading key is nearly unique.
ENROLMENT_KEYS = ("student_key", "system", "school", "grade")
SPAN_KEYS = (*ENROLMENT_KEYS, "begin_date", "end_date")
SPAN_COLUMNS = (
    *SCHOOL_KEY,
    "student_key",
    "grade",
    "begin_date",
    "end_date",
    "isp_days",
    "n_absences",
    "instructional_program_num",
)
_HISTORY_AGGS = {
    "lacks_days": "bool_or(lacks_days)",
    "n_versions": "sum(n_versions)",
    "first_received_at": "min(first_received_at)",
    "last_received_at": "max(last_received_at)",
}

# Values of the span's top-ranked row, then the state needed to merge more rows and validate the span.
SPAN_SUMMARY_SCHEMA = """
    student_key bigint, system bigint, school bigint, grade string, begin_date date, end_date date,
    isp_days int, n_absences int, instructional_program_num int, received_at timestamp,
    ethnic_origin string, is_tied boolean, tie_lacks_program boolean, lacks_days boolean,
    n_versions bigint, first_received_at timestamp, last_received_at timestamp"""

HAS_ENROLMENT_GRADE = is_in("grade", ENROLMENT_GRADES)

# A span is unusable when a missing value makes it impossible to tell which of its rows is correct.
IS_USABLE = "(n_versions = 1 OR NOT (lacks_days OR (is_tied AND tie_lacks_program)))"

# Sentinels for null days and null program numbers during span aggregation; both rank last.
_NULL_DAYS_SENTINEL = f"({-(2**31)}L)"
_NULL_PROGRAM_SENTINEL = f"({-(2**32)}L)"
_GRADES_ARRAY_EXPR = array_literal(ENROLMENT_GRADES)


def select_k12_rows(attendance: DataFrame) -> DataFrame:
    """Filter raw attendance rows to grades K-12 and standardize the column names."""
    return project(
        attendance.filter(HAS_ENROLMENT_GRADE),
        "* EXCEPT (district_no, school_no, cnt_total)",
        system="district_no",
        school="school_no",
        n_absences="coalesce(cnt_total, 0)",
    )


def to_span_summaries(attendance: DataFrame) -> DataFrame:
    """Convert each raw row to its own span summary, to be merged later by `merge_spans`."""
    return project(
        select_k12_rows(attendance),
        "*",
        is_tied="false",
        tie_lacks_program="instructional_program_num IS NULL",
        lacks_days="isp_days IS NULL",
        n_versions="1L",
    )


def summarize_spans(attendance: DataFrame) -> DataFrame:
    """Aggregate raw attendance rows into one summary (`SPAN_SUMMARY_SCHEMA`) per span."""
    history_aggs = {
        "lacks_days": f"bool_or(shiftright(extent, 32) = {_NULL_DAYS_SENTINEL})",
        "n_versions": "count(*)",
        "first_received_at": "min(received_at)",
        "last_received_at": "max(received_at)",
    }
    return _aggregate_spans(
        select_k12_rows(attendance),
        (),
        f"program <= {_NULL_PROGRAM_SENTINEL}",
        "false",
        history_aggs,
    )


def merge_spans(summaries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge the summaries of each span into one, also grouping by the `within` columns.

    Rows are ranked by most days, then most absences, then highest program number; remaining ties
    are broken by earliest `received_at` and smallest ethnic code. The result does not depend on how
    the rows were previously grouped, so stored summaries can be merged with new ones.
    `first_received_at` and `last_received_at` are preserved if the summaries have them.
    """
    history_aggs = {
        name: expr for name, expr in _HISTORY_AGGS.items() if name in summaries.columns
    }
    return _aggregate_spans(
        summaries, within, "tie_lacks_program", "is_tied", history_aggs
    )


def _aggregate_spans(
    df: DataFrame,
    within: Sequence[str],
    lacks_program_expr: str,
    is_tied_expr: str,
    history_aggs: Mapping[str, str],
) -> DataFrame:
    """Summarize spans in a single aggregation, so hot keys are reduced map-side.

    Every column takes eight bytes in a sort or shuffle, so small values are packed in pairs. A tie
    matters, and is flagged, only if one of its rows lacks a program number. Such rows get unique
    placeholders below all real numbers, so a tie shows up as differing minimum and maximum program
    numbers among the top-ranked rows.
    """
    packed = project(
        df,
        "*",
        kind=f"""4 * array_position({_GRADES_ARRAY_EXPR}, grade)
            + 2 * int(begin_date IS NULL) + int(end_date IS NULL)""",
        period=_pack_ints_expr(
            "coalesce(unix_date(begin_date), 0)", "coalesce(unix_date(end_date), 0)"
        ),
        extent=_pack_ints_expr(
            f"coalesce(isp_days, {_NULL_DAYS_SENTINEL})", "n_absences"
        ),
        program=f"""coalesce(instructional_program_num,
            {_NULL_PROGRAM_SENTINEL} - monotonically_increasing_id())""",
    )
    tie_sort_key = (
        f"struct(~extent AS shortfall, IF({is_tied_expr}, NULL, program) AS program)"
    )
    aggregated = aggregate(
        packed,
        [*STUDENT_SCHOOL_KEY, "kind", "period", *within],
        top="max(struct(extent, program))",
        unnumbered=f"min({null_unless(lacks_program_expr, tie_sort_key)})",
        best=f"""min(struct(~extent, ~greatest(program, {_NULL_PROGRAM_SENTINEL}), received_at,
            ethnic_origin IS NULL, ethnic_origin))""",
        **history_aggs,
    )
    (begin, end), (days, absences) = _unpack_ints_exprs("period"), _unpack_ints_exprs(
        "top.extent"
    )
    tie_lacks_program = "(unnumbered.shortfall <=> ~top.extent)"
    return project(
        aggregated,
        *STUDENT_SCHOOL_KEY,
        f"get({_GRADES_ARRAY_EXPR}, int(kind DIV 4) - 1) AS grade",
        f"IF(kind & 2 = 0, date_from_unix_date({begin}), NULL) AS begin_date",
        f"IF(kind & 1 = 0, date_from_unix_date({end}), NULL) AS end_date",
        *within,
        f"IF({days} > {_NULL_DAYS_SENTINEL}, {days}, NULL) AS isp_days",
        f"{absences} AS n_absences",
        f"int(IF(top.program > {_NULL_PROGRAM_SENTINEL}, top.program, NULL)) AS instructional_program_num",
        "best.ethnic_origin",
        "best.received_at",
        *history_aggs,
        is_tied=f"{tie_lacks_program} AND NOT unnumbered.program <=> top.program",
        tie_lacks_program=tie_lacks_program,
    )


def _pack_ints_expr(high: str, low: str) -> str:
    """Return SQL that packs two 32-bit integers into one bigint, preserving their sort order."""
    return f"shiftleft(bigint({high}), 32) | ({low} + {2**31}L)"


def _unpack_ints_exprs(packed: str) -> tuple[str, str]:
    return (
        f"int(shiftright({packed}, 32))",
        f"int(({packed} & {2**32 - 1}L) - {2**31}L)",
    )


def aggregate_enrolments(spans: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum the usable spans per school, student, grade and race, counting usable and total spans."""
    is_other_race = f"NOT {is_in('ethnic_origin', RACE_CODES.values())}"
    return aggregate(
        project(
            spans,
            "*",
            race=f"IF({is_other_race}, 'other', ethnic_origin)",
            usable=IS_USABLE,
        ),
        [*ENROLMENT_KEYS, *within, "race"],
        n_spans="count(*)",
        n_kept_spans="count_if(usable)",
        isp_days=total(null_unless("usable", "isp_days")),
        n_absences=total(null_unless("usable", "n_absences")),
    )


def get_instructional_days(calendars: DataFrame) -> DataFrame:
    """Return each school's `instructional_days`."""
    return project(
        calendars, "instructional_days", system="district_no", school="school_no"
    )


def is_chronic_expr(absent_pct: int) -> str:
    """Return SQL testing whether `n_absences` is at least `absent_pct` percent of `isp_days`.

    The expression is null unless `isp_days` is positive.
    """
    return null_unless("isp_days > 0", f"100L * n_absences >= {absent_pct}L * isp_days")


def meets_min_enrolment_expr(min_enrolled_pct: int) -> str:
    """Return SQL testing whether a student meets the minimum enrolment.

    `isp_days` must be positive and at least `min_enrolled_pct` percent of `instructional_days`.
    """
    return f"(isp_days > 0 AND 100L * isp_days >= {min_enrolled_pct}L * instructional_days) IS TRUE"


def classify_enrolments(
    spans: DataFrame,
    calendars: DataFrame,
    rules: AttendanceRules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per school, student, grade and race, with `chronic` and `half_year` flags.

    Schools without a calendar are excluded.
    """
    enrolments = aggregate_enrolments(spans.filter(IS_USABLE), within)
    return classify_aggregated_enrolments(enrolments, calendars, rules, within)


def classify_aggregated_enrolments(
    enrolments: DataFrame,
    calendars: DataFrame,
    rules: AttendanceRules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Classify enrolments that are already aggregated; see `classify_enrolments`."""
    return project(
        join_lookup(enrolments, get_instructional_days(calendars), SCHOOL_KEY, "inner"),
        *within,
        *SCHOOL_KEY,
        "student_key",
        "grade",
        "race",
        f"IF({is_in('grade', HIGH_SCHOOL_GRADES)}, '9-12', 'K-8') AS grade_band",
        "isp_days",
        "n_absences",
        "instructional_days",
        chronic=is_chronic_expr(rules.absent_pct),
        half_year=meets_min_enrolment_expr(rules.min_enrolled_pct),
    )


def read_enrolments(sources: Sources, rules: AttendanceRules) -> DataFrame:
    """Run `classify_enrolments` on the full attendance table."""
    spans = summarize_spans(sources["attendance_spans"])
    return classify_enrolments(spans, sources["school_calendars"], rules)


def read_students(sources: Sources, rules: AttendanceRules) -> DataFrame:
    """Join the output of `read_enrolments` to each student's status flags."""
    flagged_students = get_flagged_students(sources["student_demographics"])
    return with_status_flags(read_enrolments(sources, rules), flagged_students)


def explode_eligible_students(students: DataFrame) -> DataFrame:
    """Explode students enrolled for at least half the year into one row per subgroup."""
    memberships = (
        (STANDARD_SUBGROUP_NAMES[code], condition)
        for code, condition in STUDENT_MEMBERSHIP.items()
        if code != "super"
    )
    return explode_subgroups(students.filter("half_year"), memberships)


def compute_absence_rates(students: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute student counts and the chronic absence rate, grouped by `keys`."""
    counts = aggregate(
        students, keys, n_students="count(*)", n_chronically_absent="count_if(chronic)"
    )
    return with_absence_rate(counts)


def with_absence_rate(counts: DataFrame) -> DataFrame:
    """Add `pct_chronically_absent`, computed from `n_students` and `n_chronically_absent`."""
    rate_expr = percent("n_chronically_absent", "n_students")
    return project(counts, "*", pct_chronically_absent=rate_expr)


def compute_school_absence_rates(students: DataFrame) -> DataFrame:
    """Compute the chronic absence rate per school and subgroup, with no minimum group size."""
    return compute_absence_rates(
        explode_eligible_students(students), SCHOOL_SUBGROUP_KEY
    )


def deduplicate_spans(attendance: DataFrame) -> DataFrame:
    """Return the top-ranked record for each usable span in the raw attendance rows."""
    return project(
        summarize_spans(attendance).filter(IS_USABLE), *SPAN_COLUMNS, "ethnic_origin"
    )


def load_spans_by_student(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Return the rows of `attendance_span_dedup`, split by student with `partition_by_key`.

    Deduplication and downstream per-student steps share a single shuffle with bounded task sizes.
    """
    attendance = Sources(spark, source_dir)["attendance_spans"]
    return [
        deduplicate_spans(part)
        for part in partition_by_key(attendance, ["student_key"])
    ]


def attendance_span_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate program rows, corrections and resubmissions to one record per enrolment span."""
    return deduplicate_spans(Sources(spark, source_dir)["attendance_spans"])


def student_chronic_absence(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Flag chronic absence and half-year enrolment for each student and school."""
    return read_students(Sources(spark, source_dir), rules.attendance)


def school_chronic_absence_rates(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Compute each school's chronic absence rates for eleven overlapping subgroups."""
    return compute_school_absence_rates(
        student_chronic_absence(spark, source_dir, rules)
    )
