"""Early-warning alerts for students whose absences reach a percentage of the full school year."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import utc_date
from chalkline.functions.rates import ceil_percent_of
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.gathering import partition_by_key
from chalkline.operators.joins import join_lookup
from chalkline.rules import PREVIEW_RULES, AttendanceRules
from chalkline.storage.merging import MergeOnReadTable, UpsertTable
from chalkline.storage.scratch import RollingCheckpoint
from chalkline.streaming.job import StreamJob
from chalkline.students.attendance import (
    SPAN_KEYS,
    select_k12_rows,
    get_instructional_days,
)
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

_REPORT_SCHEMA = """
    student_key bigint, system bigint, school bigint, grade string, begin_date date, end_date date,
    n_absences int, received_at timestamp"""
_SCHEMA = """
    system bigint, school bigint, student_key bigint, alerted_at timestamp,
    absences_at_alert bigint, absences_final bigint"""


class AbsenceAlerts(StreamJob):
    """Consumes an `attendance_spans` feed and produces at most one alert per student and school.

    Each span contributes the highest absence count reported so far. Alerts use event time
    (`received_at`) rather than arrival order, so a late record can move an alert earlier but never
    duplicates it. This only requires storing the earliest timestamp per span and absence count.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        calendars: DataFrame,
        rules: AttendanceRules = PREVIEW_RULES.attendance,
    ) -> None:
        super().__init__(state_dir)
        self._school_years = get_instructional_days(calendars).filter(
            "instructional_days > 0"
        )
        self._absent_pct = rules.absent_pct
        self._scratch = RollingCheckpoint(spark)
        self._reports = MergeOnReadTable(
            spark,
            f"{state_dir}/reports",
            _REPORT_SCHEMA,
            first_reports,
            STUDENT_SCHOOL_KEY,
            replays_last_only=True,
        )
        self._alerts = UpsertTable(
            spark, f"{state_dir}/result", _SCHEMA, STUDENT_SCHOOL_KEY
        )

    def store(self, rows: DataFrame, batch: str) -> None:
        self._reports.upsert(
            select_k12_rows(rows).filter("n_absences > 0"), batch, self._revise
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _revise(self, existing_df: DataFrame, incoming_df: DataFrame) -> None:
        regular_df, *skewed_dfs = partition_by_key(
            existing_df.unionByName(incoming_df), ["student_key"]
        )
        candidates_df = union_by_name(
            [self._of_alerted_students(regular_df), *map(first_reports, skewed_dfs)]
        )
        reports = self._scratch.settle(candidates_df)
        self._alerts.revise(find_alerts(reports, self._school_years, self._absent_pct))

    def _of_alerted_students(self, reports: DataFrame) -> DataFrame:
        """Return the reports that add absences for students who reach their school's threshold."""
        thresholds_df = _compute_alert_thresholds(self._school_years, self._absent_pct)
        min_threshold = thresholds_df.selectExpr("coalesce(min(needed), 0)").first()[0]
        total_expr = f"sum(rise) OVER (PARTITION BY {', '.join(STUDENT_SCHOOL_KEY)})"
        candidates_df = project(
            _find_absence_increases(reports), "*", absences=total_expr
        ).filter(f"absences >= {min_threshold}")
        alerted_df = join_lookup(
            candidates_df, thresholds_df, SCHOOL_KEY, "inner"
        ).filter("absences >= needed")
        return alerted_df.select(reports.columns)


def first_reports(rows: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the earliest `received_at` per span and absence count."""
    return aggregate(rows, [*SPAN_KEYS, "n_absences"], received_at="min(received_at)")


def find_alerts(
    reports: DataFrame, school_years: DataFrame, absent_pct: int
) -> DataFrame:
    """Find when each student's absences at a school first reach `absent_pct` of its school year.

    The running total is computed by day first, then within the day that crosses the threshold.
    This avoids sorting all reports for a placeholder ID shared by many students in a single task.
    """
    student_day_key = [*STUDENT_SCHOOL_KEY, "day"]
    by_student, by_day = (
        f"PARTITION BY {', '.join(key)}"
        for key in (STUDENT_SCHOOL_KEY, student_day_key)
    )
    increases_df = aggregate(
        _find_absence_increases(reports),
        [*student_day_key, "received_at"],
        rise="sum(rise)",
    )
    daily_df = project(
        aggregate(increases_df, student_day_key, in_day="sum(rise)"),
        "*",
        before_day=f"sum(in_day) OVER ({by_student} ORDER BY day) - in_day",
        absences_final=f"sum(in_day) OVER ({by_student})",
    )
    alert_days_df = daily_df.join(
        _compute_alert_thresholds(school_years, absent_pct), list(SCHOOL_KEY)
    ).filter("before_day < needed AND before_day + in_day >= needed")
    running_totals_df = project(
        increases_df.join(alert_days_df, student_day_key),
        "*",
        absences=f"before_day + sum(rise) OVER ({by_day} ORDER BY received_at)",
    )
    return aggregate(
        running_totals_df.filter("absences >= needed"),
        STUDENT_SCHOOL_KEY,
        alerted_at="min(received_at)",
        absences_at_alert="min(absences)",
        absences_final="max(absences_final)",
    )


def _compute_alert_thresholds(school_years: DataFrame, absent_pct: int) -> DataFrame:
    return project(
        school_years,
        *SCHOOL_KEY,
        needed=ceil_percent_of("instructional_days", absent_pct),
    )


def _find_absence_increases(reports: DataFrame) -> DataFrame:
    """Return the reports that increased a span's absence count, adding `rise` and `day` columns.

    Each span is sorted in a single task, so deduplicate skewed spans with `first_reports` first.
    """
    preceding_window = (
        f"OVER (PARTITION BY {', '.join(SPAN_KEYS)} ORDER BY received_at, n_absences"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    increase_expr = f"n_absences - coalesce(max(n_absences) {preceding_window}, 0)"
    return project(
        reports, "*", rise=increase_expr, day=utc_date("received_at")
    ).filter("rise > 0")
