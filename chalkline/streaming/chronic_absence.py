"""School chronic absence rates, updated incrementally as enrolment spans and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.gathering import partition_by_key
from chalkline.rules import PREVIEW_RULES, AttendanceRules
from chalkline.sources.schemas import column_types, get_schema_ddl
from chalkline.storage.merging import MergeOnReadTable, MergingTable
from chalkline.storage.tables import StoredTable
from chalkline.streaming.job import StreamJob
from chalkline.students import attendance
from chalkline.students.demographics import get_flagged_students, with_status_flags
from chalkline.vocabulary import SCHOOL_KEY, SCHOOL_SUBGROUP_KEY

_SCHEMA = """
    system bigint, school bigint, subgroup string, n_students bigint, n_chronically_absent bigint,
    pct_chronically_absent double"""


class ChronicAbsence(StreamJob):
    """Consumes an `attendance_spans` feed; the result matches the batch rates over all rows so far.

    Only students changed by a batch are reclassified: their previous contribution to the school's
    counts is retracted and replaced by the new one. Both must be classified consistently, so the
    job snapshots the calendars and status flags on its first run, and `rules` must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        calendars: DataFrame,
        demographics: DataFrame,
        rules: AttendanceRules = PREVIEW_RULES.attendance,
    ) -> None:
        super().__init__(state_dir)
        self._calendars = _get_or_create_snapshot(calendars, f"{state_dir}/calendars")
        self._flagged = _get_or_create_snapshot(
            get_flagged_students(demographics), f"{state_dir}/flags"
        )
        self._rules = rules
        self._spans = MergeOnReadTable(
            spark,
            f"{state_dir}/spans",
            _build_span_schema(),
            attendance.merge_spans,
            attendance.ENROLMENT_KEYS,
            replays_last_only=True,
        )
        self._rates = MergingTable(
            spark,
            f"{state_dir}/result",
            _SCHEMA,
            _merge_counts,
            SCHOOL_KEY,
            replays_last_only=True,
        )

    def store(self, rows: DataFrame, batch: str) -> None:
        self._spans.upsert(
            attendance.to_span_summaries(rows),
            batch,
            lambda existing_df, incoming_df: self._rates.upsert(
                self._changes(existing_df, incoming_df), batch
            ),
        )

    def result(self) -> DataFrame:
        return self._rates.read()

    def _changes(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Compute a batch's count deltas. `sign` is -1 for a student's old state, +1 for the new."""
        combined_df = union_by_name(
            [
                project(existing_df, "*", is_new="false"),
                project(incoming_df, "*", is_new="true"),
            ]
        )
        changed_df = union_by_name(
            map(_diff_enrolments, partition_by_key(combined_df, ["student_key"]))
        )
        enrolments_df = attendance.classify_aggregated_enrolments(
            changed_df, self._calendars, self._rules, ["sign"]
        )
        students_df = attendance.explode_eligible_students(
            with_status_flags(enrolments_df, self._flagged)
        )
        return _merge_counts(
            project(
                students_df,
                "*",
                n_students="sign",
                n_chronically_absent="IF(chronic, sign, 0)",
            )
        )


def _build_span_schema() -> str:
    """Build the span summary schema without the receipt timestamps, which no rate depends on."""
    columns = column_types(attendance.SPAN_SUMMARY_SCHEMA)
    unused = ("first_received_at", "last_received_at")
    return ", ".join(
        f"{name} {dtype}" for name, dtype in columns.items() if name not in unused
    )


def _diff_enrolments(rows: DataFrame) -> DataFrame:
    """Return the before (`sign` -1) and after (`sign` +1) rows of each changed enrolment."""
    signed_df = project(rows, "*", sign="explode(IF(is_new, array(1), array(-1, 1)))")
    spans_df = attendance.merge_spans(signed_df, within=["sign"]).filter(
        attendance.IS_USABLE
    )
    net_changes_df = aggregate(
        attendance.aggregate_enrolments(spans_df, ["sign"]),
        [*attendance.ENROLMENT_KEYS, "race", "isp_days", "n_absences"],
        sign="sum(sign)",
    )
    return net_changes_df.filter("sign <> 0")


def _get_or_create_snapshot(rows: DataFrame, path: str) -> DataFrame:
    table = StoredTable(rows.sparkSession, path, get_schema_ddl(rows))
    return table.read() if table.locations() else table.replace(rows)


def _merge_counts(counts: DataFrame) -> DataFrame:
    totals_df = aggregate(
        counts,
        SCHOOL_SUBGROUP_KEY,
        n_students="sum(n_students)",
        n_chronically_absent="sum(n_chronically_absent)",
    )
    return attendance.with_absence_rate(
        totals_df.filter("n_students <> 0 OR n_chronically_absent <> 0")
    )
