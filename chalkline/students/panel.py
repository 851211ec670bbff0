"""Build a student-year panel by linking records from separate source tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import null_unless
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.gathering import partition_by_key
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir, settle
from chalkline.storage.tables import StoredTable
from chalkline.students import attendance, proficiency
from chalkline.students.demographics import get_flagged_students, with_status_flags
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

# The school year covered by the attendance spans.
ATTENDANCE_YEAR = 2016

_PANEL_KEY = ("student_key", "year")
_ATTENDANCE_COLUMNS = ("isp_days", "n_absences")
_SCORE_COLUMNS = ("math_score", "ela_score", "science_score")
_BAND_COLUMNS = ("math_band", "ela_band")
_SCHEMA = """
    student_key bigint, year int, system bigint, school bigint, isp_days bigint, n_absences bigint,
    math_score int, ela_score int, science_score int, math_band int, ela_band int,
    composite decimal(3,1), is_ed boolean, is_swd boolean, is_el boolean"""


def get_panel_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table written by `student_year_panel`. Filtering on year prunes partitions."""
    return StoredTable(
        spark, f"{output_dir}/student_year_panel", _SCHEMA, partition_by="year"
    )


def link_records(sources: Sources, attendance_year: int = ATTENDANCE_YEAR) -> DataFrame:
    """Return one row per student and year with best scores, attendance totals and primary school.

    The primary school has the most enrolled days or, if there are no spans, any state test record.
    Ties go to the lowest school key. Sources are unioned and aggregated rather than joined, so
    retests cannot cause row fan-out.
    """
    spans = attendance.summarize_spans(sources["attendance_spans"]).filter(
        attendance.IS_USABLE
    )
    attendance_exprs = {name: f"coalesce({name}, 0L)" for name in _ATTENDANCE_COLUMNS}
    records = union_by_name(
        [
            settle(
                project(
                    spans,
                    *STUDENT_SCHOOL_KEY,
                    **attendance_exprs,
                    year=str(attendance_year),
                )
            ),
            sources["student_scores"].select(*_PANEL_KEY, *SCHOOL_KEY, *_SCORE_COLUMNS),
            sources["student_bands"].select(*_PANEL_KEY, *SCHOOL_KEY, *_BAND_COLUMNS),
            proficiency.parse_records(sources["elpa_records"]).select(
                *_PANEL_KEY, "composite"
            ),
        ]
    )
    colocated, *other_parts = map(
        _aggregate_student_years, partition_by_key(records, ["student_key"])
    )
    student_flags = get_flagged_students(sources["student_demographics"])
    flagged_parts = (with_status_flags(part, student_flags) for part in other_parts)
    return union_by_name(
        [with_status_flags(colocated, student_flags, gathered=True), *flagged_parts]
    )


def _aggregate_student_years(records: DataFrame) -> DataFrame:
    agg_exprs = {name: f"sum({name})" for name in _ATTENDANCE_COLUMNS}
    agg_exprs |= {
        name: f"max({name})" for name in (*_SCORE_COLUMNS, *_BAND_COLUMNS, "composite")
    }
    sort_key = null_unless(
        "school IS NOT NULL", "struct(isp_days IS NULL, -isp_days, system, school)"
    )
    by_school = aggregate(records, [*_PANEL_KEY, *SCHOOL_KEY], **agg_exprs)
    by_year = aggregate(by_school, _PANEL_KEY, main=f"min({sort_key})", **agg_exprs)
    return project(by_year, *_PANEL_KEY, "main.system", "main.school", *agg_exprs)


def student_year_panel(
    spark: SparkSession, source_dir: str, output_dir: str = ""
) -> DataFrame:
    """Link attendance and test records and overwrite the student-year panel table."""
    table = get_panel_table(spark, resolve_output_dir(spark, output_dir))
    return table.replace(link_records(Sources(spark, source_dir)))
