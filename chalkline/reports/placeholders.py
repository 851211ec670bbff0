"""Detection of placeholder student IDs shared by many students.

An office may enter the same dummy value whenever a student's ID is missing. Those records are then
treated as a single student, which distorts every rate and every join between the sources.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.frequent import find_heavy_hitter_candidates
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle

# The student, district and school ID columns in each student-level source.
ID_COLUMNS = {
    "attendance_spans": ("student_key", "district_no", "school_no"),
    "elpa_records": ("statestudentid", "districtcode", "schoolcode"),
    "student_bands": ("student_key", "system", "school"),
    "student_scores": ("student_key", "system", "school"),
}


def audit_placeholder_ids(
    spark: SparkSession, source_dir: str, one_in: int = 10_000, min_rows: int = 20
) -> DataFrame:
    """Find student IDs with implausibly high record counts in each source.

    An ID is flagged if it has at least `min_rows` rows and at least 1/`one_in` of the source's rows
    with a non-null ID. A source with no flagged IDs yields one row with a null student_key. A
    heavy-hitter sketch finds candidates and a second scan counts only those, so the result is exact
    without shuffling any other student's rows.
    """
    sources = Sources(spark, source_dir)
    records = union_by_name(
        project(
            sources[name].filter(f"{student_col} IS NOT NULL"),
            source=literal(name),
            student_key=student_col,
            place=f"array(string({district_col}), string({school_col}))",
        )
        for name, (student_col, district_col, school_col) in ID_COLUMNS.items()
    )
    join_keys = ["source", "student_key"]
    # The sketch size bounds the number of candidates, so they are safe to broadcast.
    candidates = settle(
        find_heavy_hitter_candidates(records, ["source"], "student_key", one_in)
    )
    candidate_records = records.join(
        candidates.hint("broadcast"), join_keys, "left_semi"
    )
    candidate_counts = aggregate(
        candidate_records,
        join_keys,
        n_rows="count(*)",
        n_schools="count(DISTINCT place)",
    )
    threshold_expr = f"greatest((max(n_total) + {one_in - 1}) DIV {one_in}, {min_rows})"
    source_totals = aggregate(
        candidates, ["source"], n_identified="max(n_total)", suspect_from=threshold_expr
    )
    flagged_ids = candidate_counts.join(source_totals, "source").filter(
        "n_rows >= suspect_from"
    )
    return source_totals.join(
        flagged_ids.select(candidate_counts.columns), "source", "left"
    )
