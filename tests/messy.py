"""Build a copy of the source tables with synthetic data quality issues for testing."""

from chalkline.sources.schemas import SCHEMAS
from tests.support import connect_duckdb

# Columns that may be null in incoming data.
NULLABLE_COLUMNS = {
    "school_calendars": "instructional_days",
    "title_1_list": "school_id",
    "school_base": """school_name grade enrolled tested valid_tests n_prof n_adv n_on_track
        n_mastered grad_cohort grad_count n_21_and_above""",
    "act_results": "valid_tests_nogradcohort num_21_orhigher_nogradcohort",
    "value_added": """trend growth_level number_of_students growth_measure standard_error
        composite_index""",
    "absence_counts": "total_students_w_abs num_chronic num_severe pct_chronically_absent_prior",
    "reported_rates": "n_students rate eligible amo_target amo_target_double",
    "attendance_spans": """grade instructional_program_num ethnic_origin begin_date end_date
        isp_days cnt_total""",
    "student_demographics": "directcertecondis englishlearner p01 p02 ed",
    "elpa_records": """statestudentid districtcode schoolcode grade timeinlepellinus raceblack
        literacyperformancelevel performancelevelcomposite""",
    "student_bands": "grade ethnic_origin math_band ela_band",
    "student_scores": "grade math_score ela_score science_score",
    "later_school_base": "grade enrolled tested valid_tests n_on_track n_mastered",
    "later_value_added": "number_of_students growth_measure standard_error composite_index",
    "later_reported_rates": "n_students rate",
}
UNIQUE_KEY_TABLES = (
    "school_directory",
    "school_calendars",
    "absence_counts",
    "reported_rates",
    "later_reported_rates",
)

_EDGE_CASE_NAME_EXPR = """CASE hash(school) % 9
    WHEN 0 THEN ' ' || school_name || ', "Süd"\\ '
    WHEN 1 THEN school_name || chr(10) || '#2'
    WHEN 2 THEN school_name || chr(13) || chr(10) || chr(9)
    WHEN 3 THEN if(school_name IS NULL, NULL, '')
    ELSE school_name END"""


def _inject_placeholder(column):
    return f"if(hash({column}) % 8 = 0, 999999999999, {column})"


COLUMN_OVERRIDES = {
    "school_directory": {"school_name": _EDGE_CASE_NAME_EXPR},
    "school_base": {"school_name": _EDGE_CASE_NAME_EXPR},
    "attendance_spans": {"student_key": _inject_placeholder("student_key")},
    "student_demographics": {"student_key": _inject_placeholder("student_key")},
    "elpa_records": {"statestudentid": _inject_placeholder("statestudentid")},
    "student_bands": {"student_key": _inject_placeholder("student_key")},
    "student_scores": {"student_key": _inject_placeholder("student_key")},
}


def write_messy_tables(source_dir, output_dir):
    """Duplicate 10% of rows, null out 3% of nullable values and inject a placeholder student ID."""
    connection = connect_duckdb(source_dir)
    for table_name in SCHEMAS:
        copies_expr = (
            "1" if table_name in UNIQUE_KEY_TABLES else "if(hash(t) % 10 = 0, 3, 1)"
        )
        column_exprs = {
            column: column for column in connection.table(table_name).columns
        }
        column_exprs.update(COLUMN_OVERRIDES.get(table_name, {}))
        for column in NULLABLE_COLUMNS.get(table_name, "").split():
            null_condition = f"hash(concat(seed, '/', copy, '{column}')) % 33 = 0"
            column_exprs[column] = f"if({null_condition}, NULL, {column_exprs[column]})"
        connection.sql(
            f"""SELECT {", ".join(f"{expr} AS {column}" for column, expr in column_exprs.items())}
            FROM (SELECT *, hash(t) AS seed, unnest(range({copies_expr})) AS copy FROM {table_name} t)"""
        ).write_parquet(f"{output_dir}/{table_name}.parquet")
