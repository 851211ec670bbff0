"""Source table schemas and schema validation."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SPECIAL_EDUCATION_CODES = tuple(f"p{number:02d}" for number in range(1, 19))
DEMOGRAPHIC_FLAGS = (
    "directcertecondis",
    "englishlearner",
    "transitional1",
    "transitional2",
    *SPECIAL_EDUCATION_CODES,
)

SCHEMAS = {
    "school_directory": """
        system bigint, system_name string, school bigint, school_name string, pool string,
        designation_ineligible int""",
    "school_calendars": """
        district_no bigint, district_name string, school_no bigint, school_name string,
        instructional_days int""",
    "title_1_list": "school_id string, school_name string",
    "school_base": """
        year int, system bigint, system_name string, school bigint, school_name string,
        subject string, grade string, subgroup string, enrolled int, tested int, valid_tests int,
        n_prof int, n_adv int, n_on_track int, n_mastered int, grad_cohort int, grad_count int,
        n_21_and_above int, received_at timestamp""",
    "act_results": """
        year int, system bigint, school bigint, subgroup string, valid_tests_nogradcohort int,
        num_21_orhigher_nogradcohort int""",
    "value_added": """
        year int, district_number bigint, school_number bigint, test string, subject string,
        trend string, growth_level string, number_of_students int, growth_measure double,
        standard_error double, composite_index double""",
    "absence_counts": """
        year int, districtnumber bigint, schoolnumber bigint, subgroup string,
        total_students_w_abs int, num_chronic int, num_severe int,
        pct_chronically_absent_prior double""",
    "reported_rates": """
        measure_name string, year int, system bigint, school bigint, subgroup string,
        n_students int, rate double, eligible int, amo_target double, amo_target_double double""",
    "attendance_spans": """
        student_key bigint, district_no bigint, school_no bigint, grade string,
        instructional_program_num int, ethnic_origin string, begin_date date, end_date date,
        isp_days int, cnt_total int, received_at timestamp""",
    "student_demographics": ", ".join(
        (
            "student_key bigint",
            *(f"{flag} string" for flag in DEMOGRAPHIC_FLAGS),
            "ed int",
        )
    ),
    "elpa_records": """
        statestudentid bigint, year int, districtcode string, schoolcode bigint, grade int,
        timeinlepellinus string, ethnicityhispaniclatino string, raceblack string,
        raceamericanindianalaskanative string, racepacificislander string, raceasian string,
        racewhite string, iepstatus string, literacyperformancelevel string,
        performancelevelcomposite string, received_at timestamp""",
    "student_bands": """
        student_key bigint, year int, system bigint, school bigint, grade int,
        ethnic_origin string, math_band int, ela_band int""",
    "student_scores": """
        student_key bigint, year int, system bigint, school bigint, grade int, math_score int,
        ela_score int, science_score int""",
    "later_school_base": """
        year int, system bigint, school bigint, subject string, grade string, subgroup string,
        enrolled int, tested int, valid_tests int, n_on_track int, n_mastered int""",
    "later_value_added": """
        year int, district_number bigint, school_number bigint, test string, subject string,
        number_of_students int, growth_measure double, standard_error double,
        composite_index double""",
    "later_reported_rates": """
        measure_name string, year int, system bigint, school bigint, subgroup string,
        n_students int, rate double""",
}

# Precomputed results that another office may deliver as a file instead of the underlying data.
DELIVERED_SCHEMAS = {
    "subgroup_growth": "system bigint, school bigint, subgroup string, grade_growth string"
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


@cache
def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into an ordered mapping of column names to data types."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of a DataFrame as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def enforce_schema(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Select the columns of `schema` in order; raise `SchemaMismatchError` instead of casting."""
    expected = column_types(schema)
    actual = dict(df.dtypes)
    errors = [
        f"{column} is {actual.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected.items()
        if actual.get(column) != dtype
    ]
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")
    return df if list(actual) == list(expected) else df.selectExpr(*expected)
