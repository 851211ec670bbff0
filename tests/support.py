"""Test helpers for building small inputs and comparing results."""

import math
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.sources.schemas import SCHEMAS
from chalkline.statements import build_statement

BASE_RECEIVED_AT = datetime(2016, 3, 1, tzinfo=UTC)

# Defaults for columns that a test row omits; omitted columns without a default are null.
ROW_DEFAULTS = {
    "school_directory": dict(
        system=1,
        school=1,
        system_name="D",
        school_name="S",
        pool="K8",
        designation_ineligible=0,
    ),
    "school_calendars": dict(district_no=1, school_no=1, instructional_days=180),
    "school_base": dict(
        year=2017,
        system=1,
        school=1,
        subject="Math",
        grade="5",
        subgroup="All Students",
        received_at=BASE_RECEIVED_AT,
    ),
    "value_added": dict(year=2017, district_number=1, school_number=1, test="EOC"),
    "absence_counts": dict(
        year=2014, subgroup="All Students", total_students_w_abs=100
    ),
    "reported_rates": dict(year=2017, system=1, school=1, subgroup="All Students"),
    "attendance_spans": dict(
        student_key=1,
        district_no=1,
        school_no=1,
        grade="05",
        instructional_program_num=1,
        ethnic_origin="W",
        begin_date=date(2015, 8, 3),
        isp_days=180,
        received_at=BASE_RECEIVED_AT,
    ),
    "elpa_records": dict(
        statestudentid=1,
        year=2016,
        districtcode="ZQ001",
        schoolcode=1,
        received_at=BASE_RECEIVED_AT,
    ),
}


def received_after(days):
    return BASE_RECEIVED_AT + timedelta(days=days)


def create_arrow_table(table_name, records):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [{**ROW_DEFAULTS.get(table_name, {}), **row} for row in records], schema
    )


def source(spark, table_name, records):
    """Create a DataFrame for a source table from dictionaries."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_source(path, table_name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, records), path)


def write_sources(output_dir, **records_by_table):
    """Write all source tables, leaving unspecified ones empty, and return the directory path."""
    for table_name in SCHEMAS:
        write_source(
            f"{output_dir}/{table_name}.parquet",
            table_name,
            records_by_table.get(table_name, []),
        )
    return str(output_dir)


def create_df_from_dicts(spark, schema, records, **defaults):
    """Create a DataFrame from dictionaries, filling missing columns from `defaults` or with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([defaults | row for row in records], arrow_schema)
    )


def create_df(spark, schema, tuples):
    """Create a DataFrame from tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def connect_duckdb(source_dir):
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{source_dir}/{table_name}.parquet'"
        )
    return connection


def run_reference_sql(source_dir, name):
    """Run the SQL statement `name` in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(source_dir).sql(build_statement(name)).to_arrow_table()


def sort_rows(tuples):
    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v or 0)
            for v in row
        ]

    return sorted(tuples, key=lambda row: repr(sort_key(row)))


def rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [_normalize_values(table[name]) for name in columns or table.column_names]
    return sort_rows(zip(*values, strict=True))


def _normalize_values(column):
    if pa.types.is_timestamp(column.type):
        return [value and value.astimezone(UTC) for value in column.to_pylist()]
    values = column.to_pylist()
    return (
        [value and value + 0.0 for value in values]
        if column.type == pa.float64()
        else values
    )


def collect_by_key(result, key, *columns):
    """Return a dict mapping each `key` value to one column's value, or to a tuple of several."""
    return {
        row[0]: row[1] if len(row) == 2 else row[1:]
        for row in rows(result, key, *columns)
    }


def assert_results_equal(actual, expected):
    """Assert that columns and rows match, allowing doubles to differ due to summation order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-10, abs=1e-10)
        if isinstance(value, float)
        else value
    )


def round_half_up(value, digits=1):
    """Round an exact fraction half up."""
    return math.floor(Fraction(value) * 10**digits + Fraction(1, 2)) / 10**digits


def list_csv_files(table):
    """Return the data files of a stored CSV table, sorted by path."""
    return sorted(
        file for location in table.locations() for file in Path(location).rglob("*.csv")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
