"""Read CSV and TSV source files, matching columns by name."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.sources.schemas import SchemaMismatchError, column_types

UNPARSED_LINE_COLUMN = "unparsed_line"

# Columns that may contain line breaks. Files with multiline records cannot be split across tasks.
_FREE_TEXT_COLUMNS = ("system_name", "district_name", "school_name", "timeinlepellinus")


def normalize_header(name: str) -> str:
    """Convert a header to lowercase with underscores, e.g. "ISP DAYS" becomes "isp_days"."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    *,
    separator: str = ",",
    extra_columns: bool = True,
    keep_unparsed: bool = False,
) -> DataFrame:
    """Read delimited files with a common header into a DataFrame with the columns of `schema`.

    Headers are normalized and columns may appear in any order. A missing column raises
    `SchemaMismatchError`, as does an undeclared column unless `extra_columns` is set. A file whose
    header differs from the others fails the job that reads it. Empty fields are read as null and
    whitespace is preserved.

    A malformed record fails the job unless `keep_unparsed` is set, in which case it is stored in
    the `unparsed_line` column.
    """
    expected_types = column_types(schema)
    has_free_text = any(name in expected_types for name in _FREE_TEXT_COLUMNS)
    multiline = has_free_text and not _has_single_line_records(spark, paths, separator)
    options = {"header": True, "sep": separator, "escape": '"', "multiLine": multiline}
    raw_headers = spark.read.options(**options).csv(paths).columns
    column_names = [normalize_header(name) for name in raw_headers]
    _validate_header(column_names, list(expected_types), extra_columns, paths)

    # Use the raw header names in the schema so that Spark can validate the header of every file.
    fields = [
        f"`{header.replace('`', '``')}` {expected_types.get(name, 'string')}"
        for header, name in zip(raw_headers, column_names, strict=True)
    ]
    unparsed_columns = [UNPARSED_LINE_COLUMN] if keep_unparsed else []
    df = spark.read.options(**options).csv(
        paths,
        schema=", ".join([*fields, *(f"{name} string" for name in unparsed_columns)]),
        enforceSchema=False,
        mode="PERMISSIVE" if keep_unparsed else "FAILFAST",
        columnNameOfCorruptRecord=UNPARSED_LINE_COLUMN,
    )
    return df.toDF(*column_names, *unparsed_columns).selectExpr(
        *expected_types, *unparsed_columns
    )


def _has_single_line_records(
    spark: SparkSession, paths: str | list[str], separator: str
) -> bool:
    """Return whether every line contains only complete fields, making the files splittable."""
    sep = re.escape(separator)
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{sep}]*+)'
    is_record = col("value").rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z")
    return (
        not spark.read.text(paths)
        .filter(col("value").contains('"') & ~is_record)
        .count()
    )


def _validate_header(
    actual: list[str], expected: list[str], extra_columns: bool, paths: str | list[str]
) -> None:
    errors = {
        "missing": [name for name in expected if name not in actual],
        "repeated": [name for name in expected if actual.count(name) > 1],
        "unexpected": (
            [] if extra_columns else [name for name in actual if name not in expected]
        ),
    }
    message = "; ".join(
        f"{kind} columns {columns}" for kind, columns in errors.items() if columns
    )
    if message:
        raise SchemaMismatchError(
            f"{paths if isinstance(paths, str) else paths[0]}: {message}"
        )
