"""Access to the source tables written by the loaders."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.delimited import UNPARSED_LINE_COLUMN
from chalkline.sources.schemas import SCHEMAS, column_types
from chalkline.storage.tables import StoredTable


def get_source_table(spark: SparkSession, source_dir: str, name: str) -> StoredTable:
    """Return the stored table for the source `name`.

    Test counts are partitioned by year. Attendance rows are partitioned by `area` ("loaded" or
    "quarantine") so that a load writes both in one pass and commits them atomically.
    """
    path = f"{source_dir}/{name}"
    schema = SCHEMAS[name]
    if name == "attendance_spans":
        schema = f"{schema}, status string, {UNPARSED_LINE_COLUMN} string, area string"
    partition_by = {"attendance_spans": "area", "school_base": "year"}.get(name)
    return StoredTable(spark, path, schema, partition_by=partition_by)


def read_loaded_rows(table: StoredTable, name: str) -> DataFrame:
    """Read the non-quarantined rows of a source table, using the schema of the source `name`."""
    df = table.read()
    valid_df = df.filter("area = 'loaded'") if "area" in df.columns else df
    return valid_df.selectExpr(*column_types(SCHEMAS[name]))
