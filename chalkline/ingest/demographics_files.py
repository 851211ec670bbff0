"""Load the tab-delimited student demographics extract."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal, explode_records
from chalkline.operators.frames import aggregate, project
from chalkline.sources.delimited import read_delimited
from chalkline.sources.loaded import get_source_table
from chalkline.sources.schemas import DEMOGRAPHIC_FLAGS


def load_demographics(
    spark: SparkSession, delivery_dir: str, source_dir: str
) -> DataFrame:
    """Overwrite the table in `source_dir` with all rows of the extract and return it.

    A missing column or malformed record fails the load and leaves the existing table unchanged.
    """
    table = get_source_table(spark, source_dir, "student_demographics")
    return table.replace(
        read_delimited(spark, delivery_dir, table.schema, separator="\t")
    )


def summarize_flag_quality(demographics_df: DataFrame) -> DataFrame:
    """Count the "Y", "N", missing and invalid values in each flag column."""
    count_exprs = {"n_rows": "count(*)"}
    for flag in DEMOGRAPHIC_FLAGS:
        count_exprs[f"{flag}_yes"] = f"count_if({flag} = 'Y')"
        count_exprs[f"{flag}_no"] = f"count_if({flag} = 'N')"
        count_exprs[f"{flag}_filled"] = f"count_if({flag} <> '')"
    unpivot_expr = explode_records(
        {
            "flag": literal(flag),
            "n_yes": f"{flag}_yes",
            "n_no": f"{flag}_no",
            "n_missing": f"n_rows - {flag}_filled",
            "n_invalid": f"{flag}_filled - {flag}_yes - {flag}_no",
        }
        for flag in DEMOGRAPHIC_FLAGS
    )
    return project(aggregate(demographics_df, [], **count_exprs), unpivot_expr)
