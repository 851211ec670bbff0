"""Load test count files, which use different layouts for the old and new tests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import total
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.sources.delimited import read_delimited
from chalkline.sources.loaded import get_source_table
from chalkline.sources.schemas import SCHEMAS, column_types
from chalkline.vocabulary import NAME_COLUMNS, SCHOOL_KEY

_COMMON_COLUMNS = (
    "year",
    *SCHOOL_KEY,
    "subject",
    "grade",
    "subgroup",
    "valid_tests",
    "received_at",
)
LAYOUTS = {
    "old": (
        *_COMMON_COLUMNS,
        *NAME_COLUMNS,
        "n_prof",
        "n_adv",
        "grad_cohort",
        "grad_count",
        "n_21_and_above",
    ),
    "new": (*_COMMON_COLUMNS, "enrolled", "tested", "n_on_track", "n_mastered"),
}


def load_school_base(
    spark: SparkSession, dirs_by_layout: Mapping[str, str], source_dir: str
) -> DataFrame:
    """Load one CSV directory per layout, overwrite matching year partitions and return the table.

    A header that does not match its layout fails the load and leaves the table unchanged.
    """
    table = get_source_table(spark, source_dir, "school_base")
    table.replace_partitions(
        union_by_name(
            _read_layout(spark, layout, path) for layout, path in dirs_by_layout.items()
        )
    )
    return table.read()


def _read_layout(spark: SparkSession, layout: str, path: str) -> DataFrame:
    types = column_types(SCHEMAS["school_base"])
    schema = ", ".join(f"{name} {types[name]}" for name in LAYOUTS[layout])
    df = read_delimited(spark, path, schema, extra_columns=False)
    missing_columns = {
        name: dtype for name, dtype in types.items() if name not in LAYOUTS[layout]
    }
    return project(
        df,
        "*",
        **{name: f"CAST(NULL AS {dtype})" for name, dtype in missing_columns.items()},
    )


def compute_school_totals(school_base_df: DataFrame) -> DataFrame:
    """Compute control totals per year and school for reconciliation. Includes subtotal rows."""
    return aggregate(
        school_base_df,
        ["year", *SCHOOL_KEY, "school_name"],
        n_rows="count(*)",
        valid_tests=total("valid_tests"),
        n_success=total("n_prof", "n_adv", "n_on_track", "n_mastered"),
    )
