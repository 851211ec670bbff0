"""Chronic absence by subgroup intersection, such as low-income English learners with a disability.

The ratings evaluate each subgroup separately, which hides groups with multiple risk factors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from chalkline.operators.frames import project
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.students import attendance
from chalkline.students.demographics import STATUS_COLUMNS

DIMENSIONS = ("system", "race", *STATUS_COLUMNS)


def build_absence_cube(
    students: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute chronic absence rates grouped by every subset of `dimensions`.

    A rolled-up dimension is null and has its bit set in `grouping_id`, which distinguishes it from
    a missing value. The first dimension is the most significant bit. Students are pre-aggregated
    at the finest grain, so the cube expands only the aggregated rows.
    """
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_students", "n_chronically_absent")
    )
    cube = attendance.compute_absence_rates(students, dimensions).cube(*dimensions)
    return attendance.with_absence_rate(
        cube.agg(grouping_id().alias("grouping_id"), *sum_exprs)
    )


def chronic_absence_cube(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Build the chronic absence cube over district, race, poverty, disability and language status.

    Inclusion rules match the school-level rates. Groups below the minimum size are flagged `is_small`.
    """
    students = attendance.student_chronic_absence(spark, source_dir, rules).filter(
        "half_year"
    )
    return project(
        build_absence_cube(students), "*", is_small=f"n_students < {rules.min_n}"
    )
