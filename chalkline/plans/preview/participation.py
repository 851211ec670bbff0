"""Compute test participation. A school fails if any main subgroup is below the minimum rate."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import total
from chalkline.functions.rates import divide_half_up
from chalkline.operators.frames import aggregate, project
from chalkline.operators.subgroups import filter_and_rename_subgroups
from chalkline.operators.suppression import suppress_small_cells
from chalkline.plans.preview.success import filter_pooled_schools, filter_tested_rows
from chalkline.rules import PreviewRules
from chalkline.vocabulary import (
    MAIN_SUBGROUPS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
    map_labels_to_names,
)

_HEADCOUNT_AGGS = {"enrolled": total("enrolled"), "tested": total("tested")}


def compute_enrolment_counts(school_base: DataFrame, rules: PreviewRules) -> DataFrame:
    """Sum this year's enrolled and tested counts by school, main subgroup and raw subject label."""
    tested_rows = filter_tested_rows(school_base.filter(f"year = {rules.year}"), rules)
    return merge_cells(
        filter_and_rename_subgroups(
            tested_rows, map_labels_to_names(STANDARD_SUBGROUP_NAMES, MAIN_SUBGROUPS)
        )
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Sum enrolled and tested counts by school, subgroup and subject."""
    return aggregate(cells, [*SCHOOL_SUBGROUP_KEY, "subject"], **_HEADCOUNT_AGGS)


def compute_subgroup_participation(
    cells: DataFrame, directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Compute the participation rate per pooled school and subgroup after small-cell suppression.

    The rate is rounded to an integer percentage before the threshold check, so 94.5 meets 95.
    """
    counts = suppress_small_cells(cells, rules.min_n, "enrolled", "tested")
    totals = aggregate(counts, SCHOOL_SUBGROUP_KEY, **_HEADCOUNT_AGGS)
    return project(
        totals.join(filter_pooled_schools(directory), list(SCHOOL_KEY), "left_semi"),
        "*",
        participation_rate=divide_half_up("100 * tested", "enrolled"),
        meet_95_participation=f"int(participation_rate >= {rules.min_participation})",
    )


def compute_school_participation(subgroup_rates: DataFrame) -> DataFrame:
    """Flag schools where all non-null subgroup rates meet the minimum; null if all rates are null."""
    return aggregate(
        subgroup_rates, SCHOOL_KEY, meet_all_participation="min(meet_95_participation)"
    )
