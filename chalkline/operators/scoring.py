"""Weighted averages of indicator points, and the targeted-support flags derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.expressions import (
    case_when,
    literal,
    lookup,
    is_in,
    null_unless,
    row_total,
    value_where,
)
from chalkline.functions.rates import rounded_ratio, ceil_percent_of
from chalkline.operators.frames import aggregate, project
from chalkline.operators.ranking import with_rank
from chalkline.rules import Rules
from chalkline.vocabulary import (
    INDICATORS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    SUPPORT_SUBGROUPS,
)

GRADE_COLUMNS = tuple(f"grade_{name}" for name in INDICATORS)
WEIGHT_COLUMNS = tuple(f"weight_{name}" for name in INDICATORS)
SUPPORT_COLUMNS = tuple(f"targeted_support_{code}" for code in SUPPORT_SUBGROUPS)


def with_weighted_average(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the weights, `total_weight` and `subgroup_average` from `pool` and indicator points.

    Indicators with null points get no weight and are excluded from the average.
    """
    weighted_terms = (f"weight_{name} * grade_{name}" for name in INDICATORS)
    return project(
        df,
        "*",
        **{f"weight_{name}": _weight_expr(name, rules) for name in INDICATORS},
        total_weight=f"int{row_total(*WEIGHT_COLUMNS)}",
        subgroup_average=rounded_ratio(row_total(*weighted_terms), "total_weight"),
    )


def _weight_expr(indicator: str, rules: Rules) -> str:
    base_weight = lookup(
        "pool",
        {pool: weights.get(indicator) for pool, weights in rules.weights.items()},
    )
    reallocated_weight = (
        f"IF(grade_elpa IS NULL, {rules.elpa_reallocation.get(indicator, 0)}, 0)"
    )
    return null_unless(
        f"grade_{indicator} IS NOT NULL", f"int({base_weight}) + {reallocated_weight}"
    )


def targeted_support(
    scores_df: DataFrame,
    schools_df: DataFrame,
    subgroup_names: Mapping[str, str],
    rules: Rules,
    peer_keys: Sequence[str] = (),
) -> DataFrame:
    """Flag the schools with the lowest averages in each subgroup, returning one row per school.

    `schools_df` has a boolean `failing` column, and all its schools appear in the result. Failing
    and ineligible schools count toward the number to flag, but are not ranked. Averages below the
    minimum total weight are neither counted nor ranked.
    """
    min_weight = lookup("pool", rules.support_min_weight)
    averages_df = project(
        scores_df.filter(
            is_in("subgroup", (subgroup_names[code] for code in SUPPORT_SUBGROUPS))
        ),
        *SCHOOL_SUBGROUP_KEY,
        "designation_ineligible",
        average=null_unless(f"total_weight >= {min_weight}", "subgroup_average"),
    )
    ranked_df = with_rank(
        averages_df.join(schools_df, list(SCHOOL_KEY), "full"),
        [*peer_keys, "subgroup"],
        null_unless("designation_ineligible = 0 AND failing IS NOT TRUE", "average"),
        "place",
        counted="average",
    )
    is_lowest = f"int(place <= {ceil_percent_of('n_peers', rules.lowest_pct)})"
    flag_exprs = {
        column: value_where(f"subgroup = {literal(subgroup_names[code])}", is_lowest)
        for code, column in zip(SUPPORT_SUBGROUPS, SUPPORT_COLUMNS, strict=True)
    }
    qualifying_flags = ", ".join(
        f"targeted_support_{code}" for code in rules.support_subgroups
    )
    school_flags_df = aggregate(ranked_df, SCHOOL_KEY, **flag_exprs)
    return project(
        school_flags_df,
        "*",
        targeted_support=f"int(array_max(array({qualifying_flags})))",
    )


def support_status_expr(grade: str, low_graduation: str, support_flag: str) -> str:
    """Return SQL for a school's final support status, 1 or 0.

    Schools graded D get support. Ungraded schools and those failed for low graduation do not.
    """
    is_exempt = f"{grade} IS NULL OR designation_ineligible IS NULL OR {low_graduation}"
    return case_when(
        (is_exempt, "0"),
        (f"{grade} = 'D'", "1"),
        otherwise=f"coalesce({support_flag}, 0)",
    )
