"""Compute success rates from source test counts and identify the lowest-performing schools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.expressions import (
    case_when,
    literal,
    lookup,
    is_in,
    row_total,
    explode_records,
)
from chalkline.functions.rates import percent, ceil_percent_of, upper_bound
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.operators.ranking import with_rank
from chalkline.operators.subgroups import filter_and_rename_subgroups
from chalkline.operators.suppression import suppress_small_cells
from chalkline.rules import PreviewRules
from chalkline.vocabulary import (
    CELL_KEY,
    CORE_SUBJECTS,
    IS_ALL_STUDENTS,
    POOLS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
    COUNT_AGGREGATES,
    map_labels_to_names,
)

TESTED_GRADES = tuple(str(grade) for grade in range(3, 13))
K8_TESTED_GRADES = tuple(str(grade) for grade in range(3, 9))


def filter_tested_rows(school_base: DataFrame, rules: PreviewRules) -> DataFrame:
    """Filter to tested grades in core and end-of-course subjects, excluding subtotal rows."""
    subjects = (*CORE_SUBJECTS, *rules.core_by_course)
    return school_base.filter(
        f"{is_in('grade', TESTED_GRADES)} AND {is_in('subject', subjects)}"
    )


def subject_cells(school_base: DataFrame, rules: PreviewRules) -> DataFrame:
    """Sum test and success counts by year, school, subject and subgroup, before suppression.

    End-of-course tests taken in grade 8 or below are mapped to the corresponding core subject.
    """
    first_year = min(rules.k8_prior_year, rules.new_tests_year)
    tested_rows = filter_tested_rows(school_base.filter(f"year >= {first_year}"), rules)
    normalized_subject = lookup("subject", CORE_SUBJECTS, "subject")
    counts = project(
        filter_and_rename_subgroups(
            tested_rows, map_labels_to_names(STANDARD_SUBGROUP_NAMES)
        ),
        "year",
        *SCHOOL_SUBGROUP_KEY,
        subject=case_when(
            (
                is_in("grade", K8_TESTED_GRADES),
                lookup("subject", rules.core_by_course, normalized_subject),
            ),
            otherwise=normalized_subject,
        ),
        valid_tests=row_total("valid_tests"),
        n_success=case_when(
            (f"year < {rules.new_tests_year}", row_total("n_prof", "n_adv")),
            otherwise=row_total("n_on_track", "n_mastered"),
        ),
    )
    return aggregate(counts, CELL_KEY, **COUNT_AGGREGATES)


def with_pool(df: DataFrame, directory: DataFrame, *extra_columns: str) -> DataFrame:
    """Inner join to the school directory, adding `pool` and any `extra_columns`."""
    return df.join(
        project(directory, *SCHOOL_KEY, "pool", *extra_columns), list(SCHOOL_KEY)
    )


def filter_pooled_schools(directory: DataFrame) -> DataFrame:
    """Filter the directory to schools assigned to a comparison pool."""
    return directory.filter("pool IS NOT NULL")


def subject_counts(
    cells: DataFrame, directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Return `subject_cells` for schools in the directory, with small cells set to 0."""
    counts = suppress_small_cells(cells, rules.min_n, "valid_tests", "n_success")
    return project(
        with_pool(counts, directory), *CELL_KEY, "pool", "valid_tests", "n_success"
    )


def aggregate_subjects(
    cells: DataFrame, group_keys: Sequence[str], rules: PreviewRules
) -> DataFrame:
    """Suppress small cells, sum counts by `group_keys` and add `pct_on_mastered`."""
    counts = suppress_small_cells(cells, rules.min_n, "valid_tests", "n_success")
    totals = aggregate(counts, group_keys, **COUNT_AGGREGATES)
    return project(totals, "*", pct_on_mastered=percent("n_success", "valid_tests"))


def success_rates(
    cells: DataFrame, directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Compute the success rate and upper confidence bound per year, pooled school and subgroup."""
    # Repartition by school: each has at most a few hundred cells, and all later steps group or join on it.
    rates = aggregate_subjects(
        cells.repartition(*SCHOOL_KEY), ["year", *SCHOOL_SUBGROUP_KEY], rules
    )
    return project(
        with_pool(rates, filter_pooled_schools(directory)),
        "year",
        *SCHOOL_SUBGROUP_KEY,
        "pool",
        "valid_tests",
        "n_success",
        "pct_on_mastered",
        upper_bound_ci=upper_bound("pct_on_mastered", "valid_tests", rules),
    )


def compute_multi_year_rates(
    cells: DataFrame, directory: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Compute each directory school's all-students success rate across all years of the new tests."""
    recent_cells = cells.filter(f"year >= {rules.new_tests_year} AND {IS_ALL_STUDENTS}")
    rates = aggregate_subjects(recent_cells, SCHOOL_KEY, rules)
    return project(
        with_pool(rates, directory, "designation_ineligible"),
        *SCHOOL_KEY,
        "pool",
        "designation_ineligible",
        "valid_tests",
        "pct_on_mastered",
    )


def bottom_five(
    rates: DataFrame,
    directory: DataFrame,
    rules: PreviewRules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Flag the eligible schools with the lowest multi-year success rates in each pool.

    The cutoff is a percentage of all schools in the pool, and ties at the cutoff are all flagged. An
    eligible school with no pool gets 0 if its rank exceeds both pools' cutoffs, and null otherwise.
    """
    partition_columns = [*within, "pool", "designation_ineligible"]
    ranked = with_rank(rates, partition_columns, "pct_on_mastered", "rank_om")
    flag_expr = case_when(
        ("designation_ineligible = 1", "0"),
        ("rank_om > cut", "0"),
        ("rank_om <= cut AND pool IS NOT NULL", "1"),
    )
    # Broadcast the cutoff table, which has only three rows.
    joined = join_lookup(
        ranked, _build_pool_cutoffs(directory, rules).hint("broadcast"), ["pool"]
    )
    return project(joined, *rates.columns, "rank_om", bottom_five=flag_expr)


def _build_pool_cutoffs(directory: DataFrame, rules: PreviewRules) -> DataFrame:
    cutoffs = {
        pool: ceil_percent_of(f"count_if(pool = {literal(pool)})", rules.lowest_pct)
        for pool in POOLS
    }
    cutoffs[None] = f"greatest({', '.join(cutoffs.values())})"
    return directory.selectExpr(
        explode_records(
            {"pool": literal(pool), "cut": cutoff} for pool, cutoff in cutoffs.items()
        )
    )
