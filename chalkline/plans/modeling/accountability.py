"""Build the accountability file from source counts for use by downstream modeling steps."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import (
    case_when,
    lookup,
    is_in,
    null_unless,
    row_total,
)
from chalkline.functions.rates import growth_targets, percent, upper_bound
from chalkline.operators.frames import aggregate, project, update
from chalkline.operators.ranking import with_percentiles
from chalkline.operators.subgroups import filter_and_rename_subgroups
from chalkline.operators.suppression import suppress_small_cells
from chalkline.rules import ModelingRules
from chalkline.vocabulary import (
    ALL_GRADES,
    CELL_KEY,
    CORE_SUBJECTS,
    ACT_SUBJECT,
    GRADUATION_SUBJECT,
    IS_ALL_STUDENTS,
    IS_GRADUATION_OR_ACT,
    MISSING_GRADE,
    NAME_COLUMNS,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    SHORT_SUBGROUP_NAMES,
    COUNT_AGGREGATES,
    map_labels_to_names,
)

SUCCESS_RATE = "Success Rate"
MULTI_YEAR = "3 Year"
K8_GRADES = tuple(str(grade) for grade in range(9))

# Labels for high school end-of-course results, keyed by core subject.
COURSE_LABELS = {"Math": "HS Math", "ELA": "HS English", "Science": "HS Science"}

IS_SUCCESS_RATE = f"subject = '{SUCCESS_RATE}'"


def subject_counts(
    school_base: DataFrame, directory: DataFrame, rules: ModelingRules
) -> DataFrame:
    """Count tests and successes by year, school, subject and subgroup, setting small cells to 0.

    Graduation and ACT counts are treated as test results. End-of-course tests taken in grade 8 or
    below count toward the matching core subject. Rows must match the directory on both the school
    key and the name columns.
    """
    is_subtotal = is_in("grade", (ALL_GRADES, MISSING_GRADE))
    reporting_df = _select_reporting_rows(school_base, rules).filter(
        f"{IS_GRADUATION_OR_ACT} OR {is_subtotal} IS NOT TRUE"
    )
    core_subject_expr = lookup("subject", CORE_SUBJECTS, "subject")
    proficient_expr = case_when(
        (f"subject = '{GRADUATION_SUBJECT}'", "grad_count"),
        (f"subject = '{ACT_SUBJECT}'", "n_21_and_above"),
        otherwise="n_prof",
    )
    counts_df = project(
        reporting_df,
        "year",
        *SCHOOL_SUBGROUP_KEY,
        *NAME_COLUMNS,
        valid_tests=row_total(
            f"IF(subject = '{GRADUATION_SUBJECT}', grad_cohort, valid_tests)"
        ),
        n_success=row_total(proficient_expr, "n_adv"),
        subject=case_when(
            (
                is_in("grade", K8_GRADES),
                lookup("subject", rules.core_by_course, core_subject_expr),
            ),
            otherwise=core_subject_expr,
        ),
    )
    totals_df = aggregate(counts_df, [*CELL_KEY, *NAME_COLUMNS], **COUNT_AGGREGATES)
    matched_df = totals_df.join(directory, [*SCHOOL_KEY, *NAME_COLUMNS])
    labels = {
        course: COURSE_LABELS.get(subject, course)
        for course, subject in rules.core_by_course.items()
    }
    return project(
        suppress_small_cells(matched_df, rules.min_n, "valid_tests", "n_success"),
        *CELL_KEY,
        f"{lookup('subject', labels, 'subject')} AS subject_label",
        *COUNT_AGGREGATES,
    )


def success_rates(
    counts: DataFrame,
    act_results: DataFrame,
    directory: DataFrame,
    rules: ModelingRules,
) -> DataFrame:
    """Compute rates by year (as a string), school, subject and subgroup.

    "Success Rate" combines the tested subjects with the ACT results of all test takers, both per
    year and across all years. The graduation rate and graduates' ACT rate remain separate subjects.
    """
    act_counts_df = project(
        _select_reporting_rows(act_results, rules).join(
            directory, list(SCHOOL_KEY), "left_semi"
        ),
        "year",
        *SCHOOL_SUBGROUP_KEY,
        subject=f"'{SUCCESS_RATE}'",
        valid_tests=row_total("valid_tests_nogradcohort"),
        n_success=row_total("num_21_orhigher_nogradcohort"),
    )
    combined_df = counts.drop("subject_label").unionByName(
        suppress_small_cells(act_counts_df, rules.min_n, "valid_tests", "n_success")
    )
    periods_expr = f"IF({IS_GRADUATION_OR_ACT}, array(string(year)), array(string(year), '{MULTI_YEAR}'))"
    exploded_df = project(
        combined_df,
        *SCHOOL_SUBGROUP_KEY,
        *COUNT_AGGREGATES,
        subject=f"IF({IS_GRADUATION_OR_ACT}, subject, '{SUCCESS_RATE}')",
        year=f"explode({periods_expr})",
    )
    totals_df = aggregate(exploded_df, CELL_KEY, **COUNT_AGGREGATES)
    return project(totals_df, "*", pct_prof_adv=percent("n_success", "valid_tests"))


def with_targets(rates: DataFrame, rules: ModelingRules) -> DataFrame:
    """Return current-year and multi-year `success_rates` with upper confidence bounds.

    Only current-year rows get prior-year values and targets.
    """
    # Each window partition has one row per year, so max() selects the single prior-year value.
    window_spec = "OVER (PARTITION BY system, school, subject, subgroup)"
    is_current = f"year = '{rules.year}'"
    is_prior = f"year = '{rules.year - 1}'"
    prior_exprs = {
        f"{name}_prior": null_unless(
            is_current, f"max({null_unless(is_prior, name)}) {window_spec}"
        )
        for name in ("valid_tests", "pct_prof_adv")
    }
    return project(
        project(rates, "*", **prior_exprs).filter(
            f"{is_current} OR year = '{MULTI_YEAR}'"
        ),
        "* EXCEPT (n_success)",
        upper_bound_ci=upper_bound("pct_prof_adv", "valid_tests", rules),
        **growth_targets("pct_prof_adv_prior", rules.targets),
    )


def with_school_attributes(
    rates: DataFrame, pools: DataFrame, growth_levels: DataFrame
) -> DataFrame:
    """Add names, pool and eligibility, plus growth levels on all-students success rate rows."""
    joined_df = rates.join(pools, list(SCHOOL_KEY)).join(
        growth_levels, list(SCHOOL_KEY), "left"
    )
    is_overall = f"{IS_SUCCESS_RATE} AND {IS_ALL_STUDENTS}"
    return update(
        joined_df,
        **{
            name: null_unless(is_overall, name)
            for name in ("growth_level", "growth_level_lag")
        },
    )


def with_percentile_rank(rates: DataFrame) -> DataFrame:
    """Add `pctile_rank` among eligible schools, partitioned by year, subject, subgroup and pool."""
    eligible_rate_expr = null_unless("designation_ineligible = 0", "pct_prof_adv")
    return with_percentiles(
        rates, ["year", "subject", "subgroup", "pool"], pctile_rank=eligible_rate_expr
    )


def _select_reporting_rows(df: DataFrame, rules: ModelingRules) -> DataFrame:
    filtered_df = df.filter(f"year BETWEEN {rules.first_year} AND {rules.year}")
    return filter_and_rename_subgroups(
        filtered_df, map_labels_to_names(SHORT_SUBGROUP_NAMES)
    )
