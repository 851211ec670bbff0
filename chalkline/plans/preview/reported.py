"""Grade the externally reported indicators: graduation, readiness, ELPA and absenteeism.

The first three use the output of `pair_current_and_prior_reports` for their measure.
"""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import case_when, lookup, null_unless, null_if
from chalkline.functions.letters import (
    best_grade,
    grade_on_scale,
    grade_progress,
    grade_ready_graduate_rate,
    grade_against_target,
)
from chalkline.functions.rates import (
    lower_bound,
    reduction_targets,
    round_as_decimal,
    upper_bound,
)
from chalkline.operators.frames import aggregate, project
from chalkline.rules import PreviewRules
from chalkline.vocabulary import (
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
    map_labels_to_names,
)


def compute_grad_grades(report_pairs: DataFrame, rules: PreviewRules) -> DataFrame:
    """Grade graduation rates on the absolute scale and against prior-year targets."""
    below_min_n = f"latest.n_students < {rules.min_n}"
    return project(
        report_pairs,
        *SCHOOL_SUBGROUP_KEY,
        grad_rate_prior=null_unless(
            f"earlier.n_students >= {rules.min_n}", "earlier.rate"
        ),
        grad_rate="latest.rate",
        upper_bound_ci=upper_bound("latest.rate", "latest.n_students", rules),
        amo_target=round_as_decimal("earlier.amo_target"),
        amo_target_4=round_as_decimal("earlier.amo_target_double"),
        grade_grad_abs=null_if(
            below_min_n, grade_on_scale("grad_rate", rules.grad_scale)
        ),
        grade_grad_target=null_if(
            below_min_n,
            grade_against_target("grad_rate", "upper_bound_ci", "grad_rate_prior"),
        ),
        grade_grad=best_grade("grade_grad_abs", "grade_grad_target"),
    )


def compute_ready_grad_grades(
    report_pairs: DataFrame, rules: PreviewRules
) -> DataFrame:
    """Grade college-ready graduate rates on the absolute scale and against prior-year targets."""
    return project(
        report_pairs,
        *SCHOOL_SUBGROUP_KEY,
        act_grad_prior=null_unless("earlier.eligible = 1", "earlier.rate"),
        act_grad="latest.rate",
        amo_target="earlier.amo_target",
        amo_target_4="earlier.amo_target_double",
        grade_ready_grad_abs=grade_ready_graduate_rate("act_grad", rules),
        grade_ready_grad_target=grade_progress("act_grad", "act_grad_prior"),
        grade_ready_grad=best_grade("grade_ready_grad_abs", "grade_ready_grad_target"),
    )


def compute_elpa_grades(report_pairs: DataFrame, rules: PreviewRules) -> DataFrame:
    """Grade the percentage of English learners who met the language growth standard."""
    below_min_n = f"latest.n_students < {rules.elpa_min_n}"
    return project(
        report_pairs.filter("subgroup <> 'Unidentified'"),
        *SCHOOL_SUBGROUP_KEY,
        pct_met_growth_standard="latest.rate",
        grade_elpa=null_if(
            below_min_n, grade_on_scale("latest.rate", rules.elpa_growth_scale)
        ),
    )


def absenteeism_targets(rates: DataFrame, rules: PreviewRules) -> DataFrame:
    """Compute reduction targets from prior-year chronic absence rates for groups meeting `min_n`."""
    return project(
        rates,
        *SCHOOL_SUBGROUP_KEY,
        pct_ca_prior=null_unless(
            f"n_students >= {rules.min_n}", "pct_chronically_absent"
        ),
        **reduction_targets("pct_ca_prior", rules.targets),
    )


def get_absence_reports(reported_rates: DataFrame, year: int) -> DataFrame:
    """Return reported enrolment and chronic absence rates for `year`, with raw subgroup labels."""
    reports = reported_rates.filter(
        f"measure_name = 'chronic_absence' AND year = {year}"
    )
    return project(reports, *SCHOOL_SUBGROUP_KEY, "n_students", pct_ca="rate")


def compute_absenteeism_grades(
    reported_rates: DataFrame,
    targets: DataFrame,
    directory: DataFrame,
    rules: PreviewRules,
) -> DataFrame:
    """Grade chronic absence on the pool-specific scale and against the reduction targets."""
    joined = (
        get_absence_reports(reported_rates, rules.year)
        .join(project(directory, *SCHOOL_KEY, "pool"), list(SCHOOL_KEY), "left")
        .join(targets, list(SCHOOL_SUBGROUP_KEY), "left")
    )
    below_min_n = f"n_students < {rules.min_n}"
    absolute_grade = case_when(
        ("pool = 'K8'", grade_on_scale("pct_ca", rules.k8_absence_scale)),
        ("pool = 'HS'", grade_on_scale("pct_ca", rules.hs_absence_scale)),
    )
    reduction_grade = grade_against_target(
        "pct_ca", "lower_bound_ci", "pct_ca_prior", lower_is_better=True
    )
    return project(
        joined,
        "* EXCEPT (pool)",
        lower_bound_ci=lower_bound("pct_ca", "n_students", rules),
        grade_absenteeism_abs=null_if(below_min_n, absolute_grade),
        grade_absenteeism_reduction=null_if(below_min_n, reduction_grade),
        grade_absenteeism=best_grade(
            "grade_absenteeism_abs", "grade_absenteeism_reduction"
        ),
    )


def pair_current_and_prior_reports(
    reported_rates: DataFrame, measure: str, rules: PreviewRules
) -> DataFrame:
    """Return one row per current-year school and subgroup, with `latest` and `earlier` structs.

    Complement subgroups ("Non-...") are dropped and unmapped labels are kept. A subgroup reported
    under multiple labels is deduplicated by keeping the record whose label sorts first.
    """
    years = {"latest": rules.year, "earlier": rules.year - 1}
    reports = project(
        reported_rates.filter(
            f"measure_name = '{measure}' AND year IN {tuple(years.values())}"
            " AND NOT startswith(subgroup, 'Non-')"
        ),
        *SCHOOL_KEY,
        "year",
        report="struct(subgroup, n_students, rate, eligible, amo_target, amo_target_double)",
        subgroup=lookup(
            "subgroup", map_labels_to_names(STANDARD_SUBGROUP_NAMES), "subgroup"
        ),
    )
    agg_exprs = {
        name: f"min({null_unless(f'year = {year}', 'report')})"
        for name, year in years.items()
    }
    return aggregate(reports, SCHOOL_SUBGROUP_KEY, **agg_exprs).filter(
        "latest IS NOT NULL"
    )
