"""Stabilize success rates by shrinking each toward its group mean.

Smaller schools have higher sampling variance and are shrunk more. The between-school variance is
estimated per pool and subgroup as in Paule and Mandel (1982).
"""

from pyspark.sql import DataFrame, Row, SparkSession

from chalkline.functions.expressions import double, literal, is_in
from chalkline.models.fitting import ConvergenceError
from chalkline.operators.frames import aggregate, project
from chalkline.plans.preview.plan import PreviewRun
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.vocabulary import POOLS, SCHOOL_SUBGROUP_KEY


def shrink_rates(
    rates: DataFrame, tolerance: float = 1e-10, max_steps: int = 50
) -> DataFrame:
    """Compute `group_mean` and `shrunken_rate`, in percent, from one year's success counts.

    Groups with a success rate of 0% or 100% are excluded. Each iteration scans the schools once
    and collects one row per group (at most 24).
    """
    schools = settle(
        project(
            rates.filter(f"valid_tests > 0 AND {is_in('pool', POOLS)}"),
            *SCHOOL_SUBGROUP_KEY,
            "pool",
            "valid_tests",
            "n_success",
            peers="pool || ' ' || subgroup",
            rate="n_success / valid_tests",
        )
    )
    group_rates = aggregate(
        schools, ["peers"], share="sum(n_success) / sum(valid_tests)"
    )
    rate_by_group = dict(group_rates.filter("share > 0 AND share < 1").collect())
    schools = project(
        schools.filter(is_in("peers", rate_by_group)),
        "*",
        share=_group_lookup_expr(rate_by_group),
        noise="share * (1 - share) / valid_tests",
    )

    variances = dict.fromkeys(rate_by_group, 0.0)
    for _ in range(max_steps):
        group_stats = _compute_weighted_stats(schools, variances).collect()
        steps = {
            stats.peers: _compute_newton_step(stats, tolerance) for stats in group_stats
        }
        if not any(steps.values()):
            break
        variances = {
            group_key: variances[group_key] + step for group_key, step in steps.items()
        }
    else:
        raise ConvergenceError(
            f"the between-school variance still moves after {max_steps} steps"
        )

    mean_expr = _group_lookup_expr(
        {
            stats.peers: rate_by_group[stats.peers] + stats.offset
            for stats in group_stats
        }
    )
    variance_expr = _group_lookup_expr(variances)
    return project(
        schools,
        *SCHOOL_SUBGROUP_KEY,
        "pool",
        "valid_tests",
        group_mean=f"100 * {mean_expr}",
        shrunken_rate=f"group_mean + (100 * rate - group_mean) * {variance_expr} / ({variance_expr} + noise)",
    )


def _group_lookup_expr(values: dict[str, float]) -> str:
    entries = ", ".join(
        f"{literal(group_key)}, {double(value)}" for group_key, value in values.items()
    )
    return f"CAST(map({entries}) AS MAP<STRING, DOUBLE>)[peers]"


def _compute_weighted_stats(
    schools: DataFrame, variances: dict[str, float]
) -> DataFrame:
    """Compute each group's weighted mean and Q statistic at the given between-school variance.

    The mean is returned as an `offset` from the group's overall rate. `scatter` is the Q statistic,
    and `decline` is its negative derivative with respect to the variance, `spread`.
    """
    terms = project(
        schools,
        "peers",
        spread=_group_lookup_expr(variances),
        w="1 / (noise + spread)",
        d="rate - share",
    )
    return aggregate(
        terms,
        ["peers", "spread"],
        n_schools="count(*)",
        offset="sum(w * d) / sum(w)",
        scatter="sum(w * d * d) - offset * sum(w * d)",
        decline="sum(w * w * d * d) - 2 * offset * sum(w * w * d) + offset * offset * sum(w * w)",
    )


def _compute_newton_step(stats: Row, tolerance: float) -> float:
    """Return the variance update that moves Q toward its expected value, or 0 once converged.

    Newton's method is applied to the reciprocal of the Q statistic, which is nearly linear.
    """
    if stats.n_schools == 1:
        return 0.0
    excess = stats.scatter / (stats.n_schools - 1) - 1
    if abs(excess) <= tolerance or (excess < 0 and stats.spread == 0):
        return 0.0
    return max(excess * stats.scatter / stats.decline, -stats.spread)


def shrunken_success_rates(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Return this year's success rates, shrunk according to their reliability."""
    rates = PreviewRun(Sources(spark, source_dir), rules).success_rates
    return shrink_rates(rates.filter(f"year = {rules.year}"))
