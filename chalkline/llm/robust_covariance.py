"""Minimum covariance determinant (MCD) estimation for many cohorts in parallel.

The MCD is the mean and covariance of the most concentrated fraction of a cohort, which makes it
robust to outliers. It is computed with concentration steps (C-steps; Rousseeuw and Van Driessen,
1999): each step refits on the points nearest to the current estimate, reducing the determinant.

A C-step is one aggregation over all points. It sums moments in narrow distance buckets (`shell`)
and selects the nearest fraction with a cumulative count, weighting the boundary bucket
proportionally. This avoids sorting a cohort's points, moving them to one task, or collecting
estimates to the driver.

The identity matrix is added to every covariance, as in the regularised MCD. This handles features
that are constant for most points, and gives each feature a minimum standard deviation of one unit.
"""

import math
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from chalkline.functions.expressions import double
from chalkline.llm.batches import to_list_array
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import RollingCheckpoint

# Fraction of a normally distributed cohort retained for the reweighted estimate.
REWEIGHTED_SHARE = 0.975

_SHELLS_PER_DOUBLING = 16
# A cohort has converged when a C-step reduces its log determinant by less than this.
_TOLERANCE = 0.005
# Each fit is a few hundred bytes, so this many can be broadcast or computed in a single task.
_MAX_BROADCAST_FITS = 100_000
_FIT_TYPE = "struct<center:array<double>,whitener:array<double>,log_det:double>"


def fit_cohorts(
    points: DataFrame, n_features: int, coverage: float = 0.75
) -> DataFrame:
    """Fit the reweighted MCD to each cohort in `points` (cohort, x), returning cohort and `fit`.

    The estimate uses all points that are inliers under the `fit_raw_mcd` estimate.
    """
    raw_fits = fit_raw_mcd(points, n_features, coverage)
    threshold = double(chi_square_quantile(REWEIGHTED_SHARE, n_features))
    inliers = join_lookup(points, raw_fits, ["cohort"]).filter(
        f"{squared_distance(n_features)} <= {threshold}"
    )
    moments = aggregate(inliers, ["cohort"], **_build_moment_exprs(n_features))
    return _fit_from_moments(
        moments, n_features, REWEIGHTED_SHARE, _count_cohorts(points)
    )


def fit_raw_mcd(points: DataFrame, n_features: int, coverage: float) -> DataFrame:
    """Return the `fit` of the `coverage` fraction of each cohort with the lowest determinant.

    C-steps start from both a classical and a median-based estimate and run until every cohort
    converges. `points` is scanned once per step and should be materialized.
    """
    if not 0.5 <= coverage < 1:
        raise ValueError("coverage must be at least 0.5 and below 1")
    checkpoint = RollingCheckpoint(points.sparkSession)
    fits = checkpoint.settle(_starts(points, n_features))
    while n_active := (active_fits := fits.filter("is_moving")).count():
        active_fits = active_fits.hint(
            "broadcast" if n_active <= _MAX_BROADCAST_FITS else "merge"
        )
        moments = _aggregate_nearest_moments(points, active_fits, n_features, coverage)
        updated_fits = project(
            _fit_from_moments(moments, n_features, coverage, n_active),
            "* EXCEPT (before)",
            reached="fit.log_det",
            is_moving=f"reached < before - {double(_TOLERANCE)}",
        )
        fits = checkpoint.settle(
            union_by_name([fits.filter("NOT is_moving"), updated_fits])
        )
    return aggregate(fits, ["cohort"], fit="min_by(fit, struct(reached, origin))")


def squared_distance(n_features: int) -> str:
    """Build SQL for the squared Mahalanobis distance of the array `x` under `fit`."""
    whitened = (
        " + ".join(
            f"fit.whitener[{i * n_features + j}] * (x[{j}] - fit.center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return "(" + " + ".join(f"pow({value}, 2)" for value in whitened) + ")"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance enclosing `probability` of a normal distribution."""
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-10:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    orders = takewhile(lambda order: order < 2 * value + dof + 40, count(dof / 2))
    return sum(math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in orders)


def _count_cohorts(points: DataFrame) -> int:
    return points.selectExpr("approx_count_distinct(cohort)").first()[0]


def _starts(points: DataFrame, n_features: int) -> DataFrame:
    classical = aggregate(points, ["cohort"], **_build_moment_exprs(n_features))
    quartiles = {
        f"q{i + 1}": f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 1000)"
        for i in range(n_features)
    }
    # Derive moments from the quartiles, assuming independent, normally distributed features.
    medians = ["1D", *(f"{name}[1]" for name in quartiles)]
    moment_exprs = {
        f"m{i}_{j}": f"{medians[i]} * {medians[j]}"
        + (f" + pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j > 0 else "")
        for i, j in zip(*np.triu_indices(n_features + 1), strict=True)
    }
    robust = project(
        aggregate(points, ["cohort"], **quartiles), "cohort", **moment_exprs
    )
    initial_moments = union_by_name(
        project(df, "*", origin=str(i)) for i, df in enumerate([classical, robust])
    )
    fits = _fit_from_moments(initial_moments, n_features, 1, 2 * _count_cohorts(points))
    return project(fits, "*", reached="double('inf')", is_moving="true")


def _aggregate_nearest_moments(
    points: DataFrame, fits: DataFrame, n_features: int, coverage: float
) -> DataFrame:
    """For each fit, sum the moments of the nearest `coverage` fraction of its cohort."""
    fit_keys = ["cohort", "origin"]
    moment_exprs = _build_moment_exprs(n_features)
    bucket_expr = (
        f"floor({_SHELLS_PER_DOUBLING} * log2(1 + {squared_distance(n_features)}))"
    )
    bucketed = project(
        join_lookup(points, fits, ["cohort"], "inner"), "*", shell=bucket_expr
    )
    buckets = aggregate(
        bucketed, [*fit_keys, "shell"], reached="max(reached)", **moment_exprs
    )
    window_spec = "PARTITION BY cohort, origin"
    support_size = f"ceil({double(coverage)} * sum(m0_0) OVER ({window_spec}))"
    n_preceding = f"(sum(m0_0) OVER ({window_spec} ORDER BY shell) - m0_0)"
    weighted = project(
        buckets, "*", share=f"least(({support_size} - {n_preceding}) / m0_0, 1)"
    )
    sums = {name: f"sum(share * {name})" for name in moment_exprs}
    return aggregate(
        weighted.filter("share > 0"), fit_keys, before="max(reached)", **sums
    )


def _build_moment_exprs(n_features: int) -> dict[str, str]:
    """Build aggregates that sum the upper triangle of the outer product of (1, x) with itself."""
    factors = ["1D", *(f"x[{i}]" for i in range(n_features))]
    indices = zip(*np.triu_indices(n_features + 1), strict=True)
    return {f"m{i}_{j}": f"sum({factors[i]} * {factors[j]})" for i, j in indices}


def _fit_from_moments(
    moments: DataFrame, n_features: int, coverage: float, n_rows: int
) -> DataFrame:
    """Convert moments of a cohort's central `coverage` fraction to a consistency-corrected `fit`."""
    correction = coverage / _chi_square_cdf(
        chi_square_quantile(coverage, n_features), n_features + 2
    )
    row_idx, col_idx = np.triu_indices(n_features + 1)

    @arrow_udf(_FIT_TYPE)
    def fit(packed_moments: pa.Array) -> pa.Array:
        sums = packed_moments.flatten().to_numpy().reshape(-1, len(row_idx))
        means = np.empty((len(sums), n_features + 1, n_features + 1))
        means[:, row_idx, col_idx] = means[:, col_idx, row_idx] = sums / sums[:, :1]
        centers = means[:, 0, 1:]
        covariances = means[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]
        cholesky = np.linalg.cholesky(correction * covariances + np.eye(n_features))
        fields = {
            "center": to_list_array(np.full(len(sums), n_features), centers.ravel()),
            "whitener": to_list_array(
                np.full(len(sums), n_features**2), np.linalg.inv(cholesky).ravel()
            ),
            "log_det": 2 * np.log(cholesky.diagonal(axis1=1, axis2=2)).sum(axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    moment_columns = list(_build_moment_exprs(n_features))
    # Use one partition for small inputs to avoid the overhead of a Python worker per task.
    partitioned = moments.repartition(1) if n_rows <= _MAX_BROADCAST_FITS else moments
    return partitioned.withColumn("fit", fit(array(*moment_columns))).drop(
        *moment_columns
    )
