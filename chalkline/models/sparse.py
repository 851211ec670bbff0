"""Solve large sparse linear systems whose matrix and unknowns are both DataFrames."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import double, null_unless
from chalkline.models.fitting import ConvergenceError
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.storage.scratch import RollingCheckpoint, settle

# Nodes with more entries than this are salted across multiple partitions to limit skew.
ENTRIES_PER_PARTITION = 100_000


def solve_linear_system(
    entries: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve a symmetric, strictly diagonally dominant system and return `solution` per `node`.

    `entries` holds the `weight` of each (`node`, `other`) pair and is shuffled only once. A node's
    right-hand side is the sum of `target` over its rows. Uses the Chronopoulos and Gear (1989) form
    of Jacobi-preconditioned conjugate gradients, which needs one join, one checkpoint and one
    collected row of aggregates per iteration. Stops when the error bound, the maximum ratio of a
    row's absolute residual to its diagonal dominance margin, is at most `tolerance`.
    """
    state = aggregate(
        entries,
        ["node"],
        diagonal=f"sum({null_unless('node = other', 'weight')})",
        dominance="sum(IF(node = other, weight, -abs(weight)))",
        solution="0D",
        residual="sum(target)",
        direction="0D",
        push="0D",
        n_shares=f"ceil(count(*) / {ENTRIES_PER_PARTITION})",
    )
    state = settle(state)
    # Caching preserves the partitioning. Lost partitions are recomputed from `entries`.
    matrix = _partition_entries(entries, state).persist()
    try:
        matrix.count()
        return _iterate_until_converged(state, matrix, tolerance, max_steps)
    finally:
        matrix.unpersist()


def _partition_entries(entries: DataFrame, state: DataFrame) -> DataFrame:
    """Salt skewed keys, then partition and sort the entries by the join key of each iteration."""
    skewed_keys = project(state.filter("n_shares > 1"), "n_shares", other="node")
    salt_expr = "pmod(xxhash64(node), coalesce(n_shares, 1))"
    salted = project(
        entries.join(skewed_keys, "other", "left"),
        "node",
        "other",
        "weight",
        share=salt_expr,
    )
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(num_partitions, "other", "share").sortWithinPartitions(
        "other", "share"
    )


def _iterate_until_converged(
    state: DataFrame, matrix: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    checkpoint = RollingCheckpoint(state.sparkSession)
    agg_exprs = (
        "max(abs(residual) / dominance)",
        "sum(residual * guess)",
        "sum(response * guess)",
    )
    previous_norm, previous_alpha = float("inf"), 1.0
    for _ in range(max_steps):
        preconditioned = project(state, "*", guess="residual / diagonal")
        state = checkpoint.settle(_with_matrix_vector_product(preconditioned, matrix))
        error_bound, norm, curvature = project(state, *agg_exprs).first()
        if error_bound is None or error_bound <= tolerance:
            return project(state, "node", "solution")
        beta = norm / previous_norm
        alpha = norm / (curvature - beta * norm / previous_alpha)
        direction = f"(guess + {double(beta)} * direction)"
        matrix_times_direction = f"(response + {double(beta)} * push)"
        state = project(
            state,
            "node",
            "diagonal",
            "dominance",
            "n_shares",
            solution=f"solution + {double(alpha)} * {direction}",
            residual=f"residual - {double(alpha)} * {matrix_times_direction}",
            direction=direction,
            push=matrix_times_direction,
        )
        previous_norm, previous_alpha = norm, alpha
    raise ConvergenceError(
        f"the solution may still be off by {error_bound:.1e} after {max_steps} steps"
    )


def _with_matrix_vector_product(state: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add `response`, the product of the matrix and the vector in the `guess` column."""
    salted_vector = project(
        state, "guess", other="node", share="explode(sequence(0L, n_shares - 1))"
    )
    terms = matrix.join(salted_vector.hint("merge"), ["other", "share"])
    combined = union_by_name([state, project(terms, "node", response="weight * guess")])
    return aggregate(
        combined, ["node"], **{name: f"sum({name})" for name in combined.columns[1:]}
    )
