"""Approximate heavy-hitter detection that avoids counting every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.operators.frames import aggregate, project

# With c counters, a frequent-items sketch has an error below 3 / c of the row count, and is
# guaranteed to report any value whose frequency is at least twice that error.
_COUNTER_MULTIPLIER = 8
_MAX_COUNTERS = 1_000_000


def find_heavy_hitter_candidates(
    df: DataFrame, keys: Sequence[str], value_col: str, one_in: int
) -> DataFrame:
    """Find candidates per key, including every non-null value with a share of 1 / `one_in` or more.

    Returns the keys, `value_col`, its count `estimate` and the key's `n_total`. The estimation
    error is below half of n_total / `one_in`. A key has at most 8 * `one_in` candidates, or a row
    of nulls if it has none. Each task keeps one mergeable sketch per key; only those are shuffled.
    """
    n_counters = _COUNTER_MULTIPLIER * one_in
    if not 0 < n_counters <= _MAX_COUNTERS:
        raise ValueError(
            f"one_in must be from 1 to {_MAX_COUNTERS // _COUNTER_MULTIPLIER}"
        )
    sketches_df = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        keys,
        n_total="count(*)",
        found=f"approx_top_k({value_col}, {n_counters}, {n_counters})",
    )
    candidates_expr = f"filter(found, it -> 2 * it.count * {one_in} >= n_total)"
    return project(
        sketches_df,
        *keys,
        f"inline_outer({candidates_expr}) AS ({value_col}, estimate)",
        "n_total",
    )
