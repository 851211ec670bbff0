"""Exact ranks and percentiles without sorting a peer group in one task.

Ranked values are published to one decimal place, so cardinality is low for any peer group size.
Rows are counted per value, a cumulative sum is taken over that small histogram, and the result is
joined back. The input is therefore read more than once: materialize it first if it is expensive.
A peer group is the set of rows with equal values for the given columns or expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.rates import percent
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup


def with_percentiles(
    df: DataFrame, peer_keys: Sequence[str], /, **value_exprs: str
) -> DataFrame:
    """Add, for each name=value, the percentage of peers at or below the row's value.

    Ties share the maximum rank. Rows with a null value are not counted and get null.
    """
    result_df = df
    for name, value_expr in value_exprs.items():
        counts_df = _compute_cumulative_counts(
            df, peer_keys, value_expr, counted=value_expr
        )
        percentiles_df = project(
            counts_df,
            *_rank_key_exprs(peer_keys, value_expr),
            **{name: percent("n_up_to", "n_counted")},
        )
        result_df = _join_cumulative_counts(
            result_df, percentiles_df, peer_keys, value_expr
        )
    return result_df


def with_rank(
    df: DataFrame,
    peer_keys: Sequence[str],
    value_expr: str,
    output_col: str,
    counted: str | None = None,
) -> DataFrame:
    """Add the 1-based ascending rank within the peer group as `output_col`, along with `n_peers`.

    Ties share the minimum rank; rows with a null value get nulls. `n_peers` counts the group's rows
    in which `counted` is not null, by default the ranked rows.
    """
    counts_df = _compute_cumulative_counts(
        df, peer_keys, value_expr, counted or value_expr
    )
    rank_exprs = {output_col: "n_up_to - n_tied + 1", "n_peers": "n_counted"}
    ranks_df = project(counts_df, *_rank_key_exprs(peer_keys, value_expr), **rank_exprs)
    return _join_cumulative_counts(df, ranks_df, peer_keys, value_expr)


def _rank_key_exprs(peer_keys: Sequence[str], value_expr: str) -> dict[str, str]:
    return {
        **{f"_peer_{i}": key for i, key in enumerate(peer_keys)},
        "_value": value_expr,
    }


def _compute_cumulative_counts(
    df: DataFrame, peer_keys: Sequence[str], value_expr: str, counted: str
) -> DataFrame:
    *group_cols, _ = key_exprs = _rank_key_exprs(peer_keys, value_expr)
    histogram_df = aggregate(
        project(df, **key_exprs, _counted=counted),
        list(key_exprs),
        n_tied="count(_value)",
        n_rows="count(_counted)",
    )
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY _value ROWS BETWEEN UNBOUNDED PRECEDING"
    return project(
        histogram_df,
        "*",
        n_up_to=f"sum(n_tied) OVER ({window_prefix} AND CURRENT ROW)",
        n_counted=f"sum(n_rows) OVER ({window_prefix} AND UNBOUNDED FOLLOWING)",
    ).filter("_value IS NOT NULL")


def _join_cumulative_counts(
    df: DataFrame, counts_df: DataFrame, peer_keys: Sequence[str], value_expr: str
) -> DataFrame:
    key_exprs = _rank_key_exprs(peer_keys, value_expr)
    return join_lookup(project(df, "*", **key_exprs), counts_df, list(key_exprs)).drop(
        *key_exprs
    )
