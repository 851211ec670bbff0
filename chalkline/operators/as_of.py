"""Point-in-time operators: running aggregates and as-of joins that avoid a single-task sort per key.

Rows are bucketed by hour and pre-aggregated to one row per key and hour. The running aggregate over
those buckets is then carried into the next bucket as its earliest row. A skewed key with a third of
all rows is thus spread over as many tasks as it has hours. Time columns are timestamps or dates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from chalkline.functions.expressions import null_unless
from chalkline.operators.frames import aggregate, project, union_by_name, update

_BUCKET_MICROS = 3600 * 10**6
_SUPPORTED_AGGS = ("sum", "min", "max")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    /,
    *,
    strict: bool = False,
    reverse: bool = False,
    **measures: tuple[str, str],
) -> DataFrame:
    """Add a running sum, min or max per key for each name=(agg, value).

    Rows tied on time are all included, or all excluded with `strict`. Null keys compare equal. Rows
    with a null time contribute nothing and get null results. With `reverse`, the aggregate covers
    following rows instead of preceding ones. `df` is read twice.
    """
    if unsupported := {agg for agg, _ in measures.values()}.difference(_SUPPORTED_AGGS):
        raise ValueError(f"cannot carry {sorted(unsupported)} from hour to hour")
    value_exprs = {
        f"_{name}": f"nvl2({time_col}, {value}, NULL)"
        for name, (_, value) in measures.items()
    }
    agg_exprs = {name: f"{agg}(_{name})" for name, (agg, _) in measures.items()}
    bucket_expr = f"_at - pmod(_at, {_BUCKET_MICROS})"
    order_expr = f"{-1 if reverse else 1} * {_to_micros_expr(df, time_col)}"
    bucketed_df = project(
        df, "*", **value_exprs, _at=order_expr, _hour=bucket_expr, _is_row="true"
    )

    hourly_df = aggregate(
        bucketed_df,
        [*keys, "_hour"],
        **{f"_{name}": agg for name, agg in agg_exprs.items()},
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    prior_hours_window = f"OVER ({partition_clause} ORDER BY _hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carry_exprs = {
        f"_{name}": f"{agg} {prior_hours_window}" for name, agg in agg_exprs.items()
    }
    carry_df = project(hourly_df, *keys, "_hour", **carry_exprs, _at="_hour - 1")

    frame_end = "1 PRECEDING" if strict else "CURRENT ROW"
    hour_window = f"OVER ({partition_clause}, _hour ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    combined_df = union_by_name(
        [bucketed_df, carry_df.dropna("all", subset=list(carry_exprs))]
    )
    running_df = project(
        combined_df,
        "*",
        **{name: f"{agg} {hour_window}" for name, agg in agg_exprs.items()},
    )
    return running_df.filter("_is_row").select(*df.columns, *measures)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    *,
    strict: bool = False,
    forward: bool = False,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the latest `history_df` row with the same key at or before each row's time, or null.

    The match is stored in `output_col` as a struct of `time_col` and the other non-key columns.
    Ties on time resolve to the greatest struct. `strict` excludes matches at the same time. With
    `forward`, the next row is matched instead and ties resolve to the smallest struct. Matches
    further away than `tolerance` are set to null.
    """
    fields = ", ".join(
        [
            time_col,
            *(
                column
                for column in history_df.columns
                if column not in (*keys, time_col)
            ),
        ]
    )
    entries_df = project(history_df, *keys, time_col, _entry=f"struct({fields})")
    combined_df = union_by_name([df, entries_df])
    match_agg = {output_col: ("min" if forward else "max", "_entry")}
    matched_df = with_running_aggregates(
        combined_df, keys, time_col, strict=strict, reverse=forward, **match_agg
    )
    matched_df = matched_df.filter("_entry IS NULL").drop("_entry")
    if tolerance is None:
        return matched_df
    time_diff = f"abs({_to_micros_expr(matched_df, time_col)} - {_to_micros_expr(matched_df, f'{output_col}.{time_col}')})"
    is_within_tolerance = f"{time_diff} <= {tolerance // timedelta(microseconds=1)}"
    return update(
        matched_df, **{output_col: null_unless(is_within_tolerance, output_col)}
    )


def _to_micros_expr(df: DataFrame, time_col: str) -> str:
    """Return SQL for `time_col` in epoch microseconds. Dates are 24 hours apart, even across DST."""
    [(_, dtype)] = df.selectExpr(time_col).dtypes
    return (
        f"(unix_date({time_col}) * {86_400 * 10**6})"
        if dtype == "date"
        else f"unix_micros({time_col})"
    )
