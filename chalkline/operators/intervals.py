"""Date interval overlaps, computed with a sweep line instead of a pairwise join.

An interval becomes two events, +1 on its first day and -1 after its last. The events are summed per
day before sorting, so a key has at most one row per calendar day regardless of how many intervals
it has. A running sum then gives the number of intervals that cover each date range.

Intervals are rows with `first_day` and `last_day`, both inclusive. An interval that has a null
bound, or ends before it starts, is treated as empty.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.expressions import null_unless, explode_records
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

_BOUNDARY_EVENTS = explode_records(
    [
        {"day": "first_day", "change": "1"},
        {"day": "date_add(last_day, 1)", "change": "-1"},
    ]
)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def merge_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into maximal contiguous date ranges."""
    boundaries_df = _sweep_intervals(intervals_df, keys).filter(
        "depth = 0 OR depth = change"
    )
    last_day = f"date_sub(lead(day) OVER ({_day_window_spec(keys)}), 1)"
    segments_df = project(
        boundaries_df, *keys, "depth", first_day="day", last_day=last_day
    )
    return segments_df.filter("depth > 0").drop("depth")


def coverage(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximal date ranges covered by a constant number (`depth`) of intervals."""
    last_day = f"date_sub(lead(day) OVER ({_day_window_spec(keys)}), 1)"
    segments_df = project(
        _sweep_intervals(intervals_df, keys),
        *keys,
        "depth",
        first_day="day",
        last_day=last_day,
    )
    return segments_df.filter("depth > 0")


def with_overlaps(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add metrics on how each interval overlaps others with the same key.

    Adds `shared_days` (days also covered by another interval), the `first_shared` and `last_shared`
    of those days, and `apportioned_days` (each day split evenly among the intervals covering it).
    All come from running aggregates at the interval's endpoints, so the cost does not depend on the
    number of overlaps. `intervals_df` is read twice.
    """
    day_window = _day_window_spec(keys)
    segments_df = project(
        _sweep_intervals(intervals_df, keys, every_event=True),
        *keys,
        "day",
        "depth",
        n_days=f"datediff(lead(day) OVER ({day_window}), day)",
    )
    # Decimal sums are exact, so a short interval's share loses no precision over a long history.
    share_expr = "CAST(n_days / nullif(depth, 0) AS decimal(28, 20))"
    total_exprs = {
        "shared": f"coalesce(sum(IF(depth > 1, n_days, 0)) OVER ({day_window} {_PRECEDING_ROWS_FRAME}), 0)",
        "apportioned": f"coalesce(sum({share_expr}) OVER ({day_window} {_PRECEDING_ROWS_FRAME}), 0)",
        "previous": f"max(IF(depth > 1, day + n_days - 1, NULL)) OVER ({day_window} {_PRECEDING_ROWS_FRAME})",
        "upcoming": f"min(IF(depth > 1, day, NULL)) OVER ({day_window} DESC)",
    }
    totals_df = project(
        segments_df,
        *keys,
        "day",
        **total_exprs,
        deepest=f"max(depth) OVER ({_key_window_spec(keys)})",
    )
    totals_df = totals_df.filter("deepest > 1")
    result_df = intervals_df.filter("first_day <= last_day")
    totals_struct = f"struct({', '.join(total_exprs)})"
    for name, endpoint_col, day_expr in (
        ("_opening", "first_day", "day"),
        ("_closing", "last_day", "day - 1"),
    ):
        endpoint_df = project(
            totals_df, *keys, **{endpoint_col: day_expr, name: totals_struct}
        )
        result_df = join_lookup(
            result_df, endpoint_df.hint("merge"), [*keys, endpoint_col]
        )
    return project(
        result_df,
        *intervals_df.columns,
        shared_days="coalesce(_closing.shared - _opening.shared, 0)",
        first_shared=null_unless("shared_days > 0", "_opening.upcoming"),
        last_shared=null_unless("shared_days > 0", "_closing.previous"),
        apportioned_days="""coalesce(double(_closing.apportioned - _opening.apportioned),
            datediff(last_day, first_day) + 1)""",
    )


def interval_join(
    intervals_df: DataFrame, other_df: DataFrame, keys: Sequence[str], /, **weights: str
) -> DataFrame:
    """For each interval, sum weights over the overlapping `other_df` intervals with the same key.

    Each name=weight is an integer expression on `other_df`, with null counting as 0. It adds a
    struct of that name with the total weight of the intervals that overlap this one (`met`), start
    within it (`begun`) and end within it (`ended`), plus the weighted count of overlapping `days`.

    All rows are kept, with zeros if nothing overlaps. Null keys compare equal. No interval pairs
    are generated: the sums are differences of running totals at each distinct interval's endpoints.
    `intervals_df` is read twice.
    """
    if not weights:
        raise ValueError("name at least one weight")
    interval_keys = [*keys, "first_day", "last_day"]
    distinct_df = settle(
        intervals_df.filter("first_day <= last_day").select(*interval_keys).distinct()
    )
    endpoints = {
        "_opening": "unix_date(first_day) - 1L",
        "_closing": "bigint(unix_date(last_day))",
    }
    probes_df = project(
        distinct_df, *keys, _day=f"explode(array({', '.join(endpoints.values())}))"
    )
    totals_df = settle(_compute_cumulative_totals(probes_df, other_df, keys, weights))
    for endpoint, day_expr in endpoints.items():
        endpoint_df = project(
            totals_df, *keys, "_day", **{endpoint: f"struct({', '.join(weights)})"}
        )
        distinct_df = join_lookup(
            project(distinct_df, "*", _day=day_expr),
            endpoint_df.hint("merge"),
            [*keys, "_day"],
        )
        distinct_df = distinct_df.drop("_day")

    def build_sums_expr(name: str) -> str:
        def build_delta_expr(closing_field: str, opening_field: str) -> str:
            return f"coalesce(_closing.{name}.{closing_field} - _opening.{name}.{opening_field}, 0)"

        delta_exprs = (
            f"{build_delta_expr(field, field)} AS {field}"
            for field in ("begun", "ended", "days")
        )
        return f"struct({build_delta_expr('begun', 'ended')} AS met, {', '.join(delta_exprs)})"

    joined_df = join_lookup(intervals_df, distinct_df.hint("merge"), interval_keys)
    return project(
        joined_df,
        *intervals_df.columns,
        **{name: build_sums_expr(name) for name in weights},
    )


def _compute_cumulative_totals(
    probes_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Compute started weight, ended weight and weighted days covered through each probed `_day`."""
    endpoints_df = project(
        intervals_df.filter("first_day <= last_day"),
        *keys,
        "posexplode(array(first_day, last_day)) AS (_end, _date)",
        **{f"_{name}_weight": f"bigint({weight})" for name, weight in weights.items()},
    )
    delta_exprs, total_exprs, running_window = (
        {},
        {},
        f"OVER ({_key_window_spec(keys)} ORDER BY _day)",
    )
    for name in weights:
        weight_deltas = {
            f"_{name}_begun": f"IF(_end = 0, _{name}_weight, 0)",
            f"_{name}_ended": f"IF(_end = 1, _{name}_weight, 0)",
            # Through day d, an interval covers d - first + 1 days, or last - first + 1 once ended.
            f"_{name}_offset": f"_{name}_weight * IF(_end = 0, 1 - _day, _day)",
        }
        begun, ended, offset = (
            f"coalesce(sum({delta_col}) {running_window}, 0)"
            for delta_col in weight_deltas
        )
        days = f"({begun} - {ended}) * _day + {offset}"
        total_exprs[name] = (
            f"struct({begun} AS begun, {ended} AS ended, {days} AS days)"
        )
        delta_exprs |= weight_deltas
    events_df = project(
        endpoints_df, *keys, _day="bigint(unix_date(_date))", **delta_exprs
    )
    daily_df = aggregate(
        union_by_name([events_df, project(probes_df, "*", _is_probed="true")]),
        [*keys, "_day"],
        _is_probed="bool_or(_is_probed)",
        **{delta_col: f"sum({delta_col})" for delta_col in delta_exprs},
    )
    return project(daily_df, *keys, "_day", "_is_probed", **total_exprs).filter(
        "_is_probed"
    )


def _sweep_intervals(
    intervals_df: DataFrame, keys: Sequence[str], every_event: bool = False
) -> DataFrame:
    """Return `depth` and its net `change` per key and day. Only `every_event` keeps zero changes."""
    events_df = project(
        intervals_df.filter("first_day <= last_day"), *keys, _BOUNDARY_EVENTS
    )
    daily_df = aggregate(events_df, [*keys, "day"], change="sum(change)")
    daily_df = daily_df if every_event else daily_df.filter("change <> 0")
    return project(daily_df, "*", depth=f"sum(change) OVER ({_day_window_spec(keys)})")


def _key_window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}"


def _day_window_spec(keys: Sequence[str]) -> str:
    return f"{_key_window_spec(keys)} ORDER BY day"
