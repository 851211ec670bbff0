"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Faults are detected in SQL. Only a part's signature (one character per role and per fault) is passed
to the shortest-path search in `edit_weights`, and the resulting edits are applied in SQL. Long
conversations are split into parts and repaired in parallel, after a small transition matrix per
part has determined the optimal boundary states. The result is independent of the split points.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from chalkline.functions.expressions import case_when, literal
from chalkline.llm.edit_weights import (
    BLANK,
    DUPLICATE,
    END,
    NOBODY,
    SOUND,
    TRUNCATED,
    find_min_cost_edits,
    find_boundary_states,
    crossing_weights,
    apply_edits,
    merge_transition_weights,
)
from chalkline.llm.turn_parts import with_parts
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

REPAIR_METRICS = ("blank", "duplicate", "truncated", "illegal", "cost")
PARTS_PER_STRETCH = 4096

_PART_KEY = ["conv_id", "part"]
_DEFAULT_BOUNDARY_STATES = {
    "entry": str(NOBODY),
    "leave": str(END),
    "initial_before": "''",
}
_TRANSITIONS_SCHEMA = """
    conv_id bigint, part array<bigint>, stretch bigint, entry int, leave int,
    initial_before string"""
_PLAN_DDL = "struct<cost:bigint,audit:string,turns:array<struct<row:int,role:string>>>"
_PLAN_ARROW_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()})),
    }
)


def repair_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Compute the minimum-cost repair of `turns` (conv_id, turn, role, text), one row per part.

    Returns conv_id, part, is_whole (whether it is the only part), the `REPAIR_METRICS`, audit and
    `repaired` (role and text). Concatenate the audits and repaired turns in `part` order to get
    those of the full conversation.

    Only a row's first matching fault is counted: blank (only ASCII whitespace), duplicate (same
    role and text as an earlier row) or truncated (no final `.`, `!` or `?`). Roles are identified
    by their first letter, and `illegal` counts adjacent pairs other than system-user,
    user-assistant and assistant-user. The audit has one `edit_weights.EDIT_COSTS` code per edit,
    with cost ties broken by ASCII order. Blank and duplicate rows are always deleted, and inserted
    turns are empty.

    Rows are ordered by turn, nulls first, then by role and text, so a repeated row is a duplicate.
    Null roles and texts are treated as empty, and null conv_ids form one conversation. Texts and
    conversations may have any length. Other columns are ignored, and empty input returns no rows.
    """
    message_exprs = {name: f"coalesce(string({name}), '')" for name in ("role", "text")}
    typed = project(
        turns, conv_id="bigint(conv_id)", turn="bigint(turn)", **message_exprs
    )
    rows = with_parts(typed, turns_per_part, nulls_first=True)
    part_bounds = aggregate(
        rows, ["conv_id"], first_part="min(part)", last_part="max(part)"
    )
    multi_part_convs = settle(
        part_bounds.filter("first_part < last_part").drop("first_part")
    )

    single_part_rows = project(
        join_lookup(rows, multi_part_convs, ["conv_id"], "left_anti"),
        "*",
        is_echo="false",
    )
    single_parts = project(
        _summarize_parts(single_part_rows),
        "*",
        is_whole="true",
        **_DEFAULT_BOUNDARY_STATES,
    )
    if multi_part_convs.isEmpty():
        return _apply_repairs(single_parts)
    multi_part_rows = settle(
        join_lookup(rows, multi_part_convs, ["conv_id"], "left_semi")
    )
    parts = settle(_summarize_parts(_flag_cross_part_duplicates(multi_part_rows)))
    boundary_states = _resolve_boundary_states(
        join_lookup(parts.drop("said"), multi_part_convs, ["conv_id"])
    )
    split_parts = project(
        join_lookup(parts, boundary_states, _PART_KEY), "*", is_whole="false"
    )
    return _apply_repairs(union_by_name([single_parts, split_parts]))


def count_gaps(turns: DataFrame) -> DataFrame:
    """Count the missing turn numbers (`gaps`) between each conv_id's minimum and maximum turn."""
    missing_count = (
        "CAST(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn)"
    )
    return aggregate(
        turns, ["conv_id"], gaps=f"try_cast(coalesce({missing_count}, 0) AS bigint)"
    )


def _flag_cross_part_duplicates(df: DataFrame) -> DataFrame:
    """Add `is_echo`, true if the row's role and text occur in an earlier conversation part."""
    dedup_key = ["conv_id", "role", "text"]
    first_occurrences = aggregate(df, dedup_key, first_part="min(part)").hint("merge")
    return project(
        join_lookup(df, first_occurrences, dedup_key),
        *df.columns,
        is_echo="first_part < part",
    )


def _summarize_parts(df: DataFrame) -> DataFrame:
    """Collect each part's messages into `said`, with a code per turn in `initials` and `faults`."""
    row_fault = case_when(
        (r"text NOT RLIKE r'[^\x20\x09-\x0D]'", literal(BLANK)),
        ("is_echo", literal(DUPLICATE)),
        (r"text NOT RLIKE r'[.!?][\x20\x09-\x0D]*+\z'", literal(TRUNCATED)),
        otherwise=literal(SOUND),
    )
    entries = project(
        df, *_PART_KEY, entry=f"struct(turn, role, text, {row_fault} AS fault)"
    )
    parts = project(
        aggregate(entries, _PART_KEY, entries="sort_array(collect_list(entry))"),
        "*",
        said="transform(entries, it -> struct(it.role, it.text))",
    )
    is_duplicate = f"it.fault != '{BLANK}' AND array_position(said, said[i]) <= i"
    fault = f"IF({is_duplicate}, '{DUPLICATE}', it.fault)"
    role_initial = "IF(left(it.role, 1) IN ('s', 'u', 'a'), left(it.role, 1), '?')"
    return project(
        parts,
        *_PART_KEY,
        "said",
        initials=f"concat_ws('', transform(entries, it -> {role_initial}))",
        faults=f"concat_ws('', transform(entries, (it, i) -> {fault}))",
    )


def _resolve_boundary_states(signatures: DataFrame) -> DataFrame:
    """Find each part's entry and exit states on the optimal path, and the preceding role.

    The path is solved first across stretches (groups of consecutive parts), then within each one,
    so the per-conversation task receives only one small row per million turns.
    """

    @arrow_udf("array<array<bigint>>")
    def compute_weights(
        initials: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (initials, faults, is_last))
        return pa.array(map(crossing_weights, *columns), pa.list_(pa.list_(pa.int64())))

    part_weights = signatures.select(
        *_PART_KEY,
        expr("right(initials, 1) AS last_initial"),
        compute_weights("initials", "faults", expr("part = last_part")).alias(
            "weights"
        ),
    )
    stretch_id = f"monotonically_increasing_id() DIV {PARTS_PER_STRETCH}"
    key = ["conv_id", "stretch"]
    parts = settle(
        project(settle(part_weights).orderBy(*_PART_KEY), "*", stretch=stretch_id)
    )
    stretches = project(
        parts.groupBy(key).applyInArrow(_merge_part_weights, parts.schema),
        "*",
        **_DEFAULT_BOUNDARY_STATES,
    )
    stretch_states = (
        stretches.groupBy("conv_id")
        .applyInArrow(_assign_part_states, _TRANSITIONS_SCHEMA)
        .drop("part")
    )
    return (
        join_lookup(parts, stretch_states, key)
        .groupBy(key)
        .applyInArrow(_assign_part_states, _TRANSITIONS_SCHEMA)
        .drop("stretch")
    )


def _merge_part_weights(parts: pa.Table) -> pa.Table:
    """Merge the transition weights of consecutive parts and return them on the last part's row."""
    rows = sorted(parts.to_pylist(), key=itemgetter("part"))
    weights = merge_transition_weights([row["weights"] for row in rows])
    return pa.Table.from_pylist([rows[-1] | {"weights": weights}], parts.schema)


def _assign_part_states(parts: pa.Table) -> pa.Table:
    """Replace the group-level boundary states on consecutive parts with per-part states."""
    rows = sorted(parts.to_pylist(), key=itemgetter("part"))
    states = find_boundary_states(
        [row["weights"] for row in rows], rows[0]["entry"], rows[0]["leave"]
    )
    previous_initial = rows[0]["initial_before"]
    for row, (entry_state, exit_state) in zip(rows, pairwise(states), strict=True):
        row.update(entry=entry_state, leave=exit_state, initial_before=previous_initial)
        previous_initial = row["last_initial"]
    return pa.Table.from_pylist(
        rows, parts.drop_columns(["weights", "last_initial"]).schema
    )


def _apply_repairs(parts: DataFrame) -> DataFrame:
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    roles = "initial_before || initials"
    source = "get(said, it.row)"
    turn = f"struct(coalesce(it.role, {source}.role) AS role, coalesce({source}.text, '') AS text)"
    return project(
        parts.withColumn(
            "plan", _plan_repair(struct("initials", "faults", "entry", "leave"))
        ),
        *_PART_KEY,
        "is_whole",
        **{
            name: f"bigint(regexp_count(faults, '{code}'))"
            for name, code in fault_codes.items()
        },
        illegal=f"length({roles}) - 1L - regexp_count({roles}, '(?=su|ua|au).')",
        cost="plan.cost",
        audit="plan.audit",
        repaired=f"transform(plan.turns, it -> {turn})",
    )


def _plan_repair(signature: Column) -> Column:
    @arrow_udf(_PLAN_DDL)
    def build_plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the plans because most conversations share a few signatures.
        @lru_cache(maxsize=2**12)
        def solve(
            initials: str, faults: str, entry_state: int, exit_state: int
        ) -> tuple:
            cost, audit = find_min_cost_edits(initials, faults, entry_state, exit_state)
            return cost, audit, list(apply_edits(audit, initials, entry_state))

        for signatures in batches:
            fields = (field.to_pylist() for field in signatures.flatten())
            yield pa.array(map(solve, *fields), _PLAN_ARROW_TYPE)

    return build_plans(signature)
