"""Split conversations into consecutive chunks that are small enough to fit in one row."""

from pyspark.sql import DataFrame

from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

TURN_COLUMNS = ("conv_id", "turn", "role", "text")

_BLOCK_KEY = ["conv_id", "block"]


def with_parts(
    turns: DataFrame, max_rows: int, *, nulls_first: bool = False
) -> DataFrame:
    """Return `TURN_COLUMNS` plus `part`, an array sort key for the chunks of a conversation.

    Turns are ordered by turn number, role and text. Each chunk has at most `max_rows` rows and is
    usually a block of that many turn numbers, which requires no sort. Only blocks that exceed the
    limit because of duplicate or null turn numbers are globally sorted and split by row position.
    """
    block_expr = (
        f"coalesce(turn DIV {max_rows}, {-(2**63) if nulls_first else 2**63 - 1})"
    )
    bucketed = project(turns, *TURN_COLUMNS, block=block_expr)
    block_sizes = aggregate(bucketed, _BLOCK_KEY, n_rows="count(*)")
    oversized_blocks = settle(
        block_sizes.filter(f"n_rows > {max_rows}").select(*_BLOCK_KEY)
    )
    if oversized_blocks.isEmpty():
        return project(bucketed, *TURN_COLUMNS, part="array(block, 0L)")

    row_id = "monotonically_increasing_id()"
    # Adding a row ID first lets the sort distribute even exact duplicates across partitions.
    skewed = settle(
        project(
            join_lookup(bucketed, oversized_blocks, _BLOCK_KEY, "left_semi"),
            "*",
            copy=row_id,
        )
    )
    ordered = skewed.orderBy(*TURN_COLUMNS, "copy")
    chunked = settle(
        project(ordered, *TURN_COLUMNS, part=f"array(block, {row_id} DIV {max_rows})")
    )
    non_skewed = join_lookup(bucketed, oversized_blocks, _BLOCK_KEY, "left_anti")
    return union_by_name(
        [chunked, project(non_skewed, *TURN_COLUMNS, part="array(block, 0L)")]
    )
