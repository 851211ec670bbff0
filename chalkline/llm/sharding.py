"""Size-balanced sharding using range partitioning with sampled splitters.

Records are ordered by key hash. Splitters (range boundaries) from a size-weighted sample divide
them into ranges small enough for one task to sort, and oversized ranges are resampled and split
again. The measured range sizes then determine each record's exact offset, and hence its shard.
"""

import json
from bisect import bisect_right
from itertools import accumulate, count, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from chalkline.functions.expressions import double, is_in
from chalkline.llm.corpus import get_shuffle_partitions
from chalkline.operators.frames import aggregate, project
from chalkline.storage.scratch import settle

# UTF-8 byte length of the text plus a fixed overhead for its id and framing.
RECORD_SIZE = "coalesce(bigint(octet_length(text)), 0) + 16"

# Together these cap the sample collected to the driver at about half a million keys.
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 16

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def assign_shards(
    records: DataFrame,
    n_shards: int,
    *,
    key: str = "text",
    size: str = RECORD_SIZE,
    tie_break: str = "doc_id",
    whole_group_share: float = 0.02,
) -> DataFrame:
    """Add `shard` (int, zero-based) and `slot` (bigint, consecutive from 0 within each shard).

    `key`, `size` and `tie_break` are SQL expressions. Records with the same key are adjacent and
    share a shard unless their total size exceeds `whole_group_share` of a shard. A shard's size
    differs from the mean by at most that fraction or the largest record. The result is
    deterministic and independent of input partitioning.

    Null keys form one group, and a size that is null or below 1 counts as 1. Duplicate rows each
    get a slot, empty input returns no rows, and existing `shard` and `slot` columns are replaced.
    A very long text is never split and may leave adjacent shards empty.

    The range count is capped at roughly `MAX_RANGES`. Above 4 TB of input, ranges therefore exceed
    128 MB (3 GB at 100 TB) and their sorts spill; to avoid this, shard only ids and sizes.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = project(
        records.drop("shard", "slot"),
        record="struct(*)",
        place=f"array(xxhash64({key}), xxhash64({tie_break}))",
        size=f"greatest(bigint({size}), 1)",
    )
    sizes = settle(keyed.drop("record"))
    total_size = sizes.selectExpr("coalesce(sum(size), 1)").first()[0]
    max_unsplit_size = whole_group_share * total_size / n_shards
    n_ranges = min(4 * max(n_shards, get_shuffle_partitions(records)), MAX_RANGES)
    splitters, range_stats = choose_splitters(
        sizes, total_size / n_ranges, max_unsplit_size
    )

    ranked = _with_offsets(
        project(keyed, "*", range=_build_range_index_expr(splitters)), range_stats
    )
    midpoint_expr = f"IF(group_size <= {double(max_unsplit_size)}, group_end - group_size / 2, own_end - size / 2)"
    shard_expr = (
        f"least(int({midpoint_expr} * {double(n_shards / total_size)}), {n_shards - 1})"
    )
    sharded = project(ranked, "record", "rank", shard=shard_expr)
    shard_starts = broadcast(aggregate(sharded, ["shard"], first_rank="min(rank)"))
    assignments = project(
        sharded.join(shard_starts, "shard"), "record", "shard", slot="rank - first_rank"
    )
    return assignments.select("record.*", "shard", "slot")


def write_shards(
    records: DataFrame, path: str, n_shards: int, **options: object
) -> None:
    """Write one Parquet file per `shard=<n>`, sorted by slot, to the new directory `path`."""
    sharded = assign_shards(records, n_shards, **options).repartitionById(
        n_shards, "shard"
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def choose_splitters(
    sizes: DataFrame, target: float, whole_group: float
) -> tuple[list[tuple[int, int]], list[Row]]:
    """Divide (place, size) rows into ranges of about `target`; return splitters and range stats.

    A range larger than twice the target is oversized. It is split between keys if it has several,
    or within its single key if its size exceeds `whole_group`. Each sampling round splits every
    such range, falling back to its maximum `place` if the sample yields no usable splitter, until
    none remain.
    """
    splitters: list[tuple[int, int]] = []
    range_stats = _collect_range_loads(sizes, splitters)
    for iteration in count():
        oversized = {
            stats.range: stats
            for stats in range_stats
            if stats.size > 2 * target
            and stats.low != stats.high
            and (stats.low[0] != stats.high[0] or stats.size > whole_group)
        }
        if not oversized:
            break
        oversized_df = sizes.filter(
            is_in(_build_range_index_expr(splitters), oversized)
        )
        sample = _sample(oversized_df, target / SAMPLES_PER_RANGE, iteration)
        samples_by_range: dict[int, list[Row]] = {
            range_id: [] for range_id in oversized
        }
        for row in sample:
            samples_by_range[bisect_right(splitters, tuple(row.place))].append(row)
        new_splitters = (
            _choose_quantile_splitters(samples_by_range[range_id], stats, target)
            for range_id, stats in oversized.items()
        )
        splitters = sorted(set(splitters).union(*new_splitters))
        range_stats = _collect_range_loads(sizes, splitters)
    return splitters, range_stats


def _sample(sizes: DataFrame, bytes_per_sample: float, seed: int) -> list[Row]:
    """Sample about one `place` per `bytes_per_sample`, sorted and weighted by bytes represented."""
    uniform = f"pmod(xxhash64(place, {seed}), {2**53}) / {double(2**53)}"
    sampled = sizes.filter(f"{uniform} * {double(bytes_per_sample)} < size")
    weighted = aggregate(
        sampled, ["place"], weight=f"sum(greatest(size, {double(bytes_per_sample)}))"
    )
    return sorted(weighted.collect())


def _choose_quantile_splitters(
    sample: list[Row], stats: Row, target: float
) -> set[tuple[int, int]]:
    candidates, running_weight = set(), 0.0
    within_key = stats.low[0] == stats.high[0]
    for start, rows in groupby(sample, lambda row: _splitter_at(row.place, within_key)):
        weight = sum(row.weight for row in rows)
        running_weight += weight
        if running_weight > target:
            candidates.add(start)
            running_weight = weight
        if weight > target and not within_key:
            candidates.add((start[0], _HIGHEST))
    in_range = {
        splitter
        for splitter in candidates
        if tuple(stats.low) < splitter <= tuple(stats.high)
    }
    return in_range or {_splitter_at(stats.high, within_key)}


def _splitter_at(place: list[int], within_key: bool) -> tuple[int, int]:
    return place[0], place[1] if within_key else _LOWEST


def _collect_range_loads(
    sizes: DataFrame, splitters: list[tuple[int, int]]
) -> list[Row]:
    with_range = project(sizes, "*", range=_build_range_index_expr(splitters))
    agg_exprs = dict(
        size="sum(size)", n_rows="count(*)", low="min(place)", high="max(place)"
    )
    return sorted(aggregate(with_range, ["range"], **agg_exprs).collect())


def _build_range_index_expr(splitters: list[tuple[int, int]]) -> str:
    """Build SQL that counts the splitters at or below `place` using binary search."""
    splitters_expr = f"from_json('{json.dumps(splitters)}', 'array<array<bigint>>')"
    steps = ", ".join(str(2**bit) for bit in range(len(splitters).bit_length(), -1, -1))
    step_expr = f"IF(try_element_at({splitters_expr}, below + step) <= place, below + step, below)"
    return f"aggregate(array({steps}), 0, (below, step) -> {step_expr})"


def _with_offsets(df: DataFrame, range_stats: list[Row]) -> DataFrame:
    """Add each record's global rank and the end byte offsets of the record and its key group."""
    offsets = zip(
        (stats.range for stats in range_stats),
        accumulate((stats.size for stats in range_stats), initial=0),
        accumulate((stats.n_rows for stats in range_stats), initial=0),
    )
    offsets_expr = f"from_json('{json.dumps(list(offsets))}', 'array<array<bigint>>')"
    range_starts = project(
        df.sparkSession.sql(f"SELECT explode({offsets_expr}) AS start"),
        range="int(start[0])",
        size_before="start[1]",
        rows_before="start[2]",
    )
    record_window = (
        "OVER (PARTITION BY range ORDER BY key, tie, size ROWS UNBOUNDED PRECEDING)"
    )
    group_window = "OVER (PARTITION BY range ORDER BY key RANGE {})"
    keyed = project(df, "record", "range", "size", key="place[0]", tie="place[1]")
    return project(
        keyed.join(broadcast(range_starts), "range"),
        "record",
        "size",
        rank=f"rows_before + count(*) {record_window}",
        own_end=f"size_before + sum(size) {record_window}",
        group_end=f"size_before + sum(size) {group_window.format('UNBOUNDED PRECEDING')}",
        group_size=f"sum(size) {group_window.format('CURRENT ROW')}",
    )
