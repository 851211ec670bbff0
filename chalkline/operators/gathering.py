"""Skew-aware partitioning by key, so that several per-key steps can share one shuffle."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.expressions import is_in
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.frequent import find_heavy_hitter_candidates
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

ROWS_PER_TASK = 250_000
SPLIT_BYTES = 2**24

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# A key is hot if it fills a task by itself and meets this minimum row count and approximate share.
_HOT_KEY_MIN_ROWS = 10_000
_HOT_KEY_ONE_IN = 500


def partition_by_key(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Split `df` into one or two parts with disjoint keys. Callers apply the same steps to each.

    The first part is repartitioned by `keys` into tasks of at most about `ROWS_PER_TASK` rows, so
    aggregates and windows that include the keys run in bounded memory with no further shuffle. The
    second holds any hot keys and keys containing a null. It is not repartitioned, which allows
    map-side aggregation. Results do not depend on which part a key is in. `df` is read repeatedly.
    """
    has_null_key = f"({' OR '.join(f'{key} IS NULL' for key in keys)})"
    key_hash = f"xxhash64({', '.join(keys)})"
    hashed_df = project(df, _is_null=has_null_key, _hash=key_hash)
    candidates = find_heavy_hitter_candidates(
        hashed_df, ["_is_null"], "_hash", _HOT_KEY_ONE_IN
    ).collect()
    row_counts = {row["_is_null"]: row.n_total for row in candidates}
    n_rows = row_counts.get(False, 0)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, math.ceil(n_rows / ROWS_PER_TASK))
    hot_key_threshold = max(n_rows / n_tasks, _HOT_KEY_MIN_ROWS)
    hot_key_hashes = [
        row["_hash"] for row in candidates if (row.estimate or 0) > hot_key_threshold
    ]
    if not hot_key_hashes and True not in row_counts:
        return [df.repartition(n_tasks, *keys)]
    is_hot_or_null = f"({has_null_key} OR {is_in(key_hash, hot_key_hashes)})"
    return [
        df.filter(f"NOT {is_hot_or_null}").repartition(n_tasks, *keys),
        df.filter(is_hot_or_null),
    ]


def partition_with_totals(
    df: DataFrame, keys: Sequence[str], /, **measures: str
) -> list[DataFrame]:
    """Apply `partition_by_key` and add each name=aggregate, computed per key, to every row."""
    return with_key_totals(partition_by_key(df, keys), keys, **measures)


def with_key_totals(
    parts: Sequence[DataFrame], keys: Sequence[str], /, **measures: str
) -> list[DataFrame]:
    """Add per-key aggregates to `parts` that `partition_by_key` has already split by `keys`."""
    partitioned_df, *skewed_parts = parts
    key_window = f"OVER (PARTITION BY {', '.join(keys)})"
    return [
        project(
            partitioned_df,
            "*",
            **{name: f"{expr} {key_window}" for name, expr in measures.items()},
        ),
        *(
            join_lookup(part, aggregate(part, keys, **measures).hint("merge"), keys)
            for part in skewed_parts
        ),
    ]


def materialize_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Union and materialize `parts`, scanning at most `SPLIT_BYTES` of input files per task.

    A task that feeds a shuffle of many partitions buffers all its rows, uncompressed, until it ends.
    """
    df = union_by_name(parts)
    spark = df.sparkSession
    original_setting = spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if max_partition_bytes <= SPLIT_BYTES:
        return settle(df)
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, SPLIT_BYTES)
    try:
        return settle(df)
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, original_setting)
