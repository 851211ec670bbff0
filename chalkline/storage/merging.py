"""Keyed tables that are updated incrementally, with each batch writing only its own rows."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.tables import RETENTION, Manifest, StoredTable

# Maximum row count for which a batch's keys are broadcast.
SMALL_BATCH_ROWS = 100_000


class MergingTable(StoredTable):
    """A table that applies named batches of upserts exactly once.

    `merge` reduces the rows of each key to a single row and must not depend on their order or
    grouping. Rows are hash-bucketed by `unit`, which is all or part of the key. The first batch
    fixes the bucket count: `n_buckets`, defaulting to the session's shuffle partition count.
    Batches append to their buckets without rewriting existing data. Rows are merged on read, so
    call `compact` once many batches have accumulated.

    All batch names are tracked unless `replays_last_only` is set. That option suits streams, which
    only ever replay the latest batch and may run for a very large number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        unit: Sequence[str],
        *,
        n_buckets: int | None = None,
        replays_last_only: bool = False,
        retention: timedelta = RETENTION,
    ) -> None:
        bucketed_schema = f"{schema}, bucket int"
        super().__init__(
            spark, path, bucketed_schema, partition_by="bucket", retention=retention
        )
        self._merge = merge
        self._unit = list(unit)
        self._n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._replays_last_only = replays_last_only

    def read(self) -> DataFrame:
        """Read the current snapshot, merged to one row per key."""
        return self._merged(self.manifest())

    def upsert(
        self,
        rows: DataFrame,
        batch: str,
        before_commit: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Upsert `rows`, unless `batch` has already been committed.

        To update results derived per bucketing key, pass `before_commit(existing_df, incoming_df)`.
        It receives the existing rows for the affected keys and the batch's rows. The batch is only
        committed afterwards, so a retry after a failure repeats the callback with the same rows.
        """
        manifest = self.manifest()
        if batch in manifest.batches:
            return
        n_buckets = manifest.n_buckets or self._n_buckets
        version = self._write_buckets(rows, n_buckets)
        if before_commit:
            incoming_df = self._read([version]).drop("bucket")
            before_commit(
                self._stored_beside(incoming_df, version, manifest), incoming_df
            )
        batches = [batch] if self._replays_last_only else [*manifest.batches, batch]
        self._commit(version, Manifest([*manifest.parts, version], batches, n_buckets))

    def compact(self) -> None:
        """Rewrite the table with one row per key, without changing query results."""
        manifest = self.manifest()
        if len(manifest.parts) > 1:
            version = self._write_buckets(self._merged(manifest), manifest.n_buckets)
            self._commit(version, replace(manifest, parts=[version]))

    def _stored_beside(
        self, incoming_df: DataFrame, version: str, earlier: Manifest
    ) -> DataFrame:
        bucket_suffixes = tuple(f"/{name}" for name in self._by_partition([version]))
        partition_dirs = (
            path for part in earlier.parts for path in self._partitions_in(part)
        )
        pruned_df = self._read(
            [path for path in partition_dirs if path.endswith(bucket_suffixes)]
        )
        keys_df = incoming_df.select(*self._unit).distinct()
        return self._merge(
            join_lookup(pruned_df.drop("bucket"), keys_df, self._unit, "left_semi")
        )

    def _merged(self, manifest: Manifest) -> DataFrame:
        df = self._read(manifest.parts).drop("bucket")
        return self._merge(df).select(df.columns)

    def _write_buckets(self, rows: DataFrame, n_buckets: int) -> str:
        bucket_expr = f"int(pmod(xxhash64({', '.join(self._unit)}), {n_buckets}))"
        # Rebalance to write one file per small bucket and split skewed buckets across tasks.
        return self._write(
            project(rows, "*", bucket=bucket_expr).hint("rebalance", "bucket")
        )


class MergeOnReadTable(MergingTable):
    """A table that appends batches without a shuffle, for batches that would touch every bucket.

    The `before_commit` callback receives the existing rows unmerged, and filtered to the affected
    keys only if the batch is small. It can then merge and compare both inputs in a single shuffle.
    """

    def _stored_beside(
        self, incoming_df: DataFrame, version: str, earlier: Manifest
    ) -> DataFrame:
        existing_df = self._read(earlier.parts).drop("bucket")
        if not earlier.parts or incoming_df.count() > SMALL_BATCH_ROWS:
            return existing_df
        keys_df = incoming_df.select(*self._unit).hint("broadcast")
        return join_lookup(existing_df, keys_df, self._unit, "left_semi")

    def _write_buckets(self, rows: DataFrame, n_buckets: int) -> str:
        return self._write(project(rows, "*", bucket="0"))


class UpsertTable(MergingTable):
    """A keyed table with last-write-wins semantics."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        deduplicate = partial(_get_latest_records, key=key)
        super().__init__(
            spark,
            path,
            f"{schema}, revision int",
            deduplicate,
            key,
            replays_last_only=True,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return super().read().drop("revision")

    def revise(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must have one row per key. This operation is idempotent."""
        revision = str(self._next_number())
        self.upsert(project(rows, "*", revision=revision), revision)


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    value_columns = ", ".join(name for name in rows.columns if name not in key)
    latest_df = aggregate(
        rows, key, newest=f"max_by(struct({value_columns}), revision)"
    )
    return project(latest_df, *key, "newest.*")
