"""Exact deduplication of an append-only Parquet directory using stateful streaming.

Two streaming queries run in sequence. The first reads each new text once and logs its digest and
location. The second stores the id and location of the first document per digest in RocksDB, with no
expiry. A document that matches this state counts as a duplicate only after both texts have been
fetched from their locations and compared byte for byte. Large duplicate groups are salted to
distribute their comparisons across tasks.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, replace, struct

from chalkline.llm.corpus import ascii_lower
from chalkline.llm.salting import salted_join
from chalkline.llm.sieve import split_by_bloom_filter
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.storage.scratch import RollingCheckpoint, new_scratch_dir, settle
from chalkline.storage.tables import StoredTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

_INPUT_SCHEMA = "doc_id bigint, sha256 binary, locator struct<file:string,row:bigint>"
# `variant` is null for a digest's first text and its duplicates; on a collision it holds the text.
_MEMBERS_SCHEMA = f"{_INPUT_SCHEMA}, digest binary, variant string"


class ExactDeduplicator:
    """Groups duplicate texts in `feed`, a Parquet file or directory with doc_id and text.

    Texts are duplicates if identical after lowercasing A-Z. Null is treated as empty, and long
    texts are compared in full. Files may be added to the feed but must not change afterwards,
    because the state references their rows. Restarting with the same `state_dir` resumes from the
    last checkpoint.

    The state is keyed by the first `digest_bytes` of a text's SHA-256. Fewer bytes reduce the state
    size and cause more comparisons, but never change the result.
    """

    def __init__(
        self, spark: SparkSession, feed: str, state_dir: str, digest_bytes: int = 16
    ) -> None:
        self._spark = spark
        self._feed = feed.rstrip("/")
        self._state_dir = state_dir
        self._digest_bytes = digest_bytes
        self._members = StoredTable(spark, f"{state_dir}/members", _MEMBERS_SCHEMA)
        self._batches = RollingCheckpoint(spark)

    def catch_up(self) -> DataFrame:
        """Process all newly available files, then stop and return `groups`."""
        self._log_arrivals()
        self._match_arrivals()
        return self.groups()

    def groups(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, sha256 and locator for each processed row.

        Exactly one row per group is kept: the one with the largest doc_id. Null ids rank lowest,
        and ties keep the last row. An empty feed returns no rows.
        """
        members = self._members.read()
        group_key = ["digest", "variant"]
        representatives = aggregate(
            members,
            group_key,
            keeper="max(struct(doc_id, locator))",
            group_size="count(*)",
        )
        return salted_join(members, representatives, group_key, "locator").selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "sha256",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated feed with all its columns. Very few kept rows are shuffled."""
        source_df = self._spark.read.parquet(_escape_glob(self._feed))
        records = source_df.select(
            struct("*").alias("record"), _build_locator(source_df).alias("locator")
        )
        duplicates = settle(self.groups().filter("NOT kept").select("locator"))
        candidates, non_candidates = split_by_bloom_filter(
            records, duplicates, "locator"
        )
        false_positives = candidates.join(
            duplicates.hint("shuffle_hash"), "locator", "left_anti"
        )
        return union_by_name([non_candidates, false_positives]).select("record.*")

    def _log_arrivals(self) -> None:
        # A streaming source treats a plain path as a directory; a glob can also match one file.
        parent, slash, name = _escape_glob(self._feed).rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
        reader = self._spark.readStream.schema(self._spark.read.parquet(pattern).schema)
        new_records = project(
            _with_locator(reader.parquet(pattern)),
            "doc_id",
            "locator",
            sha256=f"unhex(sha2({ascii_lower('text')}, 256))",
        )
        new_records.writeStream.trigger(availableNow=True).start(
            f"{self._state_dir}/arrivals",
            "parquet",
            checkpointLocation=f"{self._state_dir}/checkpoints/arrivals",
        ).awaitTermination()

    def _match_arrivals(self) -> None:
        log_stream = self._spark.readStream.schema(_INPUT_SCHEMA).parquet(
            f"{self._state_dir}/arrivals"
        )
        new_records = project(
            log_stream, "*", digest=f"substring(sha256, 1, {self._digest_bytes})"
        )
        # Order by batch timestamp first so that a later record never replaces the state entry.
        timestamped = project(new_records, "*", seen_at="current_timestamp()")
        state_entries = aggregate(
            timestamped, ["digest"], entry="min(struct(seen_at, doc_id, locator))"
        )
        writer = (
            union_by_name(
                [
                    new_records,
                    project(state_entries, "digest", original="entry.locator"),
                ]
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._state_dir}/checkpoints/digests")
            .foreachBatch(
                lambda batch_df, batch_id: self._store(batch_df, str(batch_id))
            )
            .trigger(availableNow=True)
        )
        with _override_conf(self._spark, _ROCKSDB_STATE_CONF):
            query = writer.start()
        query.awaitTermination()

    def _store(self, batch_df: DataFrame, batch: str) -> None:
        # Materialize even an already stored batch, since the state only advances when it is computed.
        batch_df = self._batches.settle(batch_df)
        if batch in self._members.manifest().batches:
            return
        state_entries = batch_df.filter("original IS NOT NULL").select(
            "digest", "original"
        )
        new_records = batch_df.filter("original IS NULL").drop("original")
        matched = settle(salted_join(new_records, state_entries, ["digest"], "locator"))
        candidates = matched.filter("locator != original")
        members = union_by_name(
            [matched.filter("locator = original"), _assign_variants(candidates)]
        )
        self._members.append(members, [batch])


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` with `ExactDeduplicator`, keeping one row per group with all columns."""
    spark = docs.sparkSession
    scratch_dir = new_scratch_dir(spark, "exact-dedup")
    docs.write.parquet(f"{scratch_dir}/feed", compression="zstd")
    deduplicator = ExactDeduplicator(
        spark, f"{scratch_dir}/feed", f"{scratch_dir}/state"
    )
    deduplicator.catch_up()
    return deduplicator.survivors()


def _assign_variants(candidates: DataFrame) -> DataFrame:
    """Add `variant` by comparing each candidate with the first text seen for its digest."""
    join_key = ["digest", "salt"]
    originals = project(candidates, *join_key, locator="original").distinct()
    fetched = _fetch_texts(union_by_name([candidates, originals]))
    first_texts = project(
        fetched.filter("original IS NULL"), *join_key, first_text="text"
    )
    pairs = fetched.filter("original IS NOT NULL").join(
        first_texts.hint("merge"), join_key
    )
    lower_text = ascii_lower("text")
    lower_first_text = ascii_lower("first_text")
    variant = f"IF(text = first_text OR {lower_text} = {lower_first_text}, NULL, {lower_text})"
    return project(pairs, *candidates.columns, variant=variant)


def _fetch_texts(df: DataFrame) -> DataFrame:
    """Add the text at each locator, reading only the referenced files and shuffling few extra rows."""
    file_counts = aggregate(df, ["locator.file"], n_rows="count(*)").collect()
    if not file_counts:
        return project(df, "*", text="''")
    source_df = df.sparkSession.read.parquet(
        *(_escape_glob(unquote(row.file)) for row in file_counts)
    )
    texts, _ = split_by_bloom_filter(
        _with_locator(source_df).select("locator", "text"), df, "locator"
    )
    fetched = settle(texts.join(df.hint("shuffle_hash"), "locator"))
    if fetched.count() != sum(row.n_rows for row in file_counts):
        raise RuntimeError("a file of the feed has changed since it was read")
    return fetched


def _with_locator(df: DataFrame) -> DataFrame:
    return df.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("coalesce(string(text), '') AS text"),
        _build_locator(df).alias("locator"),
    )


def _build_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    # Streaming and batch reads format URIs without a host differently, so normalize them.
    file_path = replace(metadata["file_path"], lit(":///"), lit(":/"))
    return struct(file_path.alias("file"), metadata["row_index"].alias("row"))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
