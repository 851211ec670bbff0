"""Storage tests: atomic writes, lossless text round trips and cleanup scoped to each writer."""

import csv
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from chalkline.operators.frames import aggregate, project
from chalkline.sources.schemas import SchemaMismatchError
from chalkline.storage import tables
from chalkline.storage.merging import MergingTable, UpsertTable
from chalkline.storage.outputs import Output, OutputFolder
from chalkline.storage.scratch import (
    CHECKPOINT_DIR_CONF,
    RollingCheckpoint,
    cleanup_scratch_dirs,
    settle,
    get_checkpoint_root,
)
from chalkline.storage.tables import StoredTable
from tests.support import list_csv_files, create_df, collect_by_key, rows

COUNTS_SCHEMA = "system bigint, n bigint"


def add_up(counts):
    return aggregate(counts, ["system"], n="sum(n)")


def create_failing_counts_df(spark):
    """Return a DataFrame whose last partition fails while the others are being written."""
    return project(
        spark.range(0, 8, 1, 4), system="id", n="IF(id = 7, raise_error('stop'), id)"
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        " padded ",
        "Río",
        "x" * 5000,
        "two\nlines",
        "\r\n",
        "#",
        "\\",
        "",
    ]
    records = [(i, text, i / 3) for i, text in enumerate(texts)] + [(None, None, None)]
    schema = "id int, text string, x double"
    table = StoredTable(spark, tmp_path, schema, file_format="csv")
    assert set(
        rows(table.replace(create_df(spark, schema, records).coalesce(1)))
    ) == set(records)

    with list_csv_files(table)[0].open(encoding="utf-8", newline="") as file:
        header, *csv_rows = csv.reader(file)
    assert header == ["id", "text", "x"]
    assert [row[1] for row in csv_rows[:-1]] == texts
    assert csv_rows[-1] == ["", "", ""]


def test_direct_read_returns_only_last_committed_write(spark, tmp_path):
    def publish(counts):
        StoredTable(
            spark, tmp_path, COUNTS_SCHEMA, file_format="csv", partition_by="system"
        ).replace(counts)

    def read_csv_rows():
        return rows(spark.read.csv(str(tmp_path), header=True), "system", "n")

    publish(create_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 2)]))
    with pytest.raises(Exception, match="stop"):
        publish(create_failing_counts_df(spark))
    assert read_csv_rows() == [(1, "1"), (2, "2")]
    publish(create_df(spark, COUNTS_SCHEMA, [(2, 9)]))
    assert read_csv_rows() == [(2, "9")]
    assert [path.name for path in tmp_path.glob("version=*/system=*")] == ["system=2"]
    assert (tmp_path / "_superseded" / "version=1" / "system=1").is_dir()


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    def create_table():
        return StoredTable(
            spark,
            tmp_path,
            COUNTS_SCHEMA,
            partition_by="system",
            retention=timedelta(hours=1),
        )

    def write_at(writer, minute):
        monkeypatch.setattr(
            tables, "time", SimpleNamespace(monotonic=lambda: 60 * minute)
        )
        writer.replace_partitions(create_df(spark, COUNTS_SCHEMA, [(1, minute)]))
        return writer.read()

    write_at(create_table(), 0)
    writer = create_table()
    snapshot_df = write_at(writer, 0)
    for minute in (100, 159):
        write_at(writer, minute)
    assert rows(snapshot_df) == [(1, 0)]
    write_at(writer, 160)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={n}" for n in (1, 3, 4, 5)
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path, COUNTS_SCHEMA)
    assert rows(table.read()) == []
    table.replace(create_df(spark, COUNTS_SCHEMA, [(1, 1)]))
    with pytest.raises(Exception, match="stop"):
        table.replace(create_failing_counts_df(spark))
    assert rows(table.read()) == [(1, 1)]
    assert rows(table.replace(create_df(spark, COUNTS_SCHEMA, [(3, 3)]))) == [(3, 3)]


def test_write_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(
        SchemaMismatchError, match="system is int, expected bigint; n is missing"
    ):
        StoredTable(spark, tmp_path, COUNTS_SCHEMA).replace(
            create_df(spark, "system int", [(1,)])
        )
    assert not list(tmp_path.iterdir())


def test_replace_partitions_overwrites_only_written_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, COUNTS_SCHEMA, partition_by="system")
    table.replace_partitions(create_df(spark, COUNTS_SCHEMA, [(1, 1), (1, 2), (2, 3)]))
    table.replace_partitions(create_df(spark, COUNTS_SCHEMA, [(1, 9), (3, 9)]))
    assert rows(table.read()) == [(1, 9), (2, 3), (3, 9)]


def test_upsert_is_idempotent_per_batch_id(spark, tmp_path):
    table = MergingTable(spark, tmp_path, COUNTS_SCHEMA, add_up, ["system"])
    for batch_id in "abacb":
        table.upsert(
            create_df(spark, COUNTS_SCHEMA, [(1, 1), (ord(batch_id), 5)]), batch_id
        )
    table.upsert(create_df(spark, COUNTS_SCHEMA, []), "empty")
    assert collect_by_key(table.read(), "system", "n") == {
        1: 3,
        **{ord(batch_id): 5 for batch_id in "abc"},
    }


def test_single_key_upsert_reads_only_its_bucket(spark, tmp_path):
    input_files = set()

    def record_input_files(stored_df, incoming_df):
        input_files.update(stored_df.inputFiles() + incoming_df.inputFiles())

    all_keys_df = project(spark.range(3000), system="id", n="1L")
    MergingTable(
        spark, tmp_path, COUNTS_SCHEMA, add_up, ["system"], n_buckets=16
    ).upsert(all_keys_df, "all")
    table = MergingTable(
        spark, tmp_path, COUNTS_SCHEMA, add_up, ["system"], n_buckets=5
    )
    assert len(table.read().inputFiles()) == 16
    table.upsert(create_df(spark, COUNTS_SCHEMA, [(7, 10)]), "one", record_input_files)
    assert len(table.read().inputFiles()) == 17
    assert (
        len(input_files) == 2
        and len({Path(file).parent.name for file in input_files}) == 1
    )
    assert collect_by_key(table.read(), "system", "n") == {
        **dict.fromkeys(range(3000), 1),
        7: 11,
    }


def test_multi_bucket_upsert_writes_only_delta_until_compaction(spark, tmp_path):
    def get_table_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    table = MergingTable(
        spark, tmp_path, COUNTS_SCHEMA, add_up, ["system"], n_buckets=4
    )
    all_keys_df, subset_df = (
        project(spark.range(0, 200_000, step), system="id", n="1L") for step in (1, 100)
    )
    table.upsert(all_keys_df, "all")
    initial_bytes = get_table_bytes()
    table.upsert(subset_df, "some")
    assert get_table_bytes() - initial_bytes < 0.02 * initial_bytes
    table.compact()
    table.upsert(subset_df, "some")
    assert spark.read.parquet(*table.locations()).count() == 200_000
    assert rows(table.read().groupBy("n").count()) == [(1, 198_000), (2, 2000)]


def test_upsert_callback_receives_only_affected_rows_and_reruns_after_failure(
    spark, tmp_path
):
    table = MergingTable(
        spark, tmp_path, COUNTS_SCHEMA, add_up, ["system"], n_buckets=1
    )
    table.upsert(create_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 2)]), "first")
    calls = []

    def record_and_fail_once(stored_df, incoming_df):
        calls.append((rows(stored_df), rows(incoming_df)))
        if len(calls) == 1:
            raise InterruptedError

    def upsert_second_batch():
        table.upsert(
            create_df(spark, COUNTS_SCHEMA, [(2, 10)]), "second", record_and_fail_once
        )

    with pytest.raises(InterruptedError):
        upsert_second_batch()
    assert rows(table.read()) == [(1, 1), (2, 2)]
    upsert_second_batch()
    upsert_second_batch()
    assert calls == [([(2, 2)], [(2, 10)])] * 2
    assert rows(table.read()) == [(1, 1), (2, 12)]


def test_upsert_table_keeps_latest_revision_including_nulls(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, COUNTS_SCHEMA, ["system"])
    table.revise(create_df(spark, COUNTS_SCHEMA, [(1, 9), (2, 9), (3, 9)]))
    table.revise(create_df(spark, COUNTS_SCHEMA, [(1, 5)]))
    table.compact()
    table.revise(create_df(spark, COUNTS_SCHEMA, [(1, 1), (2, None)]))
    assert rows(table.read()) == [(1, 1), (2, None), (3, 9)]


def test_dated_outputs_are_stored_per_day(spark, tmp_path):
    output_spec = Output("counts", COUNTS_SCHEMA, dated=True)
    folders = [OutputFolder(spark, str(tmp_path), date(2017, 9, day)) for day in (1, 2)]
    for n, folder in enumerate(folders):
        folder.publish(output_spec, create_df(spark, COUNTS_SCHEMA, [(1, n)]))
    assert [rows(folder.table(output_spec).read()) for folder in folders] == [
        [(1, 0)],
        [(1, 1)],
    ]
    assert (tmp_path / "counts_2017-09-02").is_dir()


def test_checkpoint_is_written_to_shared_dir(spark):
    checkpointed_df = settle(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in file
        for file in checkpointed_df.inputFiles()
    )
    assert rows(checkpointed_df) == [(0,), (1,), (2,)]


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint(spark)
    first_df = checkpoint.settle(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert rows(checkpoint.settle(first_df.filter("id = 1"))) == [(1,)]
    assert not any(file.exists() for file in files)


def test_scratch_cleanup_does_not_affect_other_sessions(spark):
    other_session = spark.newSession()
    retained_df = settle(spark.range(3))
    discarded_df = settle(other_session.range(3))
    files = [Path(file.removeprefix("file://")) for file in discarded_df.inputFiles()]
    assert all(file.exists() for file in files)
    cleanup_scratch_dirs(other_session)
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def mock_session_without_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert get_checkpoint_root(mock_session_without_shared_dir("local[2]")) is None
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
            get_checkpoint_root(mock_session_without_shared_dir(master))
