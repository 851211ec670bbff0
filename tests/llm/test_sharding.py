"""Test that shards are balanced, have contiguous slots and do not depend on input partitioning."""

from collections import Counter, defaultdict
from itertools import groupby
from zlib import crc32

import pyarrow.parquet as pq
from xxhash import xxh64_digest

from chalkline.llm import sharding
from chalkline.llm.queries import N_SHARDS, shard_assignments
from chalkline.llm.sharding import assign_shards, choose_splitters, write_shards
from tests.llm.support import (
    connect_corpus_db,
    create_documents_df,
    generate_text,
    uses_python_udf,
)
from tests.support import collect_by_key, get_physical_plan, rows


def size_of(text):
    return len((text or "").encode()) + 16


def assert_balanced(assignments, n_shards):
    """Assert that (shard, slot, size) assignments form balanced shards with contiguous slots."""
    slots, loads = defaultdict(list), Counter()
    for shard, slot, size in assignments:
        slots[shard].append(slot)
        loads[shard] += size
    mean_load = loads.total() / n_shards
    max_row_size = max(size for *_, size in assignments)
    assert slots.keys() <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        abs(loads[shard] - mean_load) <= max(max_row_size, 0.02 * mean_load)
        for shard in range(n_shards)
    )


def test_splits_skewed_group_and_colocates_small_groups(spark):
    texts = [generate_text(n % 700, 5 + n % 700 % 90) for n in range(2100)] + [
        generate_text("hot")
    ] * 1000
    docs = create_documents_df(spark, enumerate(texts))
    result = assign_shards(docs, 7)
    assignments = rows(result, "doc_id", "shard", "slot", "text")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert_balanced(
        [(shard, slot, size_of(text)) for _, shard, slot, text in assignments], 7
    )
    shard_counts = Counter(
        text for text, _ in {(text, shard) for _, shard, _, text in assignments}
    )
    assert [text for text, n_shards in shard_counts.items() if n_shards > 1] == [
        generate_text("hot")
    ]
    resharded_df = assign_shards(result.repartition(5), 7)
    assert rows(resharded_df, "doc_id", "shard", "slot", "text") == assignments


def test_splits_oversized_ranges(spark):
    key_expr = "IF(id % 3 = 0, 7, xxhash64(id, 1))"
    sizes = spark.range(30_000).selectExpr(
        f"array({key_expr}, xxhash64(id)) AS place", "10L AS size"
    )
    _, loads = choose_splitters(sizes, target=5000, whole_group=100)
    assert sum(load.n_rows for load in loads) == 30_000
    assert max(load.size for load in loads) <= 10_000


def test_splits_ranges_when_all_samples_are_empty(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_sample", lambda *args: [])
    sizes = spark.range(12).selectExpr("array(id DIV 6, id) AS place", "10L AS size")
    _, loads = choose_splitters(sizes, target=10, whole_group=10)
    assert max(load.size for load in loads) <= 20


def test_shards_match_sort_and_prefix_sum_reference(spark):
    def get_sort_key(doc_id):
        keys = texts[doc_id].encode(), doc_id.to_bytes(8, "little")
        return [int.from_bytes(xxh64_digest(key, 42), signed=True) for key in keys]

    texts = [generate_text(n % 300, 5 + n % 300 % 70) for n in range(800)] + [
        generate_text("hot")
    ] * 400
    target_size = sum(map(size_of, texts)) / 9
    offset = 0
    slots = Counter()
    expected = {}
    for text, doc_ids in groupby(
        sorted(range(len(texts)), key=get_sort_key), texts.__getitem__
    ):
        doc_ids, size = list(doc_ids), size_of(text)
        is_small_group = len(doc_ids) * size <= 0.02 * target_size
        for index, doc_id in enumerate(doc_ids):
            midpoint = len(doc_ids) / 2 if is_small_group else index + 0.5
            shard = int((offset + size * midpoint) / target_size)
            expected[doc_id] = shard, slots[shard]
            slots[shard] += 1
        offset += len(doc_ids) * size
    result = assign_shards(create_documents_df(spark, enumerate(texts)), 9)
    assert collect_by_key(result, "doc_id", "shard", "slot") == expected


def test_sharding_handles_edge_cases(spark):
    records = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "x" * 2_000_000),
        *[(4, "again")] * 50,
    ]
    assignments = rows(
        assign_shards(create_documents_df(spark, records), 4), "shard", "slot", "text"
    )
    assert len(assignments) == len(records)
    assert_balanced(
        [(shard, slot, size_of(text)) for shard, slot, text in assignments], 4
    )
    assert rows(assign_shards(create_documents_df(spark, []), 4)) == []


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    write_shards(
        create_documents_df(spark, ((n, generate_text(n)) for n in range(90))),
        str(tmp_path / "out"),
        3,
    )
    files = sorted(tmp_path.glob("out/*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert [file.parent.name for file in files] == ["shard=0", "shard=1", "shard=2"]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == 90


def test_shards_corpus_without_python_udfs(spark, small_dir):
    texts = (
        connect_corpus_db(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    result = shard_assignments(spark, small_dir)
    assignments = result.toArrow()
    assert not uses_python_udf(get_physical_plan(result))
    assert_balanced(rows(assignments, "shard", "slot", "size"), N_SHARDS)
    expected = {doc_id: (size_of(text), crc32(text.encode())) for doc_id, text in texts}
    assert collect_by_key(assignments, "doc_id", "size", "text_crc32") == expected
