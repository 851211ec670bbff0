"""Partitioning preserves all rows, bounds partition sizes and separates skewed and null keys."""

from chalkline.operators import gathering
from tests.support import rows


def test_partitions_are_bounded_and_totals_exact_with_skewed_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 3000)
    key_expr = "CASE WHEN id < 12000 THEN -1 WHEN id >= 12003 THEN id DIV 3 END AS key"
    df = spark.range(0, 36_000, 1, 2).selectExpr(key_expr)
    partitioned_df, skewed_df = gathering.partition_with_totals(
        df, ["key"], n="count(*)"
    )
    assert rows(skewed_df.groupBy("key", "n").count()) == [
        (None, 3, 3),
        (-1, 12_000, 12_000),
    ]
    partitions = rows(
        partitioned_df.selectExpr("spark_partition_id() AS id", "n")
        .groupBy("id", "n")
        .count()
    )
    assert len(partitions) == 12 and all(
        n == 3 and size < 3000 for _, n, size in partitions
    )
    assert sum(size for *_, size in partitions) == 23_997


def test_materialize_parts_uses_small_splits_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gathering, "SPLIT_BYTES", 20_000)
    writer = spark.range(0, 50_000, 1, 1).write.option("parquet.block.size", 10_000)
    writer.parquet(f"{tmp_path}/ids", compression="none")
    tasks_df = spark.read.parquet(f"{tmp_path}/ids").selectExpr(
        "spark_partition_id() AS task"
    )
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    sizes = [
        size
        for _, size in rows(
            gathering.materialize_parts([tasks_df]).groupBy("task").count()
        )
    ]
    assert sum(sizes) == 50_000 and max(sizes) < 5000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
