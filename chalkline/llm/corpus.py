"""Corpus table readers and column expressions shared across operators."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import project

# Hold out 20% of the documents from training for model evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"

# Combined with doc_id, this distinguishes documents even when ids are null or reused.
TEXT_HASH = "xxhash64(text)"


def get_table_path(source_dir: str, name: str) -> str:
    """Return the path of a corpus table's Parquet file or directory."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(get_table_path(source_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only doc_id (bigint) and text to avoid name collisions with intermediate columns."""
    return project(docs, doc_id="bigint(doc_id)", text="string(text)")


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases A-Z in `text`, leaving other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    return (
        f"IF(octet_length({text}) = length({text}), lower({text}), "
        f"translate({text}, '{letters.upper()}', '{letters}'))"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
