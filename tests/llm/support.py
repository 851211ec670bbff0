"""Synthetic documents and helpers for the corpus tests."""

import random
from itertools import accumulate, product

import duckdb
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
VOCABULARY = [
    "".join(word) for size in (1, 2, 3, 4) for word in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    """address bundle record identity copy key size place range rank score digest
    locator fingerprint text_hash word found features host path template part entry layout paths
    _metadata""".split()
)


def words(seed, count):
    """Sample synthetic words from a Zipf distribution."""
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def generate_text(seed, count=60):
    return " ".join(words(seed, count))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in _INTERNAL_COLUMN_NAMES})


def create_documents_df(spark, records):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, list(records))
    ).repartition(3)


def connect_corpus_db(source_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return connection


def uses_python_udf(plan):
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
