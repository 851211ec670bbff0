"""A lookup join that salts hot keys by row count, with or without adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chalkline.functions.expressions import double
from chalkline.llm.corpus import get_shuffle_partitions
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id_expr: str
) -> DataFrame:
    """Join like `join_lookup`, adding a `salt` column that later joins on `keys` can reuse.

    To avoid skew, each key gets one salt per average partition's worth of rows, assigned by hashing
    the SQL expression `row_id_expr`. Both the number of hot keys and the rows added to `lookup`
    stay below the partition count, so the hot keys can be broadcast. `df` is scanned three times
    and should be materialized.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    rows_per_partition = double(max(df.count() / get_shuffle_partitions(df), 1))
    hashes = project(df, hot_key=key_hash)
    salt_counts = aggregate(
        hashes, ["hot_key"], n_salts=f"int(ceil(count(*) / {rows_per_partition}))"
    )
    hot_keys = broadcast(settle(salt_counts.filter("n_salts > 1")))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.join(hot_keys, expr(f"hot_key = {key_hash}"), "left")
        return project(joined, "* EXCEPT (hot_key, n_salts)", salt=salt_expr)

    salted_df = add_salt(
        df, f"int(pmod(xxhash64({row_id_expr}), coalesce(n_salts, 1)))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(n_salts, 1) - 1))"
    )
    return join_lookup(salted_df, replicated_lookup.hint("merge"), [*keys, "salt"])
