"""Skew-tolerant joins and key uniqueness checks that prevent row fan-out."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chalkline.functions.expressions import case_when, literal
from chalkline.operators.frames import aggregate, project, union_by_name


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicates."""


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` using null-safe equality.

    Use this wherever `df` can have a hot key. Null-safe keys keep the join from sharing shuffles
    with an upstream or downstream aggregate. Only then can adaptive query execution split a skewed
    key across tasks when `lookup_df` is too large to broadcast.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that scales with student count is never broadcast.

    Student records compress so well that Spark's size estimate can be off by a factor of 100.
    """
    return df.hint("merge")


def join_on_unique_keys(
    keys: Sequence[str],
    leading: Mapping[str, DataFrame],
    attached: Mapping[str, DataFrame],
) -> DataFrame:
    """Join named tables that each have one row per key, using a single shuffle.

    The result has a row for every key of any `leading` table; `attached` tables only add columns.
    Apart from `keys`, no two tables may share a column name. If a table has a duplicate key, the
    query fails with an error naming the table and the key.
    """
    tables = {**leading, **attached}
    value_cols = [
        column for df in tables.values() for column in df.columns if column not in keys
    ]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(f"tables {list(tables)} share a column that is not a key")

    tagged_df = union_by_name(
        project(df, "*", _origin=str(i)) for i, df in enumerate(tables.values())
    )
    count_cols = {name: f"_rows_{i}" for i, name in enumerate(tables)}
    merged_df = aggregate(
        tagged_df,
        keys,
        **{column: f"max({column})" for column in value_cols},
        **{
            count_col: f"sum(int(_origin = {i}))"
            for i, count_col in enumerate(count_cols.values())
        },
    )
    key_text = f"string(struct({', '.join(keys)}))"
    duplicate_checks = (
        (
            f"{count_col} > 1",
            f"raise_error({literal(f'{name} repeats the key ')} || {key_text})",
        )
        for name, count_col in count_cols.items()
    )
    has_leading_row = " OR ".join(f"{count_cols[name]} = 1" for name in leading)
    return merged_df.filter(
        case_when(*duplicate_checks, otherwise=has_leading_row)
    ).drop(*count_cols.values())


def require_unique_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `DuplicateKeyError` if `df` has duplicate keys. Triggers a Spark job."""
    duplicate = aggregate(df, keys, n_rows="count(*)").filter("n_rows > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"{table_name} repeats the key {tuple(duplicate[key] for key in keys)}"
        )
