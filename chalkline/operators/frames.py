"""Projection and aggregation with named SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(frame: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the `kept` expressions and add a column for each name=expression in `derived`.

    An expression may reference an earlier alias, unless `frame` has a column of that name.
    """
    return frame.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in derived.items())
    )


def update(frame: DataFrame, /, **replacements: str) -> DataFrame:
    """Replace columns, keeping their positions. All expressions read the original values."""
    return frame.withColumns(
        {name: F.expr(expr) for name, expr in replacements.items()}
    )


def aggregate(frame: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute the named aggregate expressions."""
    columns = (F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    return frame.groupBy(*map(F.expr, keys)).agg(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
