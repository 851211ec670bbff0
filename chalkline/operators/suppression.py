"""Small-cell suppression: groups below the minimum size do not contribute to results."""

from pyspark.sql import DataFrame

from chalkline.operators.frames import update


def suppress_small_cells(
    df: DataFrame, min_n: int, size_col: str, *count_cols: str
) -> DataFrame:
    """Zero `size_col` and `count_cols` where the size is null or below `min_n`. Keeps all rows."""
    return update(
        df,
        **{
            name: f"IF({size_col} >= {min_n}, {name}, 0)"
            for name in (size_col, *count_cols)
        },
    )
