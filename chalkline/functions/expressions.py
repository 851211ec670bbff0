"""General-purpose Spark SQL expression builders."""

from collections.abc import Iterable, Mapping
from datetime import date


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become decimals; see `double`."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def double(value: float) -> str:
    """Format a number as a double-precision literal."""
    return f"({float(value)!r}D)"


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for midnight UTC on `day`, regardless of session time zone."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def array_literal(values: Iterable[object]) -> str:
    """Format Python values as a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, options: Iterable[object]) -> str:
    """Build a predicate that checks whether `value` is one of the literal `options`."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def null_unless(condition: str, value: str) -> str:
    """Return `value` when `condition` is true, and null when it is false or null."""
    return f"IF({condition}, {value}, NULL)"


def null_if(condition: str, value: str) -> str:
    """Return null when `condition` is true, and `value` when it is false or null."""
    return f"IF({condition}, NULL, {value})"


def case_when(*cases: tuple[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, value) pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if cases else otherwise


def lookup(key: str, mapping: Mapping[object, object], otherwise: str = "NULL") -> str:
    """Look up `key` in a small map of literals, falling back to `otherwise`."""
    entries = ", ".join(
        f"{literal(map_key)}, {literal(value)}" for map_key, value in mapping.items()
    )
    lookup_expr = f"map({entries})[{key}]" if entries else "NULL"
    return (
        lookup_expr if otherwise == "NULL" else f"coalesce({lookup_expr}, {otherwise})"
    )


def row_total(*values: str) -> str:
    """Return the row-wise 64-bit sum of `values`, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({value}, 0L)" for value in values) + ")"


def total(*values: str) -> str:
    """Build an aggregate that sums `values` over a group, treating nulls as 0."""
    return f"sum{row_total(*values)}"


def value_where(condition: str, value: str) -> str:
    """Build an aggregate that takes the maximum `value` among rows matching `condition`."""
    return f"max({null_unless(condition, value)})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Emit one row per record. All records must map the same column names to expressions."""
    structs = (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in record.items())
        + ")"
        for record in records
    )
    return f"inline(array({', '.join(structs)}))"
