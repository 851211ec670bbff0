"""Normalize chat records with different layouts into a canonical turn schema.

A record's fingerprint is a hash of its populated nested field paths, such as `messages[].role`.
The fingerprint selects a declarative mapping, so one table may mix the layouts of many datasets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import md5
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from chalkline.functions.expressions import case_when, literal, lookup, null_unless
from chalkline.operators.frames import aggregate, project

# Role of the placeholder turn emitted for a record that matches no known layout.
UNMAPPED = "unmapped"

_TURNS_TYPE = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class FieldsLayout:
    """A layout with fixed turns, each defined by a role and its source text fields.

    Multiple fields in a turn are joined by a blank line. A turn is omitted if all its fields are
    null. The layout applies to tables that contain every field not listed in `optional`.
    """

    name: str
    turns: tuple[tuple[str, ...], ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(path for _, *paths in self.turns for path in paths)

    def to_turns(self, schema_paths: set[str]) -> str:
        turns = []
        for turn_index, (role, *paths) in enumerate(self.turns):
            if texts := [
                f"string({_path_to_expr(path)})"
                for path in paths
                if path in schema_paths
            ]:
                joined_text = (
                    rf"array_join(array_remove(array({', '.join(texts)}), ''), '\n\n')"
                )
                has_text = f"coalesce({', '.join(texts)}) IS NOT NULL"
                turns.append(
                    null_unless(
                        has_text,
                        _build_turn_struct(str(turn_index), literal(role), joined_text),
                    )
                )
        return f"array_compact(array({', '.join(turns)}))"


@dataclass(frozen=True)
class MessagesLayout:
    """A layout with an array of messages. `roles` maps role names; unmapped ones pass through.

    If the `system` field exists and is populated, it is prepended as a system turn.
    """

    name: str
    array: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()
    system: str = "system"

    @property
    def optional(self) -> tuple[str, ...]:
        return (self.system,)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}", self.system

    def to_turns(self, schema_paths: set[str]) -> str:
        source_role = f"string({_path_to_expr(self.role, 'message')})"
        role = lookup(source_role, dict(self.roles), otherwise=source_role)
        text = _path_to_expr(self.text, "message")
        text = f"array_join({text}, '')" if "[]" in self.text else text
        turns = f"transform({_path_to_expr(self.array)}, (message, i) -> {_build_turn_struct('i', role, text)})"
        if self.system not in schema_paths:
            return turns
        system_turn = _build_turn_struct("-1", "'system'", _path_to_expr(self.system))
        system_prefix = f"array_compact(array({null_unless(_is_populated(self.system), system_turn)}))"
        return f"{system_prefix} || coalesce({turns}, array())"


@dataclass(frozen=True)
class TurnRowsLayout:
    """A layout with one numbered turn per record."""

    name: str
    turn: str
    role: str
    text: str
    optional = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return self.turn, self.role, self.text

    def to_turns(self, schema_paths: set[str]) -> str:
        return f"array({_build_turn_struct(*map(_path_to_expr, self.paths))})"


Layout = FieldsLayout | MessagesLayout | TurnRowsLayout

LAYOUTS: tuple[Layout, ...] = (
    TurnRowsLayout("turn_rows", "turn", "role", "text"),
    MessagesLayout("messages", "messages", "role", "content"),
    MessagesLayout("message_parts", "messages", "role", "content[].text"),
    MessagesLayout(
        "speakers",
        "conversations",
        "from",
        "value",
        (("human", "user"), ("gpt", "assistant")),
    ),
    FieldsLayout(
        "instruction",
        (
            ("system", "system"),
            ("user", "instruction", "input"),
            ("assistant", "output"),
        ),
        optional=("system", "input"),
    ),
    FieldsLayout(
        "prompt",
        (
            ("system", "system"),
            ("user", "prompt", "input"),
            ("assistant", "completion"),
        ),
        optional=("system", "input"),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn: conv_id, turn (bigint), role and text.

    Null roles and texts become empty strings, and duplicate records produce duplicate turns.
    Columns outside a complete layout are ignored. Raises ValueError if no layout fits the schema.

    No record is dropped. One that populates fields from two layouts, or from none, is serialized as
    JSON into a single `UNMAPPED` turn that is excluded from training; `count_records_by_layout`
    counts these. An all-null record becomes an empty turn only if the table has just turn rows.
    """
    schema_paths = set(iter_field_paths(records.schema))
    mappings = (
        (
            f"layout = {literal(layout.name)}",
            f"CAST({layout.to_turns(schema_paths)} AS {_TURNS_TYPE})",
        )
        for layout in _get_applicable_layouts(records, layouts)
    )
    json_fallback = (
        f"array({_build_turn_struct('0', literal(UNMAPPED), 'to_json(record)')})"
    )
    turns = case_when(*mappings, otherwise=json_fallback)
    mapped = project(_with_layout(records, layouts), "record.conv_id", turns=turns)
    return mapped.selectExpr("conv_id", "inline(turns)")


def count_records_by_layout(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records per set of populated paths: fingerprint, paths, layout (or null), n_records."""
    keys = ["fingerprint", "paths", "layout"]
    return aggregate(_with_layout(records, layouts), keys, n_records="count(*)")


def iter_field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a nested type, using `[]` for array elements."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(
                field.dataType, f"{prefix}.{field.name}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def _get_applicable_layouts(
    records: DataFrame, layouts: Sequence[Layout]
) -> list[Layout]:
    schema_paths = set(iter_field_paths(records.schema))
    applicable = [
        layout
        for layout in layouts
        if set(layout.paths) <= {*schema_paths, *layout.optional}
    ]
    if not applicable:
        raise ValueError(f"no chat layout fits the fields {sorted(schema_paths)}")
    return applicable


def _with_layout(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    layouts, schema_paths = _get_applicable_layouts(records, layouts), set(
        iter_field_paths(records.schema)
    )
    paths_by_layout = {
        layout.name: sorted(schema_paths.intersection(layout.paths))
        for layout in layouts
    }
    # Any field may be null, so register a fingerprint for every subset of a layout's paths.
    layout_by_fingerprint: dict[str, str] = {}
    min_subset_size = (
        0 if all(isinstance(layout, TurnRowsLayout) for layout in layouts) else 1
    )
    for name, paths in paths_by_layout.items():
        for subset_size in range(min_subset_size, len(paths) + 1):
            for subset in combinations(paths, subset_size):
                layout_by_fingerprint.setdefault(
                    md5(",".join(subset).encode()).hexdigest(), name
                )
    known_paths = sorted({path for paths in paths_by_layout.values() for path in paths})
    populated_paths = ", ".join(
        null_unless(_is_populated(path), literal(path)) for path in known_paths
    )
    return project(
        records.selectExpr("struct(*) AS record"),
        "record",
        paths=f"concat_ws(',', {populated_paths})",
        fingerprint="md5(paths)",
        layout=lookup("fingerprint", layout_by_fingerprint),
    )


def _is_populated(path: str, parent: str = "record") -> str:
    outer, _, inner = path.partition("[].")
    if inner:
        return f"exists({_path_to_expr(outer, parent)}, item -> {_is_populated(inner, 'item')})"
    return f"{_path_to_expr(path, parent)} IS NOT NULL"


def _path_to_expr(path: str, parent: str = "record") -> str:
    outer, _, inner = path.partition("[].")
    column = ".".join(
        [parent, *(f"`{name}`" for name in outer.removesuffix("[]").split("."))]
    )
    return (
        f"transform({column}, item -> {_path_to_expr(inner, 'item')})"
        if inner
        else column
    )


def _build_turn_struct(turn_index: str, role: str, text: str) -> str:
    return (
        f"struct(bigint({turn_index}) AS turn, coalesce(string({role}), '') AS role, "
        f"coalesce(string({text}), '') AS text)"
    )
