"""Render normalized chat turns as training text with a loss mask, and parse it back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chalkline.functions.expressions import case_when, literal
from chalkline.llm.turn_parts import with_parts
from chalkline.operators.frames import aggregate, project

TRAINED_ROLE = "assistant"
TURNS_PER_PART = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the control strings that delimit each turn.

    `roles` lists (role, opening, closing) tuples. For any other role, the role name is written
    between the first two strings of `other`, and the third closes the turn. A control string within
    the text is escaped by inserting an extra backslash after its first character; all other text
    is left unchanged.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        # Ensure that no control string can start inside another or span a text boundary.
        controls = self._controls()
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or is_prefix
                or reserved_chars & set(control[1:])
            ):
                raise ValueError(f"the control string {control!r} is ambiguous")

    def escape(self, text: str) -> str:
        """Return a SQL expression that escapes the control strings in `text`."""
        return f"regexp_replace({text}, {self._control_start('')}, {literal(r'$1\\')})"

    def unescape(self, text: str) -> str:
        """Return a SQL expression that reverses `escape`."""
        return f"regexp_replace({text}, {self._control_start(r'\\')}, '$1')"

    def opening(self, role: str) -> str:
        """Return a SQL expression for a turn's opening delimiter."""
        fallback = f"{literal(self.other[0])} || {self.escape(role)} || {literal(self.other[1])}"
        role_cases = (
            (f"{role} = {literal(name)}", literal(marker))
            for name, marker, _ in self.roles
        )
        return case_when(*role_cases, otherwise=fallback)

    def closing(self, role: str) -> str:
        """Return a SQL expression for a turn's closing delimiter."""
        role_cases = (
            (f"{role} = {literal(name)}", literal(marker))
            for name, _, marker in self.roles
        )
        return case_when(*role_cases, otherwise=literal(self.other[2]))

    def parse(self, formatted: str) -> str:
        """Return a SQL expression that parses `formatted` into an array of (role, text) structs."""
        closing_pattern = _regex_alternation(
            [marker for _, _, marker in self.roles] + [self.other[2]]
        )
        role_cases = (
            (
                f"startswith(turn, {literal(marker)})",
                f"array({literal(name)}, {_strip_opening(marker)})",
            )
            for name, marker, _ in self.roles
        )
        fallback = f"split({_strip_opening(self.other[0])}, {literal(re.escape(self.other[1]))})"
        turns = f"array_remove(split({formatted}, {literal(closing_pattern)}), '')"
        pairs = (
            f"transform({turns}, turn -> {case_when(*role_cases, otherwise=fallback)})"
        )
        role = self.unescape("pair[0]")
        text = self.unescape("pair[1]")
        return f"transform({pairs}, pair -> struct({role} AS role, {text} AS text))"

    def _controls(self) -> list[str]:
        return [marker for _, *markers in self.roles for marker in markers] + list(
            self.other
        )

    def _control_start(self, trailing_pattern: str) -> str:
        """Build a regex for a control string's first character followed by `trailing_pattern`.

        Matches both escaped and unescaped control strings.
        """
        suffixes_by_char: dict[str, list[str]] = {}
        for control in self._controls():
            suffixes_by_char.setdefault(control[0], []).append(control[1:])
        start_patterns = (
            rf"{re.escape(char)}(?=\\*+(?:{_regex_alternation(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )
        return literal(f"({'|'.join(start_patterns)}){trailing_pattern}")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `normalize_turns` as conv_id, part, formatted and loss_spans.

    Conversations are split into parts of at most `turns_per_part` turns, so no task has to hold a
    very long conversation in memory. Concatenating the parts in `part` order gives the full text.
    `loss_spans` holds the zero-based start and length of each assistant text, measured in code
    points within the part.

    Turns are sorted by turn number (nulls last), then by role and text; duplicates are preserved.
    Rows with a null conv_id form one conversation. Extra columns are ignored, and empty input
    produces no rows.
    """
    return format_parts(with_parts(turns_df, turns_per_part), template)


def format_parts(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render turns already split by `with_parts`. See `format_conversations` for the output."""
    entry_expr = f"struct(turn, role, text, {template.opening('role')} AS opening)"
    entries_df = project(turns_df, "conv_id", "part", entry=entry_expr)
    parts_df = aggregate(
        entries_df, ["conv_id", "part"], entries="sort_array(collect_list(entry))"
    )
    segments_expr = f"""transform(entries, entry -> struct(
        entry.opening, {template.escape("entry.text")} AS body,
        {template.closing("entry.role")} AS closing, entry.role = '{TRAINED_ROLE}' AS trained))"""
    loss_spans_expr = """aggregate(
        pieces,
        struct(0 AS used, CAST(array() AS array<struct<start:int,length:int>>) AS spans),
        (sofar, piece) -> struct(
            sofar.used + length(piece.opening) + length(piece.body) + length(piece.closing) AS used,
            IF(piece.trained, array_append(sofar.spans, struct(
                sofar.used + length(piece.opening) AS start, length(piece.body) AS length
            )), sofar.spans) AS spans),
        sofar -> sofar.spans)"""
    return project(
        project(parts_df, "conv_id", "part", pieces=segments_expr),
        "conv_id",
        "part",
        formatted="concat_ws('', transform(pieces, it -> it.opening || it.body || it.closing))",
        loss_spans=loss_spans_expr,
    )


def parse_formatted_parts(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `turns` and `loss_texts` columns, derived only from `formatted` and `loss_spans`."""
    loss_text_expr = template.unescape(
        "substring(formatted, span.start + 1, span.length)"
    )
    return project(
        parts_df.drop("turns", "loss_texts"),
        "*",
        turns=template.parse("formatted"),
        loss_texts=f"transform(loss_spans, span -> {loss_text_expr})",
    )


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _strip_opening(opening: str) -> str:
    return f"substring(turn, {len(opening) + 1})"
