"""Find the minimum-cost edits that make turns alternate, as a shortest path with integer weights.

A graph node is a position in the turn sequence plus the last role. A path's weight is packed into
one big integer: the high digits hold the cost, and a fixed number of low octal digits hold the edit
script, left-aligned and zero-padded. Comparing weights therefore orders paths by cost and then
lexicographically by edit script, so taking the minimum needs no separate tie-breaking and no
back-pointers.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

# The state is the last turn's role. `END` represents either valid final state of a conversation.
STATES = NOBODY, SYSTEM, USER, ASSISTANT = range(4)
END = 4

# Codes for a row's first matching fault. `SOUND` means no fault.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# Delete, Insert, Keep and Reassign role, encoded in this order as digits 1 to 4.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

_EDIT_TO_DIGIT = {edit: digit for digit, edit in enumerate(EDIT_COSTS, 1)}
_DIGIT_TO_EDIT = str.maketrans("1234", "".join(EDIT_COSTS), "0")
_NEXT_STATE = (USER, USER, ASSISTANT, USER)
_STATE_TO_ROLE = {USER: "user", ASSISTANT: "assistant"}
_KEEP_TRANSITIONS = {(NOBODY, "s"): SYSTEM} | {
    (state, _STATE_TO_ROLE[_NEXT_STATE[state]][0]): _NEXT_STATE[state]
    for state in STATES
}
_UNREACHABLE_COST = 2**56

# Path weights for a sequence of turns, indexed by entry state and then by exit state.
TransitionMatrix = Sequence[Sequence[int]]


def find_min_cost_edits(
    initials: str, faults: str, entry_state: int, exit_state: int
) -> tuple[int, str]:
    """Return the cost and edit script of the optimal path from `entry_state` to `exit_state`."""
    cost, encoded_edits = divmod(
        _compute_path_weights(initials, faults, exit_state)[entry_state],
        1 << _audit_bit_width(faults),
    )
    return cost, f"{encoded_edits:o}".translate(_DIGIT_TO_EDIT)


def apply_edits(
    edits: str, initials: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source row index (None if inserted) and new role (None if kept)."""
    row_index = 0
    for edit in edits:
        if edit == "K":
            state = _KEEP_TRANSITIONS[state, initials[row_index]]
            yield row_index, None
        elif edit != "D":
            state = _NEXT_STATE[state]
            yield row_index if edit == "R" else None, _STATE_TO_ROLE[state]
        row_index += edit != "I"


def crossing_weights(initials: str, faults: str, is_last: bool) -> TransitionMatrix:
    """Compute a part's transition matrix, compressing each edit script to a one-digit rank.

    A part's edit script ends at its last row, so two alternatives always differ within the part and
    later parts cannot change their order. The last part transitions only to `END`.
    """
    columns = [
        _compute_path_weights(initials, faults, exit_state)
        for exit_state in ([END] if is_last else STATES)
    ]
    return [
        _compress_weights(weights, _audit_bit_width(faults))
        for weights in zip(*columns, strict=True)
    ]


def merge_transition_weights(matrices: Sequence[TransitionMatrix]) -> TransitionMatrix:
    """Combine the `crossing_weights` of consecutive parts into a single transition matrix."""

    def combine_weights(left: int, right: int) -> int:
        return (left // 8 + right // 8) * 64 + left % 8 * 8 + right % 8

    def min_plus_product(
        first: TransitionMatrix, second: TransitionMatrix
    ) -> TransitionMatrix:
        columns = list(zip(*second, strict=True))
        return [
            _compress_weights(
                [min(map(combine_weights, row, column)) for column in columns], 6
            )
            for row in first
        ]

    return reduce(min_plus_product, matrices)


def find_boundary_states(
    matrices: Sequence[TransitionMatrix], entry_state: int, exit_state: int
) -> list[int]:
    """Return the optimal state at each part boundary, including `entry_state` and `exit_state`."""
    remaining_costs = (
        [0]
        if exit_state == END
        else [_UNREACHABLE_COST * (state != exit_state) for state in STATES]
    )
    successor_tables = []
    for matrix in reversed(matrices):
        totals = [
            [
                weight + 8 * remaining_costs[next_state]
                for next_state, weight in enumerate(row)
            ]
            for row in matrix
        ]
        successor_tables.append([row.index(min(row)) for row in totals])
        remaining_costs = [min(row) // 8 for row in totals]
    states = [entry_state]
    for successors in successor_tables[:0:-1]:
        states.append(successors[states[-1]])
    return [*states, exit_state]


def _compress_weights(weights: Sequence[int], bit_width: int) -> list[int]:
    costs, encoded_edits = zip(
        *(divmod(weight, 1 << bit_width) for weight in weights), strict=True
    )
    ranks = map(sorted(encoded_edits).index, encoded_edits)
    return [
        min(cost, _UNREACHABLE_COST) * 8 + rank
        for cost, rank in zip(costs, ranks, strict=True)
    ]


def _audit_bit_width(faults: str) -> int:
    """Return the bit width of the longest edit script: one edit per row, two insertions per gap."""
    return 3 * (3 * len(faults) + 2)


def _compute_path_weights(initials: str, faults: str, exit_state: int) -> list[int]:
    """Compute the minimum path weight through the rows from each entry state to `exit_state`."""
    bit_width = _audit_bit_width(faults)
    edits_mask = (1 << bit_width) - 1

    def prepend_edit(edit: str, suffix_weight: int, penalty: int = 0) -> int:
        cost = (suffix_weight >> bit_width) + EDIT_COSTS[edit] + penalty
        return (
            (cost << bit_width)
            | (_EDIT_TO_DIGIT[edit] << (bit_width - 3))
            | ((suffix_weight & edits_mask) >> 3)
        )

    def relax_insertions(weights: list[int]) -> list[int]:
        # A third consecutive insertion would only return to the state reached by the first.
        for _ in range(2):
            weights = [
                min(weights[state], prepend_edit("I", weights[_NEXT_STATE[state]]))
                for state in STATES
            ]
        return weights

    def iter_candidate_weights(
        state: int, initial: str, fault: str, weights: list[int]
    ) -> Iterator[int]:
        yield prepend_edit("D", weights[state])
        if fault not in (BLANK, DUPLICATE):
            penalty = TRUNCATION_COST * (fault == TRUNCATED)
            yield prepend_edit("R", weights[_NEXT_STATE[state]], penalty)
            if (state, initial) in _KEEP_TRANSITIONS:
                yield prepend_edit(
                    "K", weights[_KEEP_TRANSITIONS[state, initial]], penalty
                )

    final_states = (NOBODY, ASSISTANT) if exit_state == END else (exit_state,)
    weights = [
        0 if state in final_states else _UNREACHABLE_COST << bit_width
        for state in STATES
    ]
    if exit_state == END:
        weights = relax_insertions(weights)
    for row in zip(initials[::-1], faults[::-1], strict=True):
        weights = relax_insertions(
            [min(iter_candidate_weights(state, *row, weights)) for state in STATES]
        )
    return weights
