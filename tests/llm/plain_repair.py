"""Reference conversation repair: uniform-cost search over edit scripts, with ties in ASCII order."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def reference_repairs(turns, conv_ids):
    """Yield the expected `compute_repair_digests` rows for (conv_id, turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id in set(conv_ids):
        sorted_turns = sorted(conversations[conv_id])
        messages = [row[2:] for row in sorted_turns]
        turn_numbers = {turn for is_numbered, turn, *_ in sorted_turns if is_numbered}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = [
            detect_fault(message, messages[:i]) for i, message in enumerate(messages)
        ]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_edit_script(messages, faults)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        yield conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest


def detect_fault(message, previous_messages):
    if not message[1].strip(WHITESPACE):
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if message[1].strip(WHITESPACE)[-1] in ".!?" else "truncated"


def find_min_cost_edit_script(messages, faults):
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, index, turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        edits = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(messages):
            edits.append((3, "D", []))
            if faults[index] in (None, "truncated"):
                penalty, text = faults[index] is not None, messages[index][1]
                edits.append((penalty, "K", [messages[index]]))
                edits += [
                    (2 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
                ]
        for edit_cost, opcode, new_turns in edits:
            next_state = (
                cost + edit_cost,
                audit + opcode,
                index + (opcode != "I"),
                (*turns, *new_turns),
            )
            heapq.heappush(heap, next_state)
