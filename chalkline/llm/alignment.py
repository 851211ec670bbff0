"""Measure the overlap between a benchmark item and a text using weighted local word alignment.

Each word is weighted by its surprisal in nats, so rare words contribute more. An alignment is a
common subsequence with short gaps. Its evidence score is its total weight minus gap penalties,
which approximates the log odds against a chance match. An item's alignments may occur in any
order, and their weights are additive.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

MAX_GAP = 4
MIN_ALIGNMENT_WORDS = 3

# (item step, text step, penalty). A substitution costs 1 nat; an insertion or deletion costs 4.
_ALIGNMENT_STEPS = [
    (item_gap + 1, text_gap + 1, max(item_gap, text_gap) + 3 * abs(item_gap - text_gap))
    for item_gap, text_gap in product(range(MAX_GAP + 1), repeat=2)
]

# The (item position, text position) of a matching word.
Match = tuple[int, int]


def compute_evidence_threshold(n_words: int, min_evidence: float) -> float:
    """Return the minimum alignment score, corrected for the `n_words` possible start positions."""
    return min_evidence + math.log(max(n_words, 1))


def find_local_alignments(
    item: Sequence[int],
    weights: Sequence[float],
    text: Sequence[int],
    min_evidence: float,
) -> Iterator[list[int]]:
    """Yield the item positions of each significant alignment, best first. No position is reused."""
    chains = score_match_chains(item, weights, text)
    threshold = compute_evidence_threshold(len(item), min_evidence)
    candidate_ends = sorted(
        (-score, end) for end, (score, _) in chains.items() if score >= threshold
    )
    used_in_item, used_in_text = set(), set()
    for _, end in candidate_ends:
        alignment, match = [], end
        while match and match[0] not in used_in_item and match[1] not in used_in_text:
            alignment.append(match)
            match = chains[match][1]
        if len(alignment) >= min(MIN_ALIGNMENT_WORDS, len(item)):
            start = alignment[-1]
            if chains[end][0] - chains[start][0] + weights[start[0]] >= threshold:
                item_positions, text_positions = zip(*alignment, strict=True)
                used_in_item.update(item_positions)
                used_in_text.update(text_positions)
                yield sorted(item_positions)


def score_match_chains(
    item: Sequence[int], weights: Sequence[float], text: Sequence[int]
) -> dict[Match, tuple[float, Match | None]]:
    """Map each match to the best score of an alignment ending there and its backpointer."""
    positions_by_word = defaultdict(list)
    for text_pos, word in enumerate(text):
        positions_by_word[word].append(text_pos)
    chains: dict[Match, tuple[float, Match | None]] = {}
    for item_pos, word in enumerate(item):
        for text_pos in positions_by_word.get(word, ()):
            best_score, backpointer = 0.0, None
            for item_step, text_step, penalty in _ALIGNMENT_STEPS:
                predecessor = item_pos - item_step, text_pos - text_step
                if (
                    predecessor in chains
                    and chains[predecessor][0] - penalty > best_score
                ):
                    best_score = chains[predecessor][0] - penalty
                    backpointer = predecessor
            chains[item_pos, text_pos] = best_score + weights[item_pos], backpointer
    return chains
