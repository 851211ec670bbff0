"""Test integer-weighted repair against an exhaustive edit script search. All turns are synthetic."""

import random

import pytest

from chalkline.llm import chat_repair
from chalkline.llm.chat_repair import repair_conversations
from chalkline.llm.repair_digests import compute_repair_digests
from tests.llm.plain_repair import reference_repairs
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_by_key, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(autouse=True)
def short_stretches(monkeypatch):
    monkeypatch.setattr(chat_repair, "PARTS_PER_STRETCH", 3)


def table(spark, turns):
    return with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns)).repartition(
        3
    )


def test_repairs_match_hand_computed_results(spark):
    conversations = {
        1: [("system", "S."), ("user", "Q?"), ("assistant", "A!")],
        2: [("user", "Q?"), ("user", "A.")],
        3: [("assistant", "A")],
        4: [("system", "S.")],
        5: [("user", "Q?"), ("assistant", " \n")],
    }
    turns = [
        (conv_id, n, *row)
        for conv_id, messages in conversations.items()
        for n, row in enumerate(messages)
    ]
    repaired = repair_conversations(table(spark, turns)).selectExpr(
        "*", "repaired.role AS roles"
    )
    role_pair = ["user", "assistant"]
    assert collect_by_key(repaired, "conv_id", "cost", "audit", "roles") == {
        1: (0, "KKK", ["system", *role_pair]),
        2: (2, "KR", role_pair),
        3: (3, "D", []),
        4: (3, "D", []),
        5: (5, "KDI", role_pair),
    }


@pytest.mark.parametrize("spacing", [1, 100], ids=["in one part", "across parts"])
def test_random_conversation_repairs_match_reference(spark, spacing):
    rng = random.Random(spacing)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "supervisor",
        "User",
        "tool",
        "",
        None,
    ]
    texts = [
        f"{n}{suffix}" for n in range(4) for suffix in (".", "? \n", "", ".\xa0")
    ] + ["", "\t", None]
    turn_numbers = [None, *range(-spacing, 8 * spacing, spacing)]
    turns = [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for conv_id in (None, *range(500))
        for _ in range(rng.randint(conv_id is None, 7))
    ]
    conv_ids = [None, *range(500), 3]
    conv_ids_df = create_df(spark, "conv_id bigint", zip(conv_ids))
    actual = rows(compute_repair_digests(table(spark, turns), conv_ids_df))
    assert actual == sort_rows(reference_repairs(turns, conv_ids))


def test_large_conversation_repair_is_independent_of_part_size(spark):
    rng = random.Random(2)
    roles = ("user", "assistant")
    turns = [
        (1, n, roles[(n + (rng.random() < 0.2)) % 2], f"{n % 1700}.")
        for n in range(2000)
    ]
    turns += [(1, None, rng.choice(roles), f"{n % 300}") for n in range(700)]
    turns += [(1, 5, "user", "Again.")] * 700 + [(1, 2000, "user", "long " * 400_000)]

    def run_repair(part_size):
        parts = (
            repair_conversations(table(spark, turns), part_size)
            .orderBy("part")
            .collect()
        )
        assert max(len(part.audit.replace("I", "")) for part in parts) <= part_size
        counts = [
            sum(part[name] for part in parts)
            for name in ("cost", "duplicate", "illegal")
        ]
        repaired_turns = [turn for part in parts for turn in part.repaired]
        return counts, "".join(part.audit for part in parts), repaired_turns

    counts, audit, repaired_turns = run_repair(16)
    assert [turn.role for turn in repaired_turns] == [*roles] * (
        len(repaired_turns) // 2
    )
    assert run_repair(5000) == (counts, audit, repaired_turns)


def test_empty_input_returns_no_rows(spark):
    assert rows(compute_repair_digests(table(spark, []), table(spark, []))) == []
