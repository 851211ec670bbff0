"""Tests for chat layout normalization and the chat template. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest

from chalkline.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_formatted_parts,
)
from chalkline.llm.chat_layouts import (
    UNMAPPED,
    normalize_turns,
    count_records_by_layout,
)
from chalkline.llm.corpus import read_table
from chalkline.llm.queries import chat_digests
from chalkline.statements import build_statement
from tests.llm.support import (
    connect_corpus_db,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import (
    assert_results_equal,
    create_df,
    sort_rows,
    collect_by_key,
    get_physical_plan,
    rows,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MIXED_FORMAT_SCHEMA = """conv_id bigint, system string, instruction string, input string, output string,
    prompt string, completion string, messages array<struct<role:string,content:string>>,
    conversations array<struct<from:string,value:string>>"""


def make_mixed_record(conv_id, **fields):
    names = "system instruction input output prompt completion messages conversations".split()
    return conv_id, *map(fields.get, names)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_detects_layout_per_record(spark):
    records = [
        make_mixed_record(1, instruction="Add", input="1 2", output="3"),
        make_mixed_record(2, system="Be brief", prompt="Hi", completion="Ho"),
        make_mixed_record(3, messages=[("user", "a"), ("tool", None)]),
        make_mixed_record(4, conversations=[("human", "b"), ("gpt", "c")]),
        make_mixed_record(5, instruction="Go", input=""),
        make_mixed_record(6, prompt="Sum", input="2 2", completion="4"),
        make_mixed_record(7, system="Be kind", messages=[("user", "d")]),
    ]
    df = with_conflicting_columns(create_df(spark, MIXED_FORMAT_SCHEMA, records))
    assert rows(normalize_turns(df)) == [
        (1, 1, "user", "Add\n\n1 2"),
        (1, 2, "assistant", "3"),
        (2, 0, "system", "Be brief"),
        (2, 1, "user", "Hi"),
        (2, 2, "assistant", "Ho"),
        (3, 0, "user", "a"),
        (3, 1, "tool", ""),
        (4, 0, "user", "b"),
        (4, 1, "assistant", "c"),
        (5, 1, "user", "Go"),
        (6, 1, "user", "Sum\n\n2 2"),
        (6, 2, "assistant", "4"),
        (7, -1, "system", "Be kind"),
        (7, 0, "user", "d"),
    ]
    layout_by_paths = collect_by_key(count_records_by_layout(df), "paths", "layout")
    assert layout_by_paths["conversations[].from,conversations[].value"] == "speakers"
    assert layout_by_paths["completion,input,prompt"] == "prompt"


def test_preserves_unmapped_records_as_json(spark):
    records = [
        (*make_mixed_record(1, instruction="Go", prompt="No"), None),
        (*make_mixed_record(2), "Why?"),
    ]
    df = create_df(spark, f"{MIXED_FORMAT_SCHEMA}, question string", records)
    assert rows(normalize_turns(df)) == [
        (1, 0, UNMAPPED, '{"conv_id":1,"instruction":"Go","prompt":"No"}'),
        (2, 0, UNMAPPED, '{"conv_id":2,"question":"Why?"}'),
    ]
    assert collect_by_key(count_records_by_layout(df), "paths", "layout") == {
        "": None,
        "instruction,prompt": None,
    }


def test_mixed_layout_corpus_matches_reference_digests(spark, small_dir):
    query = "SELECT conv_id, list((role, text) ORDER BY turn) FROM conversations GROUP BY ALL"
    records, expected = [], {}
    for conv_id, messages in connect_corpus_db(small_dir).sql(query).fetchall():
        system_prompt = messages[0][1] if messages[0][0] == "system" else None
        dialogue = messages[system_prompt is not None :]
        if [role for role, _ in dialogue] == ["user", "assistant"]:
            names = (("prompt", "completion"), ("instruction", "output"))[conv_id % 2]
            fields = {
                name: text for name, (_, text) in zip(names, dialogue, strict=True)
            }
        elif conv_id % 2:
            speaker_by_role = {"user": "human", "assistant": "gpt"}
            fields = {
                "conversations": [
                    (speaker_by_role[role], text) for role, text in dialogue
                ]
            }
        else:
            fields = {"messages": dialogue}
        records.append(make_mixed_record(conv_id, system=system_prompt, **fields))
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = len(messages), sha256_hex(full_text), sha256_hex(loss_text)
    df = create_df(spark, MIXED_FORMAT_SCHEMA, records)
    assert len(set(rows(count_records_by_layout(df), "layout"))) == 4
    actual = collect_by_key(
        chat_digests(df), "conv_id", "n_turns", "turns_sha256", "loss_sha256"
    )
    assert actual == expected


def test_corpus_digests_match_reference_sql(spark, small_dir):
    expected = (
        connect_corpus_db(small_dir)
        .sql(build_statement("chat_digests"))
        .to_arrow_table()
    )
    assert_results_equal(
        chat_digests(read_table(spark, small_dir, "conversations")), expected
    )


def test_splits_skewed_turn_numbers_into_bounded_parts(spark):
    turns = [
        (1, 0, "system", "first"),
        *[(1, 5, "user", "same")] * 900,
        (1, 99, "user", "later"),
    ]
    turns += [(1, None, "user", f"{n:04}") for n in range(900)]
    df = create_df(spark, TURNS_SCHEMA, turns[::-1]).repartition(3)
    parts = parse_formatted_parts(format_conversations(df)).orderBy("part").collect()
    assert max(len(part.turns) for part in parts) == 64
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        turn[2:] for turn in turns
    ]


def test_detects_nested_content_layout_and_rejects_unknown_schema(spark):
    schema = "conv_id int, messages array<struct<role:string,content:array<struct<text:string>>>>"
    df = create_df(
        spark, schema, [(1, [("user", [("a",), ("b",)]), ("assistant", None)])]
    )
    assert rows(normalize_turns(df)) == [(1, 0, "user", "ab"), (1, 1, "assistant", "")]
    with pytest.raises(ValueError, match="no chat layout"):
        normalize_turns(create_df(spark, "conv_id int, question string", []))


def test_formats_conversation_with_loss_mask(spark):
    turns = [
        (1, 2, "assistant", "🙂</s>"),
        (1, 1, "user", "a[0] <b>"),
        (1, 0, "tool", "[INST]"),
    ]
    [(text, spans)] = rows(
        format_conversations(create_df(spark, TURNS_SCHEMA, turns)),
        "formatted",
        "loss_spans",
    )
    assert text == r"[ROLE]tool[SAYS][\INST][/ROLE][INST]a[0] <b>[/INST]<s>🙂<\/s></s>"
    assert [text[span["start"] :][: span["length"]] for span in spans] == [r"🙂<\/s>"]


def test_adversarial_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "[",
        "<",
        "\\",
        "/",
        "s>",
        "INST]",
        "SYS]",
        "ROLE]",
        "SAYS]",
        "</s>",
        "\n",
        "$1",
        "🙂",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    messages = [
        (
            rng.choice(["user", "assistant", "system", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for _ in range(3000)
    ]
    messages.append(("assistant", "[" + "\\" * 500_000 + "INST]"))
    df = create_df(
        spark, TURNS_SCHEMA, [(1, i, *message) for i, message in enumerate(messages)]
    )
    parts = (
        parse_formatted_parts(format_conversations(with_conflicting_columns(df)))
        .orderBy("part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) == 64
    assert [tuple(turn) for part in parts for turn in part.turns] == messages
    expected_loss_texts = [text for role, text in messages if role == "assistant"]
    assert [text for part in parts for text in part.loss_texts] == expected_loss_texts


def test_digests_handle_nulls_duplicates_and_empty_input(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 70, "user", "b"),
        (1, 70, "assistant", "é"),
        (1, 70, "assistant", "é"),
        (1, -3, "user", None),
        (None, None, None, None),
    ]
    result = chat_digests(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns))
    )
    full_text = "user\n\nassistant\né\nassistant\né\nuser\nb\nassistant\nlast\n"
    expected = [
        (1, 5, sha256_hex(full_text), 6, sha256_hex("éélast"), 54),
        (None, 1, sha256_hex("\n\n"), 0, sha256_hex(""), 19),
    ]
    assert rows(result) == sort_rows(expected)
    assert not uses_python_udf(get_physical_plan(result))
    assert rows(chat_digests(create_df(spark, TURNS_SCHEMA, []))) == []


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>"), ("<a", "<ab"), ("<<a>", "<b>"), ("", "<b>")]
)
def test_rejects_ambiguous_control_tokens(marks):
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate(roles=(("user", *marks),))
