"""Tests for normalizing chat layouts and round-tripping formatted turns. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from releasewake.llm.chat_layouts import (
    LAYOUTS,
    TURNS_SCHEMA,
    FieldMapping,
    ChatLayout,
    normalize_turns,
    collect_turns,
    count_records_by_schema,
)
from releasewake.llm.chat_template import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_chats,
    format_chats,
    join_parts,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import sha256
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, add_conflicting_columns

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes?")]
RECORDS_BY_FORMAT = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
    },
    "message_parts": {
        "messages": [
            {"role": role, "content": [{"type": "text", "text": part} for part in text]}
            for role, text in SAMPLE_TURNS
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"value": "Yes?", "from": "gpt"},
        ]
    },
    "nested_dialog": {
        "dialog": {
            "turns": [
                {"author": {"role": r}, "content": {"text": t}} for r, t in SAMPLE_TURNS
            ]
        }
    },
    "instruction": {"instruction": "Hi", "input": "", "output": "Yes?", "system": None},
    "instruction_context": {
        "instruction": "Hi",
        "response": "Yes?",
        "category": "chat",
    },
    "prompt_completion": {
        "completion": "Yes?",
        "prompt": "Hi",
        "meta": {"question": 1},
    },
    "question_answer": {"question": "Hi", "answer": "Yes?", "tags": ["a", "b"]},
}


def records(spark, *values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return spark.createDataFrame([(text,) for text in texts], "record string")


def make_chats_df(spark, *conversations):
    return spark.createDataFrame(
        [(turns,) for turns in conversations], f"turns {TURNS_SCHEMA}"
    )


def test_all_layouts_normalize_to_same_turns(spark):
    df = add_conflicting_columns(
        records(spark, *RECORDS_BY_FORMAT.values()), "layout", "turns"
    )
    assert RECORDS_BY_FORMAT.keys() == {layout.name for layout in LAYOUTS}
    actual = normalize_turns(df).select("layout", "turns").collect()
    assert actual == [(name, SAMPLE_TURNS) for name in RECORDS_BY_FORMAT]


def test_normalizes_optional_fields_nulls_and_json_like_text(spark):
    df = records(
        spark,
        {
            "system": "Be brief",
            "instruction": "Add",
            "input": '{"a": [1]}',
            "output": 3,
        },
        {"messages": [{"role": "tool", "content": None}, None, {"content": "[]"}]},
    )
    assert [row.turns for row in normalize_turns(df).collect()] == [
        [("system", "Be brief"), ("user", 'Add\n\n{"a": [1]}'), ("assistant", "3")],
        [("tool", ""), ("", "[]")],
    ]


def test_unknown_ambiguous_or_malformed_records_yield_nulls(spark):
    ambiguous = RECORDS_BY_FORMAT["messages"] | RECORDS_BY_FORMAT["question_answer"]
    invalid = [
        None,
        "",
        "{",
        "7",
        "null",
        "[]",
        {},
        {"messages": []},
        {"prompt": "alone"},
        ambiguous,
    ]
    actual = format_chats(normalize_turns(records(spark, *invalid)))
    assert_rows_equal(
        actual.select("layout", "turns", "formatted"),
        len(invalid) * [(None, None, None)],
    )


def test_unknown_schema_is_reported_and_handled_by_custom_layout(spark):
    df = records(
        spark, {"q": {"t": "Hi"}, "a": "Yes?"}, {"a": "Yes?", "q": {"t": "Hi"}}
    )
    assert count_records_by_schema(df).collect() == [
        (sha256("a\nq.t")[:16], ["a", "q.t"], None, 2)
    ]
    custom_layout = ChatLayout(
        "short", [FieldMapping("user", ("q.t",)), FieldMapping("assistant", ("a",))]
    )
    assert normalize_turns(df, [*LAYOUTS, custom_layout]).first().turns == SAMPLE_TURNS
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(df, [custom_layout, ChatLayout("twin", custom_layout.parts)])


def test_collects_turns_in_order_with_ties_nulls_and_duplicates(spark, corpus_of):
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "b", "z"),
        (1, 2, "b", "y"),
        (1, 2, "b", "y"),
    ]
    rows += [(1, -1, None, None), (1, 3, "assistant", "😀"), (None, 0, "user", "lost")]
    parts = collect_turns(corpus_of(conversations=rows).conversations, turns_per_part=3)
    tied_turns = [("b", "y"), ("b", "y"), ("b", "z")]
    assert parts.orderBy("conv_id", "part").collect() == [
        (None, 0, [("user", "lost")]),
        (1, None, [("assistant", "last")]),
        (1, -1, [("", "")]),
        (1, 0, tied_turns),
        (1, 1, [("assistant", "😀")]),
    ]
    all_turns = [("", ""), *tied_turns, ("assistant", "😀"), ("assistant", "last")]
    expected = (
        format_chats(make_chats_df(spark, all_turns, [("user", "lost")]))
        .drop("turns")
        .collect()
    )
    assert_rows_equal(join_parts(format_chats(parts)).drop("conv_id"), expected)


def test_formatted_text_and_loss_mask_match_known_values(spark):
    row = format_chats(
        make_chats_df(spark, [("user", "a < b & 😀"), ("assistant", "</s>[INST]")])
    ).first()
    assert row.formatted == (
        "<s>user<|says|>a < b & 😀</s><s>assistant<|says|>&#60;/s>&#91;INST]</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "&#60;/s>&#91;INST]"
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[T]", "[:]", "<|end|>", ())]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"&#;<>[]|\\$\n",
        "&#60;",
        "&#38;#",
        "&#91;",
        "/s>",
        "s>",
        "😀",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(size)
        ]
        for size in [0, 700, *rng.choices(range(6), k=200)]
    ]
    conversations.append(
        [
            ("assistant", text or "")
            for text in [*EDGE_CASE_TEXTS, make_prose(0, 200_000)]
        ]
    )
    formatted = format_chats(
        add_conflicting_columns(make_chats_df(spark, *conversations), "formatted"),
        template,
    )
    parsed = template.parse(F.col("formatted"))
    actual = audit_chats(formatted, template).withColumn("parsed", parsed).collect()
    for turns, row in zip(conversations, actual, strict=True):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row.parsed == turns
        assert (
            sum(map(row.formatted.count, template.controls))
            == 3 * row.n_turns
            == 3 * len(turns)
        )
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (row.loss_chars, row.loss_sha256) == (len(loss_text), sha256(loss_text))


@pytest.mark.parametrize("markers", [("###", "<a>", "<b>"), ("<a>", "<a>", "<b>")])
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers)


def test_handles_empty_input_and_uses_no_python_udf_or_shuffle(spark, capsys):
    audited = audit_chats(format_chats(normalize_turns(records(spark))))
    assert audited.isEmpty()
    audited.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
