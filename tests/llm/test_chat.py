"""Tests for chat layouts and templates. All conversations are synthetic, including those that mimic control tokens."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from meterline.llm.chat_layouts import (
    Field,
    Layout,
    extract_canonical_turns,
    build_schema_catalogue,
)
from meterline.llm.chat_templates import (
    BRACKET_TEMPLATE,
    HEADER_TEMPLATE,
    Template,
    format_chats,
)
from meterline.llm.plans import chat_digests
from meterline.schemas import make_schema
from tests.llm.samples import TURN
from tests.samples import make_df

RECORD = make_schema(conv_id="long", turn="long", record="string")
CANONICAL_SCHEMA = (
    "conv_id long, turn long, turns array<struct<role:string,text:string>>"
)
EXCHANGE = [("user", "Q"), ("assistant", "A")]

CONVERSION_CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": "A"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {
                    "role": "tool",
                    "content": [{"text": "a"}, {"image": 1}, {"text": "b"}],
                }
            ]
        },
        "messages",
        [("tool", "ab")],
    ),
    (
        {
            "prompt": "unused",
            "messages": [{"role": None, "content": "x"}, {"role": "user"}],
        },
        "messages",
        [("", "x"), ("user", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "contents",
        [("assistant", "A")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "meta": {"id": 1}},
        "instruction",
        EXCHANGE,
    ),
    (
        {"output": 7, "input": "C", "instruction": "Q"},
        "instruction",
        [("user", "Q\n\nC"), ("assistant", "7")],
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "prompt",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"prompt": None, "completion": None, "question": "Q", "answer": "A"},
        "question",
        EXCHANGE,
    ),
    ({"role": "user", "text": None}, "turn", [("user", "")]),
    ({"title": "no conversation"}, None, None),
    ([1, 2], None, None),
]


def get_turns(row):
    return row.turns and [tuple(turn) for turn in row.turns]


def test_converts_each_layout_to_canonical_turns_and_keeps_unknown_records(spark):
    texts = [
        *(json.dumps(value) for value, _, _ in CONVERSION_CASES),
        '{"prompt": "cut',
        None,
    ]
    records = make_df(
        spark, [(conv_id, 0, text) for conv_id, text in enumerate(texts)], RECORD
    )
    conflicting_df = records.withColumns(
        {name: lit(name) for name in ("fingerprint", "fields", "layout", "turns")}
    )
    actual = [
        (row.layout, get_turns(row))
        for row in sorted(extract_canonical_turns(conflicting_df).collect())
    ]
    assert actual == [
        *((layout, turns) for _, layout, turns in CONVERSION_CASES),
        (None, None),
        (None, None),
    ]


def test_fingerprint_depends_only_on_field_paths_and_selects_custom_layout(spark):
    values = [
        {"q": {"body": "x", "id": 1}},
        {"q": {"id": "2", "body": "y"}},
        {"q": {"id": 3}},
        {"body": "z", "id": 4},
    ]
    records = make_df(spark, [(0, 0, json.dumps(value)) for value in values], RECORD)
    catalogue = build_schema_catalogue(
        records, [Layout("nested", [Field("user", "q.body")])]
    ).collect()
    assert sorted((row.records, row.layout or "") for row in catalogue) == [
        (1, ""),
        (1, ""),
        (2, "nested"),
    ]


def test_format_chats_produces_text_and_loss_spans(spark):
    turns = [
        ("system", "S"),
        ("user", "é</s>\\n"),
        ("assistant", "🚕[INST]"),
        ("tool", "T"),
        ("assistant", ""),
    ]
    (row,) = format_chats(
        spark.createDataFrame([(1, 0, turns)], CANONICAL_SCHEMA)
    ).collect()
    assert row.text == (
        r"[SYSTEM_PROMPT] S [/SYSTEM_PROMPT][INST] é<\/s>\n [/INST]🚕[\INST]</s>[ROLE]tool[/ROLE]T[/TURN]</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"🚕[\INST]", ""]


@pytest.mark.parametrize(
    "template", [BRACKET_TEMPLATE, HEADER_TEMPLATE], ids=["brackets", "headers"]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        part
        for token in template.controls
        for part in (token, token[0], token[1:], token[:-1])
    ]

    def make_fuzz_text():
        return "".join(
            rng.choices([*fragments, *"\\\\\\ \n$1é🚕"], k=rng.randint(0, 6))
        )

    roles = ["user", "assistant", "system", ""]
    chats = [
        [
            (rng.choice([*roles, make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    chats.append([("assistant", "</s> long " * 100_000)])
    formatted_df = format_chats(
        spark.createDataFrame(
            [(n, 0, chat) for n, chat in enumerate(chats)], CANONICAL_SCHEMA
        ),
        template,
    )
    masked_text = template.masked_text(col("text"), col("loss_spans")).alias("masked")
    parsed_df = formatted_df.select(
        "conv_id", template.parse(col("text")).alias("turns"), masked_text
    )
    for row, chat in zip(sorted(parsed_df.collect()), chats, strict=True):
        assert get_turns(row) == chat
        assert row.masked == "".join(text for role, text in chat if role == "assistant")


def test_splits_long_conversation_into_ordered_bounded_segments(spark):
    turn_numbers = [-3, *range(20), *[25] * 9, None, None]
    rows = [
        (None, turn_number, [("assistant", f"{i:02d}")])
        for i, turn_number in enumerate(turn_numbers)
    ]
    segments = format_chats(
        spark.createDataFrame([*rows[::-1], (5, 0, None)], CANONICAL_SCHEMA),
        segment_turns=4,
    )
    ordered = segments.orderBy("turn_range", "segment").collect()
    assert max(len(row.loss_spans) for row in ordered) == 4
    assert [
        int(row.text[start:end]) for row in ordered for start, end in row.loss_spans
    ] == list(range(len(turn_numbers)))


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(spark, capsys):
    chat_digests(
        make_df(spark, [(1, 0, "user", "Q"), (1, 1, "assistant", "A")], TURN)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_df(spark, [], TURN)).collect() == []


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        Template({}, ("<<a>>", "<b>", "<c>"), ["<<a>>", "<b>", "<c>"])


def test_resolves_layouts_for_skewed_schemas_without_broadcast(
    spark, without_broadcasts
):
    # Synthetic records: two thirds share a schema, and each of the rest has a unique key.
    common_expr = """'{"prompt": "a", "completion": "b"}'"""
    unique_expr = """concat('{"key', id, '": 1}')"""
    records = spark.range(0, 60, 1, 4).selectExpr(
        "id conv_id", "0 turn", f"IF(id % 3 > 0, {common_expr}, {unique_expr}) record"
    )
    actual = sorted(
        (row.conv_id, row.layout) for row in extract_canonical_turns(records).collect()
    )
    assert actual == [
        (conv_id, "prompt" if conv_id % 3 else None) for conv_id in range(60)
    ]
