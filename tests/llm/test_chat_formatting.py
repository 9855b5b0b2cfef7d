"""Tests for chat layout detection and template round trips. All chats are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, transform

from linkloom.llm import chat_layouts, queries
from linkloom.llm.chat_layouts import (
    LAYOUTS,
    Field,
    normalize_turns,
    schema_fingerprint,
    collect_turns,
)
from linkloom.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    Template,
    format_chats,
    masked_texts,
)
from tests.support.compare import assert_rows, rows

RECORDS_SCHEMA = "id bigint, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]

HEADER_TEMPLATE = Template(
    begin="<|begin|>",
    marks={role: (f"<|{role}|>\n", "<|end|>") for role in ("user", "assistant")},
    other=("<|role|>", "<|text|>", "<|end|>"),
)


def as_turns(pairs):
    return pairs and [{"role": role, "text": text} for role, text in pairs]


def test_detects_layout_from_json_paths(table):
    parts = [{"type": "text", "text": "A"}, {"text": "!"}]
    cases = [
        (
            {"completion": "A", "prompt": "Q", "meta": {"prompt": 1}},
            "completion",
            EXCHANGE,
        ),
        (
            {"question": "Q", "answer": "A", "system": "S"},
            "question",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "system": None},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": None},
            "context",
            [("user", "Q\n\nC"), ("assistant", "")],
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
            {
                "messages": [
                    {"role": "human", "content": "Q"},
                    {"role": None, "content": parts},
                ]
            },
            "messages",
            [("human", "Q"), ("", "A!")],
        ),
        (
            {"contents": [{"role": "model", "parts": parts}]},
            "parts",
            [("assistant", "A!")],
        ),
        ({"prompt": "Q"}, None, None),
        ({"prompt": "Q", "completion": "A", "answer": "B"}, None, None),
        ({"messages": []}, None, None),
        ([1], None, None),
    ]
    records = [
        *enumerate(json.dumps(case[0]) for case in cases),
        (-1, None),
        (-2, "{broken"),
    ]
    expected = [
        (i, layout, as_turns(turns)) for i, (_, layout, turns) in enumerate(cases)
    ]
    result = normalize_turns(table(records, RECORDS_SCHEMA))
    assert_rows(
        result.select("id", "layout", "turns"),
        [*expected, (-1, None, None), (-2, None, None)],
    )
    assert result.filter("id = 0").first().fingerprint == schema_fingerprint(
        ["prompt", "completion"]
    )


def test_supports_custom_layout(table):
    layouts = {
        **LAYOUTS,
        "ticket": (Field("user", "ticket.body"), Field("assistant", "fix.text")),
    }
    record = json.dumps({"ticket": {"body": "Q"}, "fix": {"text": "</s>"}})
    result = format_chats(
        table([(1, record), (1, record), (None, None)], RECORDS_SCHEMA), layouts
    )
    expected = (r"<s>[INST]Q[/INST][ANSWER]<\/s></s>", [{"start": 25, "end": 30}])
    assert_rows(
        result.select("formatted", "loss_spans"), [expected, expected, (None, None)]
    )


def test_rejects_overlapping_layouts(table):
    with pytest.raises(ValueError, match="both accept"):
        normalize_turns(
            table([], RECORDS_SCHEMA), {**LAYOUTS, "again": LAYOUTS["question"]}
        )


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_adversarial_text_round_trips(table, template):
    rng = random.Random(0)
    control_tokens = [
        template.begin,
        *template.other,
        *sum(template.marks.values(), ()),
    ]
    fragments = [
        *control_tokens,
        *(token[:-1] for token in control_tokens),
        *"\\\\<>[]|$\n\r\0 😀é",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_turns(count):
        return [
            (
                rng.choice(["system", "user", "assistant", generate_text()]),
                generate_text(),
            )
            for _ in range(count)
        ]

    chats = [generate_turns(rng.randint(1, 9)) for _ in range(300)]
    chats += [generate_turns(20_000), [("assistant", "long \\ " * 300_000)]]
    message_lists = (
        [{"role": role, "content": text} for role, text in chat] for chat in chats
    )
    records = list(
        enumerate(json.dumps({"messages": messages}) for messages in message_lists)
    )
    masked_col = transform(masked_texts("formatted", "loss_spans"), template.unescape)
    result = format_chats(table(records, RECORDS_SCHEMA), template=template)
    for i, parsed_turns, loss_texts in rows(
        result.select("id", template.parse("formatted"), masked_col)
    ):
        assert parsed_turns == as_turns(chats[i])
        assert loss_texts == [text for role, text in chats[i] if role == "assistant"]


def test_collects_rows_in_turn_order(table):
    turn_rows = [
        (1, 2, "b", "y"),
        (1, None, "z", None),
        (1, 2, "a", "x"),
        *[(1, -1, None, "w")] * 2,
    ]
    result = collect_turns(
        table(
            [*turn_rows, (None, 0, "u", "v")],
            "conv_id int, turn int, role string, text string",
        )
    )
    expected_turns = [("", "w"), ("", "w"), ("a", "x"), ("b", "y"), ("z", "")]
    assert_rows(result, [(1, as_turns(expected_turns)), (None, as_turns([("u", "v")]))])


def test_parses_text_over_twenty_million_characters(spark):
    prompt = repeat(lit("a"), col("id").cast("int"))
    record = concat(lit('{"prompt": "'), prompt, lit('", "completion": "b"}'))
    result = normalize_turns(
        spark.range(21_000_000, 21_000_001).select(record.alias("record"))
    )
    lengths = transform(col("turns")["text"], length)
    assert rows(result.select("layout", lengths)) == [("completion", [21_000_000, 1])]


def test_oversized_unparsable_record_raises(table, monkeypatch):
    monkeypatch.setattr(chat_layouts, "_SURELY_FITS_BYTES", 20)
    valid_json = json.dumps({"prompt": "Q", "completion": "A"})
    assert (
        normalize_turns(table([(1, valid_json)], RECORDS_SCHEMA)).first().layout
        == "completion"
    )
    with pytest.raises(Exception, match="record of 33 bytes is too large"):
        normalize_turns(table([(1, valid_json[:-1])], RECORDS_SCHEMA)).collect()


def test_report_matches_source_records(table, stored):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    chats = {None: [("user", None), ("assistant", "</s>[INST] ok"), ("assistant", "")]}
    for conv_id, _, *turn in sorted(
        stored("conversations", "conv_id", "turn", "role", "text")
    ):
        chats.setdefault(conv_id, []).append(turn)
    records = [(-1, None)]
    expected = [(-1, None, None, None, None)]
    for conv_id, turns in [*chats.items(), (0, chats[0])]:
        messages = [{"role": role, "content": text} for role, text in turns]
        transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        records.append((conv_id, json.dumps({"messages": messages})))
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    result = queries.chat_report(table(records, "conv_id bigint, record string"))
    assert_rows(result.drop("formatted_chars", "layout"), expected)


def test_malformed_records_have_null_layout(table):
    malformed = [
        '{"prompt": "a", "prompt": "b", "completion": "c"}',
        '{"prompt": "a',
        "",
        " ",
        "[]",
    ]
    malformed += [
        "{'prompt': 'a', 'completion': 'b'}",
        "7",
        "null",
        "[" * 5000,
        '{"prompt": NaN}',
    ]
    result = normalize_turns(table(list(enumerate(malformed)), RECORDS_SCHEMA))
    assert rows(result.select("layout", "turns")) == [(None, None)] * len(malformed)
