"""All chat turns here are made up for the tests."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    schema_of_json,
    struct,
    to_json,
)

from modelkeel.llm.chat_layouts import (
    UnknownLayoutError,
    collect_turns,
    turns_from_columns,
    turns_from_json,
)
from modelkeel.llm.chat_template import ChatTemplate
from modelkeel.llm.queries import compute_chat_digests
from modelkeel.sources.workspace import create_local_df
from tests.comparing import assert_same_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]

RECORD_CASES = [
    (
        {"prompt": "Hi", "response": "Hello", "meta": {"tags": [{"role": "x"}]}},
        "prompt-response",
        EXCHANGE,
    ),
    (
        {"completion": "Hello", "prompt": "Hi", "system": "Help"},
        "prompt-completion",
        [("system", "Help"), *EXCHANGE],
    ),
    (
        {"question": "1 + 1?", "answer": 2},
        "question-answer",
        [("user", "1 + 1?"), ("assistant", "2")],
    ),
    ({"instruction": "Hi", "output": "Hello"}, "instruction-output", EXCHANGE),
    (
        {"instruction": "Say", "input": "it", "output": None},
        "instruction-output",
        [("user", "Say\n\nit"), ("assistant", "")],
    ),
    (
        {"instruction": "Hi", "context": "", "response": "Hello"},
        "instruction-response",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": role, "content": text, "name": "x"} for role, text in EXCHANGE
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "prompt": "?",
            "response": "!",
            "messages": [{"role": "user", "content": "Hi"}],
        },
        "messages",
        EXCHANGE[:1],
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "H"}, {"text": "i"}]}]},
        "message-parts",
        EXCHANGE[:1],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "turns": [
                {"turn": 10, "role": "assistant", "text": "Hello"},
                {"turn": 9, "role": "user", "text": "Hi"},
            ]
        },
        "numbered-turns",
        EXCHANGE,
    ),
]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layout_per_json_record(spark):
    invalid_records = [
        None,
        "",
        "{broken",
        "[1]",
        '{"prompt": "alone"}',
        '{"messages": []}',
    ]
    texts = [*(json.dumps(record) for record, _, _ in RECORD_CASES), *invalid_records]
    records_df = create_local_df(
        spark, enumerate(texts), "place int, record string"
    ).withColumn("turns", lit("clash"))
    rows = sorted(
        turns_from_json(records_df, "record")
        .select("place", "layout", "turns")
        .collect()
    )
    assert [row[1:] for row in rows] == [case[1:] for case in RECORD_CASES] + [
        (None, None)
    ] * len(invalid_records)


@pytest.mark.parametrize(("record", "layout", "turns"), RECORD_CASES)
def test_detects_layout_from_table_schema(spark, record, layout, turns):
    json_col = lit(json.dumps(record))
    df = spark.range(1).select(
        inline(array(from_json(json_col, schema_of_json(json_col))))
    )
    row = turns_from_columns(df).first()
    assert (row.layout, row.turns) == (layout, turns)


def test_rejects_table_with_unknown_layout(spark):
    with pytest.raises(UnknownLayoutError, match=r"dialog\[\]\.says"):
        turns_from_columns(
            create_local_df(spark, [], "dialog array<struct<says: string>>")
        )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>")]
)
def test_adversarial_text_round_trips_without_delimiter_injection(spark, template):
    rng = random.Random(0)
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[2:] for marker in markers),
        *"\\\\012\n#é🙂\ufeff",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turn_counts = [*(rng.randint(0, 6) for _ in range(300)), 3000]
    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(n)
        ]
        for n in turn_counts
    ]
    df = create_local_df(
        spark,
        enumerate(chats),
        "place int, turns array<struct<role: string, text: string>>",
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    round_trip_cols = {
        "parsed": template.parse(formatted),
        "trained": template.trained_text(formatted, spans),
    }
    for row in (
        template.format(df.withColumn("formatted", lit(0)))
        .withColumns(round_trip_cols)
        .collect()
    ):
        turns = chats[row.place]
        assert row.parsed == turns
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row.formatted.count(template.closing) == len(turns)
        assert template.reserved[0] not in row.formatted


def test_default_template_matches_documented_format(spark):
    turns = [("user", "a</turn>"), ("assistant", "é\\")]
    df = create_local_df(
        spark, [(turns,), (None,)], "turns array<struct<role: string, text: string>>"
    )
    expected = [
        ("### user: a\\2</turn>\n### assistant: é\\0</turn>\n", [(36, 4)]),
        (None, None),
    ]
    assert_same_rows(ChatTemplate().format(df), expected)


@pytest.mark.parametrize(
    "marks",
    [{"closing": "##"}, {"opening": ""}, {"reserved": ("\\n",)}, {"separator": "1)"}],
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


def test_formatted_parts_concatenate_to_full_conversation(spark, as_if_huge):
    turns_df = create_local_df(
        spark, [(1, i % 7 or None, "user", str(i)) for i in range(40)], TURN_SCHEMA
    )
    full_df, parts_df = (
        ChatTemplate().format(
            turns_from_columns(collect_turns(turns_df, "conv_id", max_turns))
        )
        for max_turns in (None, 6)
    )
    texts = [row.formatted for row in parts_df.orderBy("part").collect()]
    assert (len(texts), "".join(texts)) == (7, full_df.first().formatted)


def test_chat_digests_handle_nulls_ties_and_duplicates(spark, capsys):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "assistant", None)]
    result_df = compute_chat_digests(
        create_local_df(spark, rows, TURN_SCHEMA).withColumn("turns", lit("clash"))
    )
    expected = [
        (
            1,
            5,
            sha256_hex("\n\nassistant\na\nassistant\na\nassistant\nb\nuser\nlast\n"),
            3,
            sha256_hex("aab"),
        ),
        (None, 1, sha256_hex("assistant\n\n"), 0, sha256_hex("")),
    ]
    assert_same_rows(result_df.drop("formatted_chars"), expected)
    assert compute_chat_digests(create_local_df(spark, [], TURN_SCHEMA)).count() == 0
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_record_can_mix_plain_text_and_content_parts(spark):
    # The last value is plain text that only looks like a list of content parts.
    contents = [
        "Be brief.",
        [{"text": "Hel"}, {"type": "image"}, {"text": "lo"}],
        None,
        '[{"text": "x"}]',
    ]
    record = json.dumps(
        {"messages": [{"role": "user", "content": content} for content in contents]}
    )
    row = turns_from_json(
        create_local_df(spark, [(record,)], "record string"), "record"
    ).first()
    assert [turn.text for turn in row.turns] == [
        "Be brief.",
        "Hello",
        "",
        '[{"text": "x"}]',
    ]


@pytest.mark.parametrize("as_json", [False, True])
def test_detects_layout_from_non_null_fields_in_union_schema(spark, as_json):
    schema = "prompt string, response string, completion string, messages array<struct<role: string, content: string>>"
    cases = [
        (("p", "r", None, None), ("prompt-response", ["p", "r"])),
        (("p", None, "c", None), ("prompt-completion", ["p", "c"])),
        (("p", None, None, None), ("prompt-response", ["p", ""])),
        (("p", "r", None, [{"role": "user", "content": "m"}]), ("messages", ["m"])),
    ]
    df = create_local_df(spark, [record for record, _ in cases], schema)
    if as_json:
        df = df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
        )
    result_df = turns_from_json(df, "record") if as_json else turns_from_columns(df)
    assert [
        tuple(row) for row in result_df.select("layout", "turns.text").collect()
    ] == [expected for _, expected in cases]
