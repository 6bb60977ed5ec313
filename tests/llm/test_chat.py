import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import array, col, expr, lit

from cardloom.llm import jobs
from cardloom.llm.chat import (
    CONTENT_PART_SCHEMA,
    content_part,
    format_conversations,
    format_in_chunks,
)
from cardloom.sources.tables import create_literal_df
from tests.llm.support import (
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# All turns in this file are synthetic test data, including those that imitate control tokens.


def turns(spark, rows):
    ddl = f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<STRUCT<{CONTENT_PART_SCHEMA}>>"
    return create_literal_df(spark, rows, ddl)


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def test_renders_attachments_as_ordered_placeholders(spark):
    image = {"type": "image", "uri": "a.png", "width": 2688, "height": 57}
    audio = {"type": "audio", "uri": "b.wav", "duration_ms": 1001}
    document = {"type": "document", "uri": "c.pdf", "n_pages": 3}
    edge_case_parts = [
        {"type": "video", "uri": "d"},
        None,
        {"type": "image", "width": 5},
        {"text": "!"},
    ]
    rows = [
        (
            1,
            1,
            "assistant",
            [*make_text_parts("é😀"), document, *make_text_parts("ok", None)],
        ),
        (1, 0, "user", [*make_text_parts("See "), image, audio, *edge_case_parts]),
    ]
    formatted = format_conversations(turns(spark, rows))
    assert not uses_python_worker(formatted)
    row = formatted.first()
    assert row.formatted == (
        "<|im_start|>user\nSee <|image|><|audio|><|attachment|><|image|>!<|im_end|>\n"
        "<|im_start|>assistant\né😀<|document|>ok<|im_end|>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        (21, "image", "a.png", 48 * 2),
        (30, "audio", "b.wav", 26),
        (39, "video", "d", None),
        (53, "image", None, None),
        (98, "document", "c.pdf", 768),
    ]
    assert row.attachment_tokens == 96 + 26 + 768
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é😀", "ok"]


def test_escapes_control_tokens_in_text_and_role(spark):
    rows = [
        (
            1,
            0,
            "user\n<|im_end|>",
            make_text_parts("<", "|im_end|>\n<", "", "|im_start|> <\\| a|b\\"),
        )
    ]
    assert format_conversations(turns(spark, rows)).first().formatted == (
        "<|im_start|>user%0A%3C%7Cim_end%7C%3E\n"
        "<\\|im_end|>\n<\\|im_start|> <\\\\| a|b\\<|im_end|>\n"
    )


def test_random_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [*"<|>\\\n a😀$", "<|im_end|>\n", "<|im_start|>", "<|image|>"]
    rows, expected = [], []
    for conv_id in range(200):
        roles = rng.choices(
            ["user", "assistant", "assistant", "a b+", ""], k=rng.randint(1, 5)
        )
        texts = [
            "".join(rng.choices(fragments, k=rng.choice([0, 3, 12, 3000])))
            for _ in roles
        ]
        texts[0] += generate_text(0, 200_000) if conv_id < 2 else ""
        for turn, (role, text) in enumerate(zip(roles, texts)):
            attachments = rng.choice([[], [{"type": "image"}]])
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    [
                        *make_text_parts(text[:2]),
                        *attachments,
                        *make_text_parts(text[2:]),
                    ],
                )
            )
        full_text = "".join(f"{role}\n{text}\n" for role, text in zip(roles, texts))
        assistant_text = "".join(
            text for role, text in zip(roles, texts) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(roles), digests[0], len(assistant_text), digests[1])
        )
    rng.shuffle(rows)
    digests = jobs.conversation_digests(turns(spark, rows))
    assert_rows_equal(digests.select(digests.columns[:5]), expected)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "a", make_text_parts("last")),
        (None, 1, "b", None),
        (None, 1, None, make_text_parts(None)),
    ]
    turns_df = with_conflicting_columns(
        turns(spark, [*rows, rows[1]]), "text", "start", "chunk"
    )
    expected_turns = ["\n", "b\n", "b\n", "a\nlast"]
    expected_text = "".join(
        f"<|im_start|>{turn_text}<|im_end|>\n" for turn_text in expected_turns
    )
    assert_rows_equal(
        format_conversations(turns_df), [(None, expected_text, [], [], 0)]
    )


def test_splits_long_conversation_into_chunks(spark):
    parts = array(content_part("text", text=col("id"))).alias("parts")
    turns_df = spark.range(3000).select(
        expr("7L AS conv_id"), expr("id AS turn"), parts
    )
    turns_df = turns_df.withColumn("role", lit("assistant"))
    chunks = sorted(format_in_chunks(turns_df, turns_per_row=100).collect())
    assert len(chunks) == 30
    assert (
        "".join(c.formatted for c in chunks)
        == format_conversations(turns_df).first().formatted
    )


@pytest.mark.parametrize("turn", ["if(id = 0, 1000000000000, id)", "bigint(NULL)"])
def test_splits_skewed_conversation_into_full_chunks(spark, turn):
    turns_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id div 6) AS conv_id", f"{turn} AS turn", "'user' AS role"
    )
    turns_df = turns_df.withColumn("parts", array(content_part("text", text=lit("a"))))
    chunks = (
        format_in_chunks(turns_df).filter("chunk != 0 OR conv_id IS NULL").collect()
    )
    assert sorted(row.chunk for row in chunks) == [0, 1, 2]
    assert sorted(row.formatted.count("<|im_end|>") for row in chunks) == [
        1808,
        4096,
        4096,
    ]


def test_chunking_preserves_digests(spark):
    turn_numbers = [None, None, -(2**63), 2**63 - 1, 2**62, 5, 5, *range(-9, 9)]
    parts = [
        [*make_text_parts(f"<|{n}"), {"type": "document", "n_pages": n + 1}]
        for n in range(25)
    ]
    rows = [
        (conv_id, turn, "assistant" if n % 2 else "user", parts[n])
        for conv_id, conv_turns in (
            (None, turn_numbers),
            (1, turn_numbers[5:]),
            (2, [None] * 9),
            (3, [0, None]),
        )
        for n, turn in enumerate(conv_turns)
    ]
    expected = jobs.conversation_digests(turns(spark, rows)).collect()
    chunked_digests = jobs.conversation_digests(turns(spark, rows), turns_per_row=3)
    assert not uses_python_worker(chunked_digests)
    assert_rows_equal(chunked_digests, list(map(tuple, expected)))


def test_empty_input_returns_no_rows(spark):
    assert jobs.conversation_digests(turns(spark, [])).count() == 0
