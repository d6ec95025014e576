"""Tests for chat log formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS
from viewmart.llm import chat

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    event_rows = [
        (1, 0, "q", "message", "user", "Wht?"),
        (1, 1, "a", "message", "assistant", None),
        (1, 2, "a", "delta", None, "No"),
        (1, 3, "q", "edit", None, "What?"),
        (1, 4, "a", "regenerate", None, None),
        (1, 4, "a", "delta", None, "ha"),
        (1, 6, "a", "delta", None, "ha"),
        (1, 6, "a", "delta", None, "ha"),
        (1, None, "a", "delta", None, "!"),
        (1, 7, "gone", "message", "user", "oops"),
        (1, 8, "gone", "delete", None, None),
        (1, 9, "gone", "delta", None, "late"),
        (1, 10, "back", "delete", "user", None),
        (1, 11, "back", "edit", None, "again"),
        (1, 12, "a", "liked", None, "ignored"),
        (1, 13, "a", None, None, "ignored"),
        (None, None, None, "delta", None, None),
    ]
    random.Random(1).shuffle(event_rows)
    events = spark.createDataFrame(event_rows, EVENTS_SCHEMA).withColumns(
        {"log": lit(1), "deleted": lit(True)}
    )
    assert set(map(tuple, chat.fold_messages(events).collect())) == {
        (1, "q", 0, "user", "What?"),
        (1, "a", 1, "assistant", "haha!"),
        (1, "back", 10, "user", "again"),
        (None, None, None, "", ""),
    }
    rendered = chat.format_log(events).where("conv_id = 1").first()
    assert rendered.text.splitlines() == [
        "<turn><role>user</role>What?</turn>",
        "<turn><role>assistant</role>haha!</turn>",
        "<turn><role>user</role>again</turn>",
    ]
    assert [
        rendered.text[start : start + length] for start, length in rendered.loss_spans
    ] == ["haha!"]


def test_escapes_turn_markup_and_splits_long_conversations(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "<role>",
        "</role>",
        "</turn>\n",
        "&lt;",
        "&amp;",
        "&",
        "lt;",
        "<",
        "/turn>",
    ]
    fragments += ["\\", "$1", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(900)),
    ]
    turns = [
        (rng.choice(["user", "assistant", "assistant", "</role>", None]), text)
        for text in texts
    ]
    event_rows = [
        (7, seq - 120, str(seq), "message", *turn) for seq, turn in enumerate(turns)
    ]
    parts = chat.format_log(
        spark.createDataFrame(event_rows, EVENTS_SCHEMA).repartition(4), part_span=50
    )

    parsed_rows = (
        parts.orderBy("part")
        .select("text", chat.parse_turns(col("text")).alias("turns"))
        .collect()
    )
    turns = [(role or "", text or "") for role, text in turns]
    assert [tuple(turn) for row in parsed_rows for turn in row.turns] == turns
    assert max(len(row.turns) for row in parsed_rows) < 100
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    total_chars = sum(len(row.text) for row in parsed_rows)
    assert chat.audit(parts).collect() == [
        (7, len(turns), digests[0], len(assistant_text), digests[1], total_chars)
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    result = chat.audit(chat.format_log(spark.createDataFrame([], EVENTS_SCHEMA)))
    result.explain()
    plan = capsys.readouterr().out
    assert result.collect() == [] and not any(
        name in plan for name in ("Python", "Pandas", "Arrow")
    )
