"""Chat formatting against the source turns.  All chat turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tonecraft.llm import chat

TURNS = "conv_id long, turn long, role string, text string, formatted string"
PIECES = ["</s>", "<s>", "[INST]", "[/INST]", " ", "\\", "[\\INST]", "<\\\\/s>", "[TURN]", "[/TURN]", "a", "\n", "<", "[", "é日",
          "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]", "]", ">", "/s>", "INST]", "$1", "ok"]


def sample_turns():
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "tool use\n", "", None, "[INST] "]
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice([None, "", "plain words"]) if rng.random() < 0.3 else "".join(
                rng.choice(PIECES) for _ in range(rng.randrange(12)))
            rows.append((conv, turn, rng.choice(roles[:3] if conv % 2 else roles), text, "x"))
    rows += [(None, 0, "user", "no conversation", "x"), (400, 1, "user", "twice", "x"), (400, 1, "user", "twice", "x"),
             (401, None, "user", "long <" * 100_000, "x"), (401, 3, "assistant", "[INST] " * 50_000, "x")]
    return rows


@pytest.fixture(scope="module")
def turns():
    return sample_turns()


def expected(turns):
    by_conv = {}
    for conv, turn, role, text, _ in turns:
        by_conv.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [t[1:] for t in sorted(own)] for conv, own in by_conv.items()}


def test_every_conversation_reads_back_as_its_source(spark, turns):
    table = spark.createDataFrame(turns, TURNS).repartition(4)
    rows = chat.format_conversations(table).withColumn("read", chat.read_turns(F.col("formatted"))).collect()
    want = expected(turns)
    assert {r.conv_id: [tuple(t) for t in r.read] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.formatted == "".join(s.text for s in r.segments)
        assert len([s for s in r.segments if s.trained]) == sum(role == "assistant" for role, _ in want[r.conv_id])


def test_control_strings_stand_only_where_the_template_puts_them(spark, turns):
    import re
    rows = chat.format_conversations(spark.createDataFrame(turns, TURNS)).collect()
    want = expected(turns)
    for r in rows:
        marks = sum(1 if role == "assistant" else 2 for role, _ in want[r.conv_id])
        assert len(re.findall(chat.CONTROL, r.formatted)) == marks


def test_digests_equal_those_of_the_source(spark, turns):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = expected(turns)
    for r in chat.conversation_digests(spark.createDataFrame(turns, TURNS)).collect():
        own = want[r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_plain_turns_are_left_as_they_are(spark):
    rows = [(1, 0, "system", "be brief", ""), (1, 1, "user", "a < b [c]", ""), (1, 2, "assistant", "yes", "")]
    row = chat.format_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert row.formatted == "[SYSTEM_PROMPT] be brief [/SYSTEM_PROMPT][INST] a < b [c] [/INST] yes</s>"


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
