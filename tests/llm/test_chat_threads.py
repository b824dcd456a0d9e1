import random
import re

from txnscore.llm.chat_threads import format_chat

SCHEMA = "conv_id bigint, turn int, role string, text string"

# Chat turns made up for the test.
TURNS = [
    (1, 0, "user", "How do I open\nthe door?\n\nIt is stuck."),
    (1, 1, "assistant", "> How do I open the DOOR?\n\nPush it."),
    (1, 2, "user", "> > how do i open the door?\n> Push it.\nIt worked."),
    (1, 3, "assistant", "> it is\n> stuck.\n\nOil helps."),
    (1, 4, "user", "> never said by anyone\nNew topic"),
    (1, 5, "user", "> New topic\n>> It worked.\nYes"),
    (2, 0, "user", "> Push it.\nOther conversation"),
    (None, 1, None, "> Push it.\nlost"),
    (1, None, "user", None),
    (1, 4, "user", "> never said by anyone\nNew topic"),
]


def test_replies_are_linked_without_quotes(spark):
    out = format_chat(spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'x' as parent")).collect()
    got = {(r["conv_id"], r["turn"]): (r["parent"], r["thread"], r["depth"], r["text"]) for r in out}
    assert len(out) == len(TURNS)
    assert got == {
        (1, 0): (None, 0, 0, "How do I open\nthe door?\n\nIt is stuck."),
        (1, 1): (0, 0, 1, "Push it."),
        (1, 2): (1, 0, 2, "It worked."),
        (1, 3): (0, 0, 1, "Oil helps."),
        (1, 4): (None, 4, 0, "> never said by anyone\nNew topic"),
        (1, 5): (4, 4, 1, "Yes"),
        (2, 0): (None, 0, 0, "> Push it.\nOther conversation"),
        (None, 1): (None, 1, 0, "> Push it.\nlost"),
        (1, None): (None, None, 0, ""),
    }
    assert {r["chat"] for r in out if r["turn"] == 1 and r["conv_id"] is None} == {"<|user|>\n> Push it.\nlost\n"}


def test_threads_match_a_plain_reading(spark):
    """Made-up mails of one-line passages: each quotes some earlier lines, some unknown ones and code."""
    draw = random.Random(5)
    turns, wrote = [], {}
    for turn in range(60):
        quotes = [draw.choice([f"line {draw.randrange(80)}", ">> x = 1"]) for _ in range(draw.randrange(3))]
        known = [wrote[q] for q in quotes if q in wrote]
        own = f"line {draw.randrange(40)}"
        text = "\n\n".join([*[f"> {q}" for q in quotes], own])
        rest = "\n\n".join([*[f"> {q}" for q in quotes if q not in wrote], own])
        turns.append((turn, text, max(known, default=None), rest))
        wrote[own] = turn
    out = format_chat(spark.createDataFrame([(1, t, "user", text) for t, text, _, _ in turns], SCHEMA)).collect()
    got = {r["turn"]: (r["parent"], re.sub(r"\n+", "\n", r["text"])) for r in out}
    assert got == {t: (parent, re.sub(r"\n+", "\n", rest)) for t, _, parent, rest in turns}
    assert [tuple(r)[5:7] for r in out] == sorted(tuple(r)[5:7] for r in out)


def test_long_chain_and_empty_table(spark):
    turns = [(1, i, "user", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(40)]
    out = format_chat(spark.createDataFrame(turns, SCHEMA)).collect()
    assert {r["turn"]: r["depth"] for r in out} == {i: i for i in range(40)}
    assert format_chat(spark.createDataFrame([], SCHEMA)).count() == 0
