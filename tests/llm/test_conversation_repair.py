"""Edits of small made-up conversations against a search of all edits."""

import hashlib
import random
import re
from itertools import product

import pytest

from txnscore.llm.conversation_repair import conversation_edits, digests, repair_conversations


def brute(marks, most):
    """The cheapest edits by trying every choice per turn and every place for inserted turns."""
    best = None
    for choice in product("DKR", repeat=len(marks)):
        if any(mark[1:] in ("b", "d") and c != "D" for mark, c in zip(marks, choice)):
            continue
        for inserts in product(range(most + 1), repeat=len(marks) + 1):
            if sum(inserts) > most:
                continue
            letters = "".join("I" * n + c for n, c in zip(inserts, [*choice, ""]))
            cost = 4 * letters.count("D") + 3 * letters.count("I") + 3 * letters.count("R")
            cost += sum(3 for mark, c in zip(marks, choice) if mark[1:] == "t" and c != "D")
            if best is not None and (cost, letters) >= best:
                continue
            turns = iter(zip(marks, choice))
            slots = ["ua" if c in "IR" else m[:1] for c in letters for m in [next(turns)[0] if c != "I" else ""] if c != "D"]
            if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in product(*slots)):
                best = cost, letters
    return best


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_cheapest_and_first_in_order(seed):
    draw = random.Random(seed)
    marks = [draw.choice("suuaat ") + draw.choice(["", "", "", "b", "d", "t"]) for _ in range(draw.randrange(5))]
    assert conversation_edits(marks) == brute(marks, 3)


def test_pieces_of_long_conversations_give_the_same_edits(monkeypatch):
    draw = random.Random(7)
    for _ in range(40):
        marks = [draw.choice("suauaua") + draw.choice(["", "", "", "", "b", "t"]) for _ in range(60)]
        monkeypatch.setattr("txnscore.llm.conversation_repair.PIECE", 100)
        whole = conversation_edits(marks)
        monkeypatch.setattr("txnscore.llm.conversation_repair.PIECE", draw.choice([1, 7, 20]))
        assert conversation_edits(marks) == whole


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello"), (1, 5, "assistant", " \t"),
        (2, None, None, "a b."), (2, 7, "assistant", None),
        (3, 3, "assistant", "Yes."),
        (4, 0, "", ""),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, place string")
    edits, repaired = repair_conversations(table)
    report = {r["conv_id"]: tuple(r)[1:] for r in edits.collect()}
    assert report == {
        1: (2, 1, 1, 1, 2, 11, "KKDKD"),
        2: (0, 1, 0, 0, 1, 8, "DD"),
        3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
    }
    turns = [tuple(r) for r in repaired.orderBy("conv_id", "place").collect()]
    assert turns == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello"), (3, 0, "user", ""), (3, 1, "assistant", "Yes.")]
    sums = {r["conv_id"]: r["repaired_sha256"] for r in digests(repaired).collect()}
    assert sums == {1: hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello").hexdigest(), 3: hashlib.sha256(b"user:\nassistant:Yes.").hexdigest()}
    assert repair_conversations(table.limit(0))[0].count() == 0
