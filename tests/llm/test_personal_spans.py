"""Personal data in texts; all addresses and numbers are made up for the tests."""

import random
import re

from tests.llm.rows import ODD, docs, words
from txnscore.llm.personal_spans import KINDS, certain_spans, find, luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    """The plain patterns and their conditions."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card":
                doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
                if not 13 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in doubled) % 10:
                    continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_certain_spans_match_the_plain_patterns():
    draw = random.Random(1)
    parts = ["a", "b.c", "@", "x@y.de", "_", "%", ".", "-", " ", "  ", "1", "25", "300", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "+", "(", ")", "+49 (30) 123-4567", "é", "\n", "0001"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 14)))
        assert certain_spans(text) == brute(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_very_long_runs_are_searched_in_linear_time():
    for unit in ("a", "1", "1.", "1 ", "+1", "+1(", "a@", "a.b@c"):
        certain_spans(unit * 200_000)


def made_up(draw):
    """A text, the loose spans in it that are personal data, and whether it has other numbers."""
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    filler = words(draw.randrange(3, 12), draw.random(), 300).replace("w", "wort")
    filler = re.sub("[0-9]", lambda m: "abcdefghij"[int(m[0])], filler)
    form = draw.choice(["mail", "phone", "plain", "order", "strict"])
    if form == "mail":
        return filler, "contact mail ", f"{draw.choice(['ann', 'bob.k', 'eve7'])} (at) site{draw.randrange(9)} (dot) {draw.choice(['com', 'org', 'de'])}", True
    if form == "phone":
        return filler, "call phone ", f"({digits(3)}) 555-{digits(4)}".replace(" 555", " 555"), True
    if form == "order":
        return filler, "order ref ", f"{digits(4)}-{digits(4)}-{digits(4)}", False
    if form == "strict":
        return filler, "mail ", f"ann{digits(2)}@example.com", None
    return filler, "", "", None


def test_candidates_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(2)
    rows = [made_up(draw) for _ in range(600)]
    texts = [f"{filler} {cue}{span} {filler}" for filler, cue, span, _ in rows]
    found = {r["doc_id"]: r["spans"] for r in find(docs(spark, texts)).collect()}
    right = wrong = missed = 0
    for k, (filler, cue, span, personal) in enumerate(rows):
        got = [texts[k][s["start"] : s["end"]] for s in found[k]]
        if personal is None:
            assert got == ([span] if span else [])
        elif personal:
            right, missed = right + (got == [span]), missed + (got != [span])
        else:
            wrong += bool(got)
    assert wrong == 0 and right > 9 * missed


def test_odd_texts_and_order_of_spans(spark):
    text = "Ü +1 (017) 555-7713, 10.1.2.3 x@y.org 10.9.9.9"
    table = docs(spark, [*ODD, text, text], "spans found")
    out = find(table).orderBy("doc_id").collect()
    assert [len(r["spans"]) for r in out] == [0] * len(ODD) + [4, 4]
    assert [(s["kind"], s["start"], s["end"], s["certain"]) for s in out[-1]["spans"]] == [(k, a, b, True) for k, a, b in brute(text)]
    assert [s["kind"] for s in out[-1]["spans"]] == sorted((s["kind"] for s in out[-1]["spans"]), key=KINDS.index)
    assert find(table.limit(0)).count() == 0
