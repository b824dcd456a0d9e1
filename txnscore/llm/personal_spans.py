"""Personal data in texts: certain spans by pattern, more by weak supervision.

Well-formed addresses and numbers are found by pattern and always count.  Looser
forms (``ann (at) mail (dot) org``, numbers without a country code, numbers with
other separators) are only candidates.  Several labelers vote on every candidate:
patterns, gazetteers and the words around it, each for, against or not at all.
Expectation-maximisation over the votes of all documents estimates how reliable
each labeler is, and with that how likely each candidate is personal data.  These
estimates train the final classifier, which also sees a candidate's shape and the
word before it, and decides which candidates are added.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")

# Starting only at the head of a run of its characters keeps every search linear.
_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL, _EMAIL_HEAD = re.compile(_LOCAL), re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r" ?(?:\[at\]|\(at\)|@) ?", re.I)
_NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN_AFTER = re.compile(r"[A-Za-z0-9-]{1,63}(?: ?(?:\[dot\]|\(dot\)|\.) ?[A-Za-z0-9-]{1,63}){1,4}", re.I)
_LOOSE = {
    "ip": re.compile(r"(?<![0-9.\]])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9.-])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,4}\)?(?:[ ./-][0-9]{2,4}){2,4}(?![0-9A-Za-z.-])"),
}

# Top-level domains and the first digits of card numbers.
DOMAINS = frozenset("com org net edu gov info io biz de fr es uk it nl ch at eu us ca au jp cn in br ru se no dk pl".split())
ISSUERS = ("4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "34", "37", "30", "36", "38", "6011", "65", "35")
# Words that announce personal data of a kind, in four languages, and words that announce other numbers.
CUES = {
    "email": ("mail", "contact", "write", "kontakt", "correo", "courriel", "schreib"),
    "ip": ("ip", "address", "host", "server", "adresse", "login", "from"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta", "mastercard", "debit"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "anruf", "appel", "llame", "móvil", "cell"),
}
OTHERS = ("order", "invoice", "version", "isbn", "token", "build", "serial", "date", "page", "ref", "rechnung", "commande", "factura", "release")
LABELERS = ("form", "check", "gazetteer", "cue", "other", "edges")
BUCKETS = 512


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in re.findall("[0-9]+", text))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of well-formed personal data, by kind and start; leftmost matches that do not overlap."""
    out, at = [], 0
    if "@" in text:
        # Behind a match, the next may start in the middle of a run.
        while found := (at and _EMAIL.match(text, at)) or _EMAIL_HEAD.search(text, at):
            out.append(("email", *found.span()))
            at = found.end()
    out += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for mark in _AT.finditer(text):
        low = max(0, mark.start() - 64)
        name, domain = _NAME_BEFORE.search(text[low : mark.start()]), _DOMAIN_AFTER.match(text, mark.end())
        if name and domain:
            yield "email", low + name.start(), domain.end()
    for kind, pattern in _LOOSE.items():
        for found in pattern.finditer(text):
            if kind != "phone" or 9 <= len(_digits(found[0])) <= 15:
                yield kind, *found.span()


def votes(text: str, kind: str, start: int, end: int, certain: bool) -> tuple[int, ...]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for none."""
    span, digits = text[start:end], _digits(text[start:end])
    if kind == "email":
        last = re.findall("[A-Za-z0-9-]+", span)[-1].lower()
        check, known = (1 if last.isalpha() else -1), (1 if last in DOMAINS else 0)
    elif kind == "ip":
        check, known = (1 if _octets(span) else -1), (-1 if re.match(r"0|127|2[2-9][0-9]\D|1\D+[0-9]\D", span) else 0)
    elif kind == "card":
        check, known = (1 if luhn(digits) else -1), (1 if digits.startswith(ISSUERS) else -1)
    else:
        check, known = (1 if 10 <= len(digits) <= 13 else 0), (1 if span[0] in "+(0" else -1)
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start].lower())[-4:]
    cue = any(word.startswith(CUES[kind]) for word in before)
    other = any(word.startswith(OTHERS) for word in before)
    edges = text[max(0, start - 1) : start] + text[end : end + 1]
    return int(certain), check, known, int(cue), -int(other), -1 if re.search(r"[\w=/#]", edges) else 0


def _code(cast: tuple[int, ...]) -> int:
    """Votes as one number, a base-3 digit each."""
    return sum((vote + 1) * 3**k for k, vote in enumerate(cast))


def _hashed(text: str) -> int:
    return zlib.crc32(text.encode()) % BUCKETS


def candidates(text: str | None) -> list[dict]:
    """All spans of a text, certain or not, with their votes, shape and the word before."""
    if not text:
        return []
    certain = certain_spans(text)
    taken = sorted((start, end) for _, start, end in certain)
    out = [(kind, start, end, True) for kind, start, end in certain]
    for kind, start, end in dict.fromkeys(_loose_spans(text)):
        place = np.searchsorted([s for s, _ in taken], end) if taken else 0
        if not any(e > start for _, e in taken[max(0, place - 4) : place]):
            out.append((kind, start, end, False))
    rows = []
    for kind, start, end, sure in out:
        shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "9", text[start : min(end, start + 40)].lower()))
        word = (re.findall(r"\w+", text[max(0, start - 20) : start].lower()) or [""])[-1]
        rows.append(
            {"kind": KINDS.index(kind), "start": start, "end": end, "certain": sure, "votes": _code(votes(text, kind, start, end, sure)),
             "shape": _hashed(f"{kind} {shape}"), "word": _hashed(f"{kind} {word}")}
        )
    return rows


@dataclass(frozen=True)
class Reliabilities:
    """``share`` of personal data per kind, and the chance of every vote given kind, class and labeler."""

    share: np.ndarray
    chance: np.ndarray

    def posterior(self, kinds: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """How likely candidates with these votes are personal data."""
        cast = codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3
        logs = np.log(self.chance[kinds[:, None], :, np.arange(len(LABELERS)), cast]).sum(axis=1)
        logs += np.log(np.stack([1 - self.share[kinds], self.share[kinds]], axis=1))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def estimate(kinds: np.ndarray, codes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Reliabilities:
    """Expectation-maximisation over how often each combination of votes was cast.

    Starts from the majority of votes.  One imagined candidate of each class
    that a labeler judges rightly keeps chances off zero and classes in place.
    """
    cast = codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    belief = 1 / (1 + np.exp(-2.0 * (cast - 1).sum(axis=1)))
    imagined = np.array([[1.0, 0.5, 0.1], [0.1, 0.5, 1.0]])
    for _ in range(rounds):
        share, chance = np.zeros(len(KINDS)), np.zeros((len(KINDS), 2, len(LABELERS), 3))
        for kind in range(len(KINDS)):
            own = kinds == kind
            weight = np.stack([counts[own] * (1 - belief[own]), counts[own] * belief[own]])
            share[kind] = (weight[1].sum() + 1) / (weight.sum() + 2)
            for k in range(len(LABELERS)):
                seen = np.stack([np.bincount(cast[own, k], w, 3) for w in weight]) + imagined
                chance[kind, :, k] = seen / seen.sum(axis=1, keepdims=True)
        found = Reliabilities(share, chance)
        before, belief = belief, found.posterior(kinds, codes)
        if np.abs(belief - before).max(initial=0.0) < 1e-6:
            break
    return found


def _features(kinds: np.ndarray, codes: np.ndarray, shapes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Column numbers of the features that a candidate has: every vote, its kind, shape and the word before."""
    cast = codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    own = (kinds[:, None] * len(LABELERS) + np.arange(len(LABELERS))) * 3 + cast
    first = 3 * len(KINDS) * len(LABELERS)
    return np.column_stack([own, first + kinds, first + len(KINDS) + shapes, first + len(KINDS) + BUCKETS + words])


def train(features: np.ndarray, belief: np.ndarray, rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic classifier fitted to beliefs instead of labels, by gradient steps."""
    weights = np.zeros(3 * len(KINDS) * len(LABELERS) + len(KINDS) + 2 * BUCKETS)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-weights[features].sum(axis=1))) - belief
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), len(weights))
        weights -= rate * (slope / max(1, len(features)) + decay * weights)
    return weights


SPAN = "struct<kind:string,start:bigint,end:bigint,certain:boolean>"
CANDIDATE = pa.struct(
    [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_()), ("votes", pa.int32()), ("shape", pa.int32()), ("word", pa.int32())]
)


def find(docs: DataFrame, least: float = 0.9, sample: int = 20_000) -> DataFrame:
    """``doc_id, spans`` for every row of ``doc_id, text``: the personal data in it.

    A span has its ``kind``, ``start`` and ``end`` in code points (end excluded)
    and whether it is ``certain``; spans go by kind as in :data:`KINDS`, then by
    start.  A null or empty text has none.  Reliabilities are estimated from the
    candidates of all documents; the classifier is trained on at most ``sample``
    of them and adds candidates that it gives a chance of ``least``.
    """
    id_field = docs.schema["doc_id"]
    shape = "kind:int,start:bigint,end:bigint,certain:boolean,votes:int,shape:int,word:int"
    found = saved(docs.select("doc_id", "text").mapInArrow(_search, f"doc_id {id_field.dataType.simpleString()}, found array<struct<{shape}>>"), "candidates")
    each = found.select(F.inline("found"))
    cast = each.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).toPandas()
    reliable = estimate(*(cast[c].to_numpy(np.int64) for c in ("kind", "votes")), cast["n"].to_numpy(float))
    order = F.xxhash64("kind", "votes", "shape", "word", "start")
    drawn = each.orderBy(order).limit(sample).toPandas()
    columns = [drawn[c].to_numpy(np.int64) for c in ("kind", "votes", "shape", "word")]
    weights = train(_features(*columns), reliable.posterior(*columns[:2]))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_decided(row, weights, least) for row in batch.column("found").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return found.mapInArrow(decide, f"doc_id {id_field.dataType.simpleString()}, spans array<{SPAN}>")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
        found = [candidates(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(CANDIDATE))], names=["doc_id", "found"])


def _decided(found: list[dict], weights: np.ndarray, least: float) -> list[dict]:
    """The certain spans and the likely candidates; where candidates overlap, the one that starts first."""
    if not found:
        return []
    kept = [span for span in found if span["certain"]]
    others = sorted((span for span in found if not span["certain"]), key=lambda span: (span["start"], span["kind"]))
    if others:
        columns = [np.array([span[c] for span in others]) for c in ("kind", "votes", "shape", "word")]
        chance = 1 / (1 + np.exp(-weights[_features(*columns)].sum(axis=1)))
        end = 0
        for span, likely in zip(others, chance >= least):
            if likely and span["start"] >= end:
                kept.append(span)
                end = span["end"]
    kept.sort(key=lambda span: (span["kind"], span["start"]))
    return [{"kind": KINDS[s["kind"]], "start": s["start"], "end": s["end"], "certain": s["certain"]} for s in kept]
