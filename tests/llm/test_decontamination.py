import re

from tests.llm.rows import ODD, docs, words
from txnscore.llm.decontamination import clean, report


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(texts, items):
    out = []
    for text in texts:
        w, hit, found = split(text), set(), set()
        for item_id, item in items:
            v = split(item)
            size = min(10, len(v))
            for k in range(len(v) - size + 1) if v else []:
                for i in range(len(w) - size + 1):
                    if w[i : i + size] == v[k : k + size]:
                        hit |= set(range(i, i + size))
                        found.add(item_id)
        out.append((len(w), len(hit), sorted(map(str, found))))
    return out


ITEMS = [(1, words(25, 50)), (2, words(12, 51)), (11, "Kurz & gut"), (3, None), (4, "..."), (12, words(12, 51)), (5, "ÄÖ x")]


def corpus():
    long = ITEMS[0][1]
    inside = ", ".join(long.split()[3:20])
    return [
        *ODD,
        long,
        f"{words(40, 1)}. {inside.upper()}! {words(30, 2)}",
        f"{words(9, 3)} {' '.join(long.split()[:9])} end",
        f"kurz gut kurz-gut {ITEMS[1][1]} {ITEMS[1][1]}",
        f"(start) {words(50, 5)}\n{ITEMS[1][1]}\n{words(50, 6)}",
        "äÖ X ÄÖ x",
    ]


def test_report_matches_a_plain_search(spark):
    texts = corpus()
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id bigint, text string")
    out = report(docs(spark, texts, "spans n_hit"), items).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["item_ids"]) for r in out] == brute(texts, ITEMS)
    table = docs(spark, texts)
    assert report(table.union(table), items).count() == 2 * len(texts)


def test_clean_cuts_passages_and_leaves_the_rest(spark):
    texts = corpus()
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    table = docs(spark, texts, "row spans")
    out = clean(table, items)
    assert out.columns == table.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    for i, (n_words, n_hit, _) in enumerate(brute(texts, ITEMS)):
        if not n_hit:
            assert got[i] == texts[i]
        elif 2 * n_hit >= n_words:
            assert i not in got
        else:
            assert brute([got[i]], ITEMS)[0][:2] == (n_words - n_hit, 0)
    assert got[12] == f"(start) {words(50, 5)}\n{words(50, 6)}"


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert report(docs(spark, ODD).limit(0), items).count() == 0
    assert [r["n_hit"] for r in report(docs(spark, ODD), items.limit(0)).collect()] == [0] * len(ODD)
