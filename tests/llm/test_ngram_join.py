import re

import numpy as np
import pytest

from tests.llm.rows import ODD, docs, words
from txnscore.llm.components import connected_components
from txnscore.llm.ngram_join import divide_skip, one_of_each, similar_components


def edited(text, places):
    parts = text.split()
    for place in places:
        parts[place] = f"new{place}"
    return " ".join(parts)


def family(seed):
    """A text and near copies at growing distance, some linked only through others."""
    base = words(150, seed, 5000)
    steps = [edited(base, range(0, 12 * k, 12)) for k in range(7)]
    return [base, base.upper(), *steps, edited(base, range(150)), base + " tail end"]


def brute(texts, size, percent):
    """Set sizes and smallest reachable ids by comparing every pair."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return [(len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size,percent,block", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 400)])
def test_components_match_all_pairs(spark, size, percent, block):
    shared = words(40, 99, 5000)
    texts = [*ODD, "one", "One", "two words", "TWO  words"]
    for seed in range(4):
        texts += family(seed)
    texts += [f"{shared} {words(60, 200 + k, 5000)}" for k in range(6)]
    out = similar_components(docs(spark, texts, "component_id"), size, percent, block).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in out] == brute(texts, size, percent)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "other words"), (7, "A b c d e")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = similar_components(table, 3, 90).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in out) == [
        ("1", "1"), ("1", "1"), ("7", "1"), ("None", "1"), ("None", "None"),
    ]
    assert similar_components(table.limit(0)).count() == 0


def test_one_of_each_keeps_all_columns(spark):
    table = docs(spark, [None, None, *family(1)[:3], words(50, 5)], "similar_id extra_id component_id")
    out = one_of_each(table)
    assert out.columns == table.columns
    assert sorted(r["doc_id"] for r in out.collect()) == [0, 1, 2, 5]


def test_divide_skip_counts_common_items():
    sets = [np.array(items) for items in ([1, 4, 9], [4], [2, 4, 7, 9], [4, 9, 11], [0, 1, 2, 3, 4, 5, 9])]
    index = {}
    for number, items in enumerate(sets):
        for item in items.tolist():
            index.setdefault(item, []).append(number)
    query = [1, 2, 4, 9, 30]
    assert list(divide_skip(query, index, sets, 3, 5)) == [(0, 3), (2, 3), (4, 4)]
    assert list(divide_skip(query, index, sets, 3, 5, skip=lambda number: number == 2)) == [(0, 3), (4, 4)]
    assert list(divide_skip(query, index, sets, 5, 5)) == []


def test_components_of_a_long_chain_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (None, 3), (5, 200), (200, 5)]
    out = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in out} == {**{i: 100 for i in range(100, 161)}, 7: 7, 5: 5, 200: 5}
    assert len(out) == 64
