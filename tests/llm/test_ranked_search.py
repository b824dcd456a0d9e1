import math
import re
from collections import Counter

import pytest

from tests.llm.rows import ODD, docs, words
from txnscore.llm import ranked_search


def brute(texts, items, top):
    """Scores of all documents by the formula, in plain integers."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [Counter(split(text)) for text in texts]
    filled = [f for f in found if f]
    n_docs, n_terms = len(filled), sum(f.total() for f in filled)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in enumerate(found):
            m = 100 - 25 + 25 * own.total() * n_docs // n_terms
            score = 0
            for term in split(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in f for f in filled) + 1)))
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * m))
            scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return out


@pytest.mark.parametrize("cells,block", [(4_000_000, 50_000), (2_000, 40)])
def test_ranking_matches_all_scores(spark, cells, block):
    texts = [*ODD, "Ünïcode x_y Z9", "ünïcode", *[words(5 + 7 * k % 90, k, 60) for k in range(150)]]
    texts += texts[-3:] * 2
    items = [(k, words(12, 500 + k, 70)) for k in range(6)] + [(6, None), (7, "..."), (8, "ünïcode z9 z9 absent"), (9, texts[-1])]
    table = docs(spark, texts, "score")
    out = ranked_search.search(table, spark.createDataFrame([*items, items[0]], "item_id bigint, text string"), top=5, block_terms=block, cells=cells)
    assert sorted(tuple(r) for r in out.collect()) == brute(texts, items, 5)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    table = docs(spark, ["a", None])
    assert ranked_search.search(table.limit(0), items).count() == 0
    assert ranked_search.search(table, items.limit(0)).count() == 0
