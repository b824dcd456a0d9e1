import re
import zlib

import pandas as pd
from pyspark.sql import functions as F

from tests.llm.rows import ODD, docs, words
from txnscore.llm import quality_classifier, quality_rules

SPACE = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, straight from their definitions."""
    text = text or ""
    found = re.findall(SPACE, text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(SPACE, line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def labelled(spark):
    """Made-up corpus: shouted and symbol-ridden texts are poor, the others good."""
    texts = []
    for i in range(300):
        text = words(60, i, 3000)
        texts.append([text, text, text.upper() + "!!", text.replace(" ", "### ")][i % 4])
    table = docs(spark, texts)
    labels = [(i, int(i % 4 < 2), 0) for i in range(300)] + [(None, 1, 0), (5, None, 0), (9999, 1, 1)]
    return table, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_counts_match_their_definitions(spark):
    run = words(10, 1)
    texts = [*ODD, f"{run} {run}\nsame\nsame\n\n\nother", f"{words(30, 2, 3)}", "É # $ <b>\n É # $ <b>", "a b c d e f g h a b c d e f g h i"]
    out = quality_rules.text_statistics(docs(spark, texts, "statistics")).orderBy("doc_id").collect()
    got = [tuple(r["statistics"][c] for c in quality_rules.COUNTS[:5]) for r in out]
    assert got == [plain_counts(t) for t in texts]


def test_rules_separate_poor_texts_and_keep_good_ones(spark):
    table, labels = labelled(spark)
    rules = quality_rules.fit(table, labels)
    out = quality_rules.judge(table.withColumn("kept", F.lit("clash")), rules).toPandas().set_index("doc_id")
    assert rules and list(out["kept"]) == [i % 4 < 2 for i in range(300)]
    assert out["failed_rule"].notna().sum() == 150


def test_rules_reject_short_and_repetitive_texts_without_labels(spark):
    table = docs(spark, [*ODD, words(50, 3, 4000), "la " * 50])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    rules = quality_rules.fit(table, none)
    kept = [r["doc_id"] for r in quality_rules.judge(table, rules).where("kept").collect()]
    assert rules == [] and kept == [len(ODD)]


def test_rule_learner_ignores_a_label_it_cannot_explain():
    table = pd.DataFrame({"share": [0.5] * 90})
    assert quality_rules.learn_rules(table, pd.Series([True, False, False] * 30).to_numpy()) == []


def test_classifier_ranks_held_out_texts(spark):
    table, labels = labelled(spark)
    trained = lambda i: zlib.crc32(str(i).encode()) % 5 != 0
    where = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    model = quality_classifier.fit(table, labels, where=where)
    scores = quality_classifier.with_score(table, model).toPandas()
    held = scores[~scores["doc_id"].map(trained)]
    good = held["doc_id"] % 4 < 2
    assert held["score"][good].min() > held["score"][~good].max()


def test_classifier_scores_odd_rows_and_learns_nothing_from_nothing(spark):
    table = docs(spark, [*ODD, "one", "one"], "score")
    model = quality_classifier.fit(table, spark.createDataFrame([], "doc_id bigint, quality int"))
    out = quality_classifier.with_score(table, model).toPandas()
    assert list(out["score"]) == [0.5] * len(out)
    assert quality_classifier.with_score(table.limit(0), model).count() == 0
