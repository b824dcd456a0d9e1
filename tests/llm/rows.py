"""Small document tables made up for the tests, with odd rows among them."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(n, seed, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def docs(spark, texts, extra=""):
    """A documents table; ``extra`` adds columns, whose values are all null."""
    rows = [(i, t, "en", None, len(t) if t is not None else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name in extra.split():
        df = df.selectExpr("*", f"cast(null as string) as {name}")
    return df


ODD = [None, "", " \n\t ", "one", "Ünï cödé ✓ ▁ text  with   gaps ", "x" * 5000, "a\u0000b c", "<|endoftext|> tail <s> \n end"]
