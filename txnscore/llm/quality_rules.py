"""Quality rules: a decision list learned from text statistics.

Sequential covering on labelled documents: a rule starts empty and grows by
the threshold test with the largest information gain until it covers no good
document; it is then pruned on held-back documents by dropping its last tests
while that raises its net precision.  Documents a kept rule covers are set
aside and the next rule is learned from the rest.  The list becomes one
ordered ``CASE WHEN`` expression over the statistics, which Spark evaluates
on every row; the rules stay readable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.labels import labelled_sample
from txnscore.llm.words import window_hashes, word_hashes, words_of

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_exclamations",
]
STATISTICS_TYPE = ", ".join(f"{c} bigint" for c in COUNTS)

# Statistics the rules may test, each a count over another.  They are shares
# and means, so a threshold means the same for short and long texts.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\v\f\r"


def count_text(text: bytes | None, window: int = 8) -> tuple[int, ...]:
    """The counts of :data:`COUNTS` for one text; all 0 for a null or empty one."""
    words = words_of(text)
    if not words:
        return (0,) * len(COUNTS)
    without = lambda drop: len(text) - len(text.translate(None, drop))
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    hashes = word_hashes(words)
    repeated = 0
    windows = window_hashes(hashes, window)
    again = pd.Series(windows).duplicated(keep=False).to_numpy()
    if again.any():
        starts = np.flatnonzero(again)
        # Words covered by repeated windows: each adds the words up to the next start.
        repeated = int(np.minimum(np.diff(starts), window).sum()) + window
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(np.unique(hashes)),
        without(_CAPITALS),
        without(b"!"),
    )


def text_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add one struct column with the counts of every whole text.

    The struct replaces a column of the same name; all other columns stay.
    Memory per task is that of one batch of texts.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")

    return docs.withColumn(into, F.pandas_udf(count, STATISTICS_TYPE)(F.col(text).cast("binary")))


@dataclass(frozen=True)
class Test:
    """``statistic <= threshold`` or ``statistic > threshold``."""

    statistic: str
    above: bool
    threshold: float

    def covers(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.statistic].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Test, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(table), bool)
    for test in rule:
        out &= test.covers(table)
    return out


def _best_test(table: pd.DataFrame, bad: np.ndarray, cuts: dict[str, np.ndarray]) -> Test | None:
    """The test with the largest gain: bad rows kept times the rise of their log share."""
    p0, n0 = bad.sum(), len(bad)
    best, best_gain = None, 1e-9
    for name, thresholds in cuts.items():
        values = table[name].to_numpy()
        place = np.searchsorted(thresholds, values, side="left")  # value <= thresholds[place]
        below = np.cumsum(np.bincount(place, minlength=len(thresholds) + 1))[:-1]
        bad_below = np.cumsum(np.bincount(place, weights=bad, minlength=len(thresholds) + 1))[:-1]
        for above, n, p in ((False, below, bad_below), (True, n0 - below, p0 - bad_below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / n) - np.log2(p0 / n0)), 0.0)
            i = int(np.argmax(gain)) if len(gain) else 0
            if len(gain) and gain[i] > best_gain:
                best, best_gain = Test(name, above, float(thresholds[i])), gain[i]
    return best


def learn_rules(
    table: pd.DataFrame,
    bad: np.ndarray,
    max_rules: int = 12,
    max_tests: int = 4,
    min_precision: float = 0.8,
    min_support: int = 5,
    n_cuts: int = 128,
) -> list[Rule]:
    """Ordered rules that each reject documents, learned from labelled statistics.

    ``table`` holds the statistics, ``bad`` marks documents labelled as poor.
    Every third row is held back for pruning and for judging a rule: one is
    kept only if at least ``min_precision`` of what it covers there is poor,
    on ``min_support`` rows or more.  Without poor or without good rows the
    list is empty, so nothing is rejected.
    """
    rules: list[Rule] = []
    held = np.arange(len(table)) % 3 == 2
    left = np.ones(len(table), bool)
    while len(rules) < max_rules:
        grow, prune = left & ~held, left & held
        if not bad[grow].any() or bad[grow].all():
            break
        part, part_bad = table[grow], bad[grow].astype(float)
        quantiles = np.linspace(0, 1, n_cuts + 1)[:-1]
        cuts = {c: np.unique(np.quantile(part[c], quantiles, method="lower")) for c in table.columns}
        rule: Rule = ()
        while len(rule) < max_tests and not part_bad.all():
            test = _best_test(part, part_bad, cuts)
            if test is None:
                break
            inside = test.covers(part)
            values = part[test.statistic].to_numpy()
            above = values[values > test.threshold]
            # Halfway to the next value seen, so that the test is no tighter than the data ask.
            test = replace(test, threshold=float((test.threshold + above.min()) / 2)) if len(above) else test
            rule += (test,)
            part, part_bad = part[inside], part_bad[inside]

        def worth(candidate: Rule) -> tuple[float, int]:
            hit = _covered(candidate, table[prune])
            p = int(bad[prune][hit].sum())
            return ((2 * p - int(hit.sum())) / max(int(hit.sum()), 1), p)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        hit = _covered(rule, table)
        judged = hit & prune
        if judged.sum() < min_support or bad[judged].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def ratio(name: str, statistics: str = "statistics") -> Column:
    """One of :data:`RATIOS` as a column; a count of 0 divides as 1."""
    over, under = (F.col(f"{statistics}.{count}") for count in RATIOS[name])
    return over / F.greatest(under, F.lit(1))


def verdict(rules: list[Rule], statistics: str = "statistics") -> Column:
    """The decision list as one ordered conditional expression.

    Gives the text of the first rule that covers a row, or null where none
    does and the row is kept.
    """
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        covers = F.lit(True)
        for test in rule:
            side = ratio(test.statistic, statistics)
            covers = covers & ((side > test.threshold) if test.above else (side <= test.threshold))
        out = F.when(covers, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **settings) -> list[Rule]:
    """Learn the rules from at most ``max_rows`` labelled documents (``quality`` 0 is poor).

    Only the statistics of that bounded sample reach the driver.
    """
    sample = text_statistics(labelled_sample(docs, labels, "quality", max_rows))
    rows = sample.select("doc_id", "label", *[ratio(name).alias(name) for name in RATIOS]).toPandas()
    rows = rows.sort_values(["doc_id", *RATIOS]).sample(frac=1.0, random_state=7)
    return learn_rules(rows[list(RATIOS)].reset_index(drop=True), rows["label"].to_numpy() == 0, **settings)


def judge(docs: DataFrame, rules: list[Rule], min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add ``statistics``, ``base_failed``, ``failed_rule`` and ``kept`` to every document.

    ``base_failed`` marks texts of fewer than ``min_words`` words (null and
    empty ones too) or with more than ``max_repeat_percent`` percent of their
    words in repeated windows.  The learned rules judge the others;
    ``failed_rule`` names the first that rejects a text.
    """
    words, repeats = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    failed = (words < min_words) | (repeats * 100 > words * max_repeat_percent)
    out = text_statistics(docs).withColumn("base_failed", failed)
    out = out.withColumn("failed_rule", F.when(~F.col("base_failed"), verdict(rules)))
    return out.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
