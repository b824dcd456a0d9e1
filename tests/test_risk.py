"""Features over time, drift and walk-forward tests against plain-Python answers on small made-up rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from txnscore.operators.backtest import walk_forward
from txnscore.operators.drift import feature_drift
from txnscore.operators.recent import burst_fraud_rate, mark_bursts, prior_activity

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SHAPE = "txn_id bigint, event_time timestamp, amount double, nameOrig string, nameDest string, isFraud int"


def payments(seed, count=400, days=4):
    """Payments with a busy payer, equal times, odd amounts, missing accounts and repeated rows."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        time = START + dt.timedelta(minutes=draw.randrange(days * 24 * 4) * 15)
        amount = draw.choice([None, math.nan, 1.5, 20.0, 7.25, 100.0])
        payer = draw.choice(["A", "A", "A", "B", " B", None, f"C{draw.randrange(40)}"])
        rows.append((i, time, amount, payer, draw.choice(["M", "M", "A", None, "N"]), draw.choice([0, 0, 1, None])))
    return rows + rows[:20]


def test_prior_activity_looks_back_exactly_one_day(spark):
    rows = payments(1)
    got = {r["txn_id"]: tuple(r)[1:] for r in prior_activity(spark.createDataFrame(rows, SHAPE)).collect()}
    distinct = list({r[0]: r for r in rows}.values())
    assert len(got) == len(distinct)
    for row in distinct:
        expected = []
        for place in (3, 4):
            near = [o for o in distinct if o[place] == row[place] is not None and row[1] - dt.timedelta(days=1) <= o[1] < row[1]]
            amounts = [o[2] for o in near if o[2] is not None and not math.isnan(o[2])]
            expected += [len(near), sum(amounts) / len(amounts) if amounts else 0.0]
        assert got[row[0]] == pytest.approx(tuple(expected)), row


def test_prior_activity_keeps_infinite_amounts_and_microseconds(spark):
    second, day, tick = dt.timedelta(seconds=1), dt.timedelta(days=1), dt.timedelta(microseconds=1)
    times = [START, START + second, START + day, START + day + tick, START + day + second + tick]
    rows = [(i, t, math.inf if i == 0 else 2.0, "A", None, 0) for i, t in enumerate(times)]
    out = prior_activity(spark.createDataFrame(rows, SHAPE)).orderBy("txn_id").collect()
    assert [r["prior_orig_freq"] for r in out] == [0, 1, 2, 2, 2]
    assert [r["prior_orig_mean"] for r in out] == [0.0, math.inf, math.inf, 2.0, 2.0]
    assert {r["prior_dest_freq"] for r in out} == {0}
    assert prior_activity(spark.createDataFrame([], SHAPE)).count() == 0


def test_bursts_match_a_search_of_all_sets(spark):
    rows = payments(2, count=300, days=3)
    marked = mark_bursts(spark.createDataFrame(rows, SHAPE))
    got = {r["txn_id"]: r["in_burst"] for r in marked.collect()}
    distinct = list({r[0]: r for r in rows}.values())
    times = {}
    for r in distinct:
        times.setdefault(r[3], []).append(r[1])
    limit = dt.timedelta(hours=3)
    expected = {
        r[0]: r[3] is not None
        and any(first <= r[1] <= first + limit and sum(first <= t <= first + limit for t in times[r[3]]) >= 4 for first in times[r[3]])
        for r in distinct
    }
    assert got == expected
    assert 0 < sum(expected.values()) < len(expected)
    report = {r["in_burst"]: tuple(r)[1:] for r in burst_fraud_rate(marked).collect()}
    for inside in (True, False):
        labels = [r[5] for r in distinct if expected[r[0]] == inside]
        known = [x for x in labels if x is not None]
        assert report[inside] == (len(labels), len(known), sum(known), pytest.approx(sum(known) / len(known)))


def test_burst_report_of_an_empty_table_has_both_rows(spark):
    out = burst_fraud_rate(mark_bursts(spark.createDataFrame([], SHAPE))).collect()
    assert sorted(tuple(r) for r in out) == [(False, 0, 0, 0, None), (True, 0, 0, 0, None)]


def test_drift_is_the_largest_gap_between_the_two_distributions(spark):
    draw = random.Random(3)
    old = [(draw.choice([1.0, 2.0, 2.0, 0.0, -0.0, math.nan, None]), draw.gauss(0, 1), None) for _ in range(300)]
    new = [(draw.choice([2.0, 3.0, math.inf]), draw.gauss(0.4, 1), 1.0) for _ in range(200)]
    names = ["a", "b", "c"]
    tables = [spark.createDataFrame(rows, "a double, b double, c double") for rows in (old, new)]
    got = {r["feature"]: r for r in feature_drift(*tables, names).collect()}
    turned = {r["feature"]: r for r in feature_drift(*tables[::-1], names).collect()}
    for k, name in enumerate(names):
        x, y = ([r[k] for r in rows if r[k] is not None and math.isfinite(r[k])] for rows in (old, new))
        assert (got[name]["history_rows"], got[name]["live_rows"]) == (len(x), len(y))
        if not x or not y:
            assert got[name]["distance"] is None and got[name]["history_mean"] is None
            continue
        gaps = [abs(sum(a <= v for a in x) / len(x) - sum(b <= v for b in y) / len(y)) for v in x + y]
        assert got[name]["distance"] == pytest.approx(max(gaps)) == pytest.approx(turned[name]["distance"])
        assert got[name]["live_mean"] == pytest.approx(sum(y) / len(y))
    same = feature_drift(tables[0], tables[0], ["b"]).first()
    assert same["distance"] == 0.0


def fit(x, y):
    """Half the squared weight plus the summed log loss, by Newton steps."""
    design = np.c_[np.ones(len(x)), x]
    beta, penalty = np.zeros(2), np.diag([0.0, 1.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (p - y) + penalty @ beta)
    return beta


def test_walk_forward_fits_only_on_earlier_rows(spark):
    """The classes are equal in number before each start, so balancing keeps every row."""
    draw = random.Random(4)
    rows = [(2 * i + k, START + dt.timedelta(hours=i), draw.gauss(2.0 * k * (i < 200), 1), k) for i in range(400) for k in (0, 1)]
    table = spark.createDataFrame(rows, "txn_id bigint, event_time timestamp, x double, isFraud int")
    starts = [START.date() + dt.timedelta(days=d) for d in (0, 7, 60)]
    out = walk_forward(table, ["x"], starts).orderBy("week_start").collect()
    assert [r["train_rows"] for r in out] == [0, 336, 800]
    assert tuple(out[0])[2:] == (336, 168, None, None, None) and tuple(out[2])[2:] == (0, 0, None, None, None)
    before = [r for r in rows if r[1] < START + dt.timedelta(days=7)]
    week = [r for r in rows if START + dt.timedelta(days=7) <= r[1] < START + dt.timedelta(days=14)]
    beta = fit(np.array([r[2] for r in before]), np.array([r[3] for r in before]))
    hits = [(int(beta[0] + beta[1] * r[2] > 0), r[3]) for r in week]
    assert out[1]["test_rows"] == len(week)
    assert out[1]["accuracy"] == pytest.approx(sum(p == y for p, y in hits) / len(hits))
    assert out[1]["precision"] == pytest.approx(hits.count((1, 1)) / sum(p for p, _ in hits))
    assert out[1]["recall"] == pytest.approx(hits.count((1, 1)) / sum(y for _, y in hits))
