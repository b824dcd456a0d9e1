"""Alert thresholds, cases and followed payments against plain-Python answers on small made-up rows."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.test_streams import land, message, model
from txnscore.operators.cases import case_report, link_cases
from txnscore.operators.thresholds import best_thresholds
from txnscore.schema import HISTORY_SCHEMA
from txnscore.sources.topic import Topic
from txnscore.streaming import jobs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def share(part, whole):
    return part / whole if whole else None


def best_by_hand(rows):
    """(threshold, precision, recall, test_precision, test_recall) of (score, label, chooses) rows."""
    choosing, testing = ([r for r in rows if r[2] is side] for side in (True, False))
    frauds = sum(y == 1 for _, y, _ in choosing)
    if not frauds:
        return (None,) * 5

    def flagged(part, t):
        hits = [y for s, y, _ in part if s >= t]
        return sum(y == 1 for y in hits), len(hits)

    f1 = lambda t: 2 * flagged(choosing, t)[0] / (flagged(choosing, t)[1] + frauds)
    best = max({s for s, _, _ in choosing}, key=lambda t: (f1(t), t))
    (tp, n), (test_tp, test_n) = flagged(choosing, best), flagged(testing, best)
    return best, share(tp, n), share(tp, frauds), share(test_tp, test_n), share(test_tp, sum(y == 1 for _, y, _ in testing))


def test_thresholds_match_a_search_over_all_scores(spark):
    draw = random.Random(5)
    rows = {
        "mixed": [(draw.randrange(-20, 20) / 4, int(draw.random() < 0.2), draw.random() < 0.6) for _ in range(300)],
        "no fraud to choose by": [(1.0, 0, True), (2.0, 1, False)],
        "ties": [(3.0, 1, True), (2.0, 0, True), (1.0, 1, True), (1.0, 0, True), (9.0, 0, False)],
        "no tests": [(1.0, 1, True)],
        "only tests": [(1.0, 1, False)],
        "tests above all": [(0.5, 1, True), (0.25, 0, True), (0.4, 1, False), (0.3, 1, False)],
    }
    scored = spark.createDataFrame([(m, *r) for m, part in rows.items() for r in part], "model_name string, score double, isFraud int, chooses boolean")
    got = {r[0]: tuple(r)[1:] for r in best_thresholds(scored.repartition(5), F.col("chooses")).collect()}
    assert got == {m: best_by_hand(part) for m, part in rows.items()}
    # Scores that are twice as high double the threshold and change nothing else.
    doubled = {r[0]: tuple(r)[1:] for r in best_thresholds(scored.withColumn("score", F.col("score") * 2), F.col("chooses")).collect()}
    assert doubled == {m: (None if v[0] is None else 2 * v[0], *v[1:]) for m, v in got.items()}
    assert best_thresholds(scored.limit(0), F.col("chooses")).count() == 0


def cases_by_hand(alerts):
    """Case id per alert, by merging sets of alerts that share an account."""
    case = {a[0]: a[0] for a in alerts}
    changed = True
    while changed:
        changed, least = False, {}
        for txn, payer, payee in alerts:
            for account in {payer, payee} - {None}:
                least[account] = min(least.get(account, case[txn]), case[txn])
        for txn, payer, payee in alerts:
            new = min([case[txn], *(least[a] for a in {payer, payee} - {None})])
            changed |= new != case[txn]
            case[txn] = new
    return case


@pytest.mark.parametrize("shape", ["random", "chain", "star", "empty"])
def test_cases_follow_chains_of_any_length(spark, shape):
    draw = random.Random(7)
    if shape == "random":
        name = lambda: draw.choice([None, " A", "A"] + [f"C{i}" for i in range(60)])
        alerts = [(i, name(), name()) for i in range(60)]
    elif shape == "chain":
        names = [f"C{i}" for i in range(41)]
        draw.shuffle(names)
        alerts = [(100 - i, a, b) for i, (a, b) in enumerate(zip(names, names[1:]))]
    else:
        alerts = [(i, f"C{i}", "hub") for i in range(50)] if shape == "star" else []
    rows = [(txn, START + dt.timedelta(hours=txn), float(txn), payer, payee, [0, 1, None][txn % 3]) for txn, payer, payee in alerts]
    df = spark.createDataFrame(rows, "txn_id bigint, event_time timestamp, amount double, nameOrig string, nameDest string, isFraud int")
    linked = link_cases(df.repartition(3))
    expected = cases_by_hand(alerts)
    assert {r["txn_id"]: r["case_id"] for r in linked.collect()} == expected

    report = {r["case_id"]: r for r in case_report(linked).collect()}
    assert set(report) == set(expected.values())
    for case, r in report.items():
        own = [a for a in rows if expected[a[0]] == case]
        accounts = {x for a in own for x in a[3:5]} - {None}
        assert (r["alerts"], r["accounts"], r["amount"]) == (len(own), len(accounts), sum(a[2] for a in own))
        assert r["fraud"] == sum(a[5] == 1 for a in own)
        span = [(t.astimezone(dt.timezone.utc) if t.tzinfo else t.astimezone(dt.timezone.utc)) for t in (r["first_time"], r["last_time"])]
        assert span == [min(a[1] for a in own), max(a[1] for a in own)]


def test_payments_after_an_alert_are_found_in_any_order(spark, scratch):
    """Made-up payments among few accounts, published out of order and partly twice, in many micro-batches."""
    draw = random.Random(3)
    payments = [
        {
            "txn_id": i,
            "amount": draw.choice([1.0, 2.0, 9.0]),
            "type": "TRANSFER",
            "nameOrig": draw.choice(["A", "B", "C", " A", None]),
            "nameDest": draw.choice(["A", "B", "D", None]),
            "event_time": draw.choice([None] + [START + dt.timedelta(hours=h) for h in range(0, 72, 6)] * 2),
        }
        for i in range(80)
    ]
    wire = [message(**{**p, "event_time": p["event_time"] and p["event_time"].isoformat()}) for p in payments]
    topic, out = Topic(path=f"{scratch}/topic"), f"{scratch}/out"
    for at in range(0, len(wire), 20):
        land(spark, topic.path, wire[at : at + 20] + wire[max(at - 5, 0) : at + 2], first=at * 2)
        jobs.run_alert_followers(spark, topic, model("m", 5.0), out, max_per_trigger=1)
    expected = {
        (a["txn_id"], p["txn_id"], a["nameDest"], p["type"], p["amount"], (p["event_time"] - a["event_time"]).total_seconds())
        for a in payments
        for p in payments
        if a["amount"] > 5 and a["nameDest"] and a["nameDest"] == p["nameOrig"] and a["event_time"] and p["event_time"]
        and dt.timedelta(0) < p["event_time"] - a["event_time"] <= dt.timedelta(hours=24)
    }
    got = [tuple(r) for r in jobs.alert_followers(spark, out).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert 86400.0 in {r[5] for r in got}


def test_archived_transactions_join_the_history_once(spark, scratch):
    topic, out, path = Topic(path=f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/history"
    old = (1, START, 1, "PAYMENT", 1.0, "A", 0.0, 0.0, "B", 0.0, 0.0, 0, 0)
    spark.createDataFrame([old, old], HISTORY_SCHEMA).write.parquet(path)
    timed = lambda txn_id, step, time: {**message(txn_id), "step": step, "event_time": time}
    payloads = [
        timed(1, 5, None),  # known to the history
        timed(2, None, "2026-03-02T00:59:59.5Z"),
        timed(3, 3, None),
        timed(4, None, None),  # neither step nor time
        timed(5, 7, "2026-03-01T00:00:00Z"),
        timed(5, 7, "2026-03-01T00:00:00Z"),
        "not json",
        {**message(6), "amount": None},
        timed(7, None, "2026-02-28T23:30:00Z"),
    ]
    land(spark, topic.path, [p if isinstance(p, str) else json.dumps(p) for p in payloads])
    jobs.run_scoring(spark, topic, model("m", 5.0), out, console=False)
    for _ in range(2):
        jobs.extend_history(spark, out, path)
        rows = spark.read.parquet(path).selectExpr("txn_id", "step", "unix_seconds(event_time) - unix_seconds(timestamp'2026-03-01 00:00:00Z')").collect()
        assert sorted(tuple(r) for r in rows) == [(1, 1, 0), (1, 1, 0), (2, 25, 89999), (3, 3, 7200), (5, 7, 0), (7, 0, -1800)]
