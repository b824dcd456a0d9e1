"""Streams over small recorded topics; all messages and files are made up for the tests."""

import datetime as dt
import json

import pytest

from txnscore.operators import windows
from txnscore.operators.models import LinearModel
from txnscore.plans.csv_uploads import replay_files
from txnscore.schema import FIELD_NAMES, TOPIC_RECORD_SCHEMA
from txnscore.session import settings
from txnscore.sources.keyed_table import merge_keyed, read_keyed
from txnscore.sources.predictions import merge_predictions
from txnscore.sources.topic import Topic, read_topic
from txnscore.streaming import jobs, spikes
from txnscore.streaming.sinks import TableSink

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
FEATURES = ("amount", "balance_change_orig", "balance_change_dest")


def model(name, threshold):
    """Flags amounts above the threshold."""
    return LinearModel(name, "balance", -threshold, FEATURES, dict(zip(FEATURES, (1.0, 0.0, 0.0))))


def message(txn_id, amount=1.0, **more):
    return {"txn_id": txn_id, "step": 1, "amount": amount, "isFraud": 0, **dict.fromkeys(["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"], 0.0), **more}


def land(spark, path, payloads, first=0):
    """One file of messages, published an hour apart, in one partition."""
    rows = [
        (i, "t", 0, i, START + dt.timedelta(hours=i), (p if isinstance(p, str) else json.dumps(p)).encode())
        for i, p in enumerate(payloads, first)
    ]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def predictions(df):
    return {r["txn_id"]: r["prediction"] for r in df.collect()}


def test_models_roll_over_at_a_cut_and_recovered_messages_join(spark, scratch):
    topic, out, cut = Topic(path=f"{scratch}/topic"), f"{scratch}/out", START + dt.timedelta(hours=3)
    first = [message(1, 5.0), message("2", "7.0"), message(3, 5.0, oldbalanceOrg=None)]
    second = [message(4, 5.0), message(1, 5.0), message(5, 50.0), message("4", "6"), message("2", "70"), "not json"]
    land(spark, topic.path, first)
    land(spark, topic.path, second, first=3)
    old, new = model("old", 3.0), model("new", 10.0)
    jobs.run_scoring(spark, topic, old, out, max_per_trigger=1, console=False, until=cut, writer="old")
    jobs.run_scoring(spark, topic, new, out, max_per_trigger=1, console=False, start=cut, writer="new")
    scored = jobs.first_scored(spark, f"{out}/predictions").collect()
    # The replay of message 1 after the cut changes nothing.
    assert {r["txn_id"]: (r["writer"], r["prediction"]) for r in scored} == {1: ("old", 1.0), 4: ("new", 0.0), 5: ("new", 1.0)}
    report = {(r["publish_date"].isoformat(), r["reason"]): r["messages"] for r in jobs.quarantine_report(spark, out).collect()}
    assert report == {("2026-04-01", "corrupt"): 4, ("2026-04-01", "null_feature"): 1}

    assert predictions(jobs.recover_quarantined(spark, out, new)) == {2: 0.0}
    assert sorted(r["reason"] for r in jobs.quarantined_messages(spark, out).collect()) == ["corrupt", "null_feature"]
    assert predictions(jobs.recover_quarantined(spark, out, old)) == {2: 0.0}
    assert predictions(jobs.stored_predictions(spark, out)) == {1: 1.0, 2: 0.0, 4: 0.0, 5: 1.0}


def test_a_stream_from_the_latest_message_resumes_where_it_started(spark, scratch):
    topic, out = Topic(path=f"{scratch}/topic"), f"{scratch}/out"
    table, alerts = TableSink("json", {"path": f"{scratch}/scored"}), Topic(name="warn", path=f"{scratch}/warn")
    run = lambda: jobs.run_scoring(spark, topic, model("m", 3.0), out, console=False, start="latest", predictions=table, alerts=alerts)
    land(spark, topic.path, [message(1, 5.0)])
    run()
    land(spark, topic.path, [message(2, 5.0), message(3, 1.0)], first=1)
    run()
    assert predictions(jobs.stored_predictions(spark, out, table)) == {2: 1.0, 3: 0.0}
    assert [(r["txn_id"], r["amount"]) for r in jobs.emitted_alerts(spark, alerts).collect()] == [(2, 5.0)]
    sent = [json.loads(r["value"]) for r in read_topic(spark, alerts).collect()]
    assert sent[0]["txn_id"] == 2 and sent[0]["probability"] > 0.5


def test_spikes_are_flagged_in_the_stream_over_many_batches(spark, scratch):
    """Account A is busy on day 5 and B every day; a late row of A arrives in the last batch."""
    days = {"A": [1, 1, 0, 0, 0, 6, 0, 3], "B": [3] * 8, "C": [0, 0, 0, 0, 0, 0, 0, 3]}
    rows = [(name, day) for day in range(8) for name, counts in days.items() for _ in range(counts[day])] + [("A", 5)]
    events = [
        message(i, nameOrig=name, event_time=(START + dt.timedelta(days=day, minutes=i)).isoformat()) for i, (name, day) in enumerate(rows)
    ]
    topic, out = Topic(path=f"{scratch}/topic"), f"{scratch}/out"
    for at in range(0, len(events), 12):
        land(spark, topic.path, events[at : at + 12] + events[at : at + 2], first=at * 2)
    jobs.run_frequency_spikes(spark, topic, out, max_per_trigger=1)
    got = sorted((r["nameOrig"], (r["day"] - START.date()).days, r["txn_count"], round(r["prior_mean"] * 7)) for r in jobs.flagged_spikes(spark, out).collect())
    counted = spark.createDataFrame([(n, START + dt.timedelta(days=d)) for n, d in rows], "nameOrig string, event_time timestamp")
    batch = windows.frequency_spikes(windows.daily_counts(counted))
    assert got == sorted((r["nameOrig"], (r["day"] - START.date()).days, r["txn_count"], round(r["prior_mean"] * 7)) for r in batch.collect())
    assert ("A", 5, 7, 2) in got and ("C", 7, 3, 0) in got


def test_spike_state_is_kept_for_many_accounts_at_once(spark, scratch):
    """1500 made-up accounts with a payment each need no more calls of the state function than there are buckets."""
    topic = Topic(path=f"{scratch}/topic")
    land(spark, topic.path, [message(i, nameOrig=f"C{i}", event_time=START.isoformat()) for i in range(1500)])
    query = jobs.run_frequency_spikes(spark, topic, f"{scratch}/out")
    states = [operator["numRowsTotal"] for operator in query.recentProgress[0]["stateOperators"]]
    assert max(states) == 1500 and 0 < min(states) <= spikes.BUCKETS
    assert jobs.flagged_spikes(spark, f"{scratch}/out").count() == 0


def test_files_become_predictions_and_alerts(spark, scratch, tmp_path):
    header = ",".join(FIELD_NAMES)
    line = "{},TRANSFER,{},C1,10,0,C2,0,0,1,0"
    files = {
        "a.csv": [header, line.format(1, 5), line.format(1, 5), line.format(2, "NaN"), ""],
        "more/a.csv": ["﻿" + ",".join(["extra", *reversed(FIELD_NAMES)]) + "\r", "x," + ",".join(reversed(line.format(3, 1).split(","))) + "\r"],
        "bad.csv": [header, line.format(4, 5), line.format("four", 5)],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(text + "\n" for text in lines).encode())
    out = replay_files(spark, str(tmp_path), model("m", 3.0), f"{scratch}/out", console=False)
    assert sorted((r["step"], r["amount"], r["is_fraud"], r["prediction"]) for r in out.collect()) == [(1, 5.0, 1, 1.0), (1, 5.0, 1, 1.0), (3, 1.0, 1, 0.0)]
    report = {r["file_name"]: (r["passed"], r["first_bad_line"]) for r in spark.read.parquet(f"{scratch}/out/report").collect()}
    assert report == {"a.csv": (True, None), "more/a.csv": (True, None), "bad.csv": (False, 3)}
    assert [r["reason"] for r in jobs.quarantined_messages(spark, f"{scratch}/out").collect()] == ["non_finite"]
    assert jobs.emitted_alerts(spark, jobs.alert_topic(f"{scratch}/out")).count() == 2


def test_keyed_table_merges_in_place(spark, scratch, monkeypatch):
    table = lambda rows: spark.createDataFrame(rows, "k bigint, v string")
    rows = lambda: {r["k"]: r["v"] for r in read_keyed(spark, scratch).collect()}
    merge_keyed(table([(k, "old") for k in range(20)] + [(None, "lost")]), scratch, "k", buckets=4)
    for _ in range(2):
        merge_keyed(table([(3, "new"), (99, "new")]), scratch, "k")
        assert rows() == {**{k: "old" for k in range(20)}, 3: "new", 99: "new"}
    before = rows()
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *args, **kw: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        fresh = spark.range(5).selectExpr("id k", "'half' v")
        with pytest.raises(RuntimeError):
            merge_keyed(fresh, scratch, "k")
    assert rows() == before
    merge_keyed(table([]), scratch, "k")
    assert rows() == before


def test_predictions_are_replaced_by_transaction(spark, scratch):
    shape = "txn_id bigint, step int, amount double, is_fraud int, prediction double"
    merge_predictions(scratch, spark.createDataFrame([(1, 1, 1.0, 0, 0.0), (2, 1, None, None, 1.0)], shape), "v0")
    for _ in range(2):
        merge_predictions(scratch, spark.createDataFrame([(2, 2, 3.0, 1, 0.0)], shape), "v1")
    stored = {r["txn_id"]: (r["step"], r["prediction"], r["model_version"]) for r in read_keyed(spark, scratch).collect()}
    assert stored == {1: (1, 0.0, "v0"), 2: (2, 0.0, "v1")}


def test_state_is_dealt_into_few_partitions(spark, scratch):
    """A session with many shuffle partitions gets no more pieces of state than it has use for."""
    topic, cores = Topic(path=f"{scratch}/topic"), spark.sparkContext.defaultParallelism
    land(spark, topic.path, [message(i, nameOrig=f"C{i}", event_time=START.isoformat()) for i in range(500)])
    with settings(spark, {jobs.SHUFFLE_PARTITIONS: str(3 * cores + 40)}):
        query = jobs.run_windowed_counts(spark, topic, f"{scratch}/out")
    dealt = [operator["numShufflePartitions"] for operator in query.recentProgress[0]["stateOperators"]]
    assert len(dealt) == 2 and max(dealt) <= max(jobs.STATE_PARTITIONS, cores)
    assert jobs.windowed_counts_table(spark, f"{scratch}/out").count() == 500


def test_a_scored_batch_is_stored_in_few_files(spark, scratch):
    """However many partitions a shuffle has, a batch becomes one file per core at most."""
    topic, cores = Topic(path=f"{scratch}/topic"), spark.sparkContext.defaultParallelism
    land(spark, topic.path, [message(i) for i in range(500)])
    with settings(spark, {jobs.SHUFFLE_PARTITIONS: str(3 * cores + 40)}):
        jobs.run_scoring(spark, topic, model("m", 5.0), f"{scratch}/out", console=False)
    stored = spark.read.parquet(f"{scratch}/out/predictions")
    assert stored.count() == 500 and len(stored.inputFiles()) <= cores


def test_account_statistics_are_dealt_once_for_all_micro_batches(spark, scratch):
    topic, out = Topic(path=f"{scratch}/topic"), f"{scratch}/out"
    for i in range(3):
        land(spark, topic.path, [message(i, nameOrig="a", nameDest="b")], first=i)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stats = [
        spark.createDataFrame([(account, 2, 5.0)], f"name{role} string, {role.lower()}_freq bigint, mean_{role.lower()} double")
        for role, account in (("Orig", "a"), ("Dest", "b"))
    ]
    jobs.run_account_features(spark, topic, *[s.mapInArrow(counted, s.schema) for s in stats], out, max_per_trigger=1)
    found = jobs.account_features_table(spark, out).select("txn_id", "orig_freq", "mean_orig", "dest_freq", "mean_dest")
    assert sorted(map(tuple, found.collect())) == [(i, 2, 5.0, 2, 5.0) for i in range(3)]
    assert read.value == 2
