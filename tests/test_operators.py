"""Operators on small inputs built here, including odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscore.functions.codec import decode_topic_records
from txnscore.functions.hashing import fraction_threshold_hex
from txnscore.operators import features as feat
from txnscore.operators import messages as msg
from txnscore.operators import models, profile, sampling

# Six made-up transactions; row 6 has a null paying account.
SIX = [
    (1, 1, "PAYMENT", 10.0, "C1", 100.0, 90.0, "M1", 0.0, 0.0, 0, 0),
    (2, 1, "PAYMENT", 30.0, "C1", 90.0, 60.0, "M1", 0.0, 0.0, 0, 0),
    (3, 1, "TRANSFER", 500.0, "C2", 500.0, 0.0, "C9", 0.0, 0.0, 1, 1),
    (4, 2, "CASH_OUT", 300.0, "C3", 300.0, 0.0, "C9", 50.0, 350.0, 1, 0),
    (5, 2, "CASH_IN", 20.0, "C1", 60.0, 80.0, "C8", 200.0, 180.0, 0, 0),
    (6, 3, "DEBIT", 100.0, None, 400.0, 300.0, "C8", 180.0, 280.0, 0, 0),
]
SCHEMA = (
    "txn_id long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
    "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int"
)


@pytest.fixture
def six(spark):
    return spark.createDataFrame(SIX, SCHEMA)


def test_account_features_and_fixed_model(spark, six):
    got = {r["txn_id"]: r for r in feat.balance_changes(feat.attach_account_features(six)).collect()}
    expected = {
        1: (3, 2, 20, 20, -10, 0), 2: (3, 2, 20, 20, -30, 0), 3: (1, 2, 500, 400, -500, 0),
        4: (1, 2, 300, 400, -300, 300), 5: (3, 2, 20, 60, 20, -20), 6: (0, 2, 0, 60, -100, 100),
    }
    for k, (of, df_, mo, md, bo, bd) in expected.items():
        r = got[k]
        assert (r["orig_freq"], r["dest_freq"], r["mean_orig"], r["mean_dest"]) == (of, df_, mo, md)
        assert (r["balance_change_orig"], r["balance_change_dest"]) == (bo, bd)
    model = models.LinearModel("m", "balance", -3.0, ("amount", "balance_change_orig", "balance_change_dest"),
                               {"amount": 0.01, "balance_change_orig": -0.01, "balance_change_dest": 0.0})
    preds = {r["txn_id"]: r["prediction"] for r in models.score_rows(feat.balance_changes(six), model).collect()}
    assert preds == {1: 0.0, 2: 0.0, 3: 1.0, 4: 1.0, 5: 0.0, 6: 0.0}


def test_amount_summary_quartiles(spark, six):
    rows = {r["isFraud"]: r for r in profile.amount_summary_by_class(six).collect()}
    r0, r1 = rows[0], rows[1]
    assert (r0["count"], r0["mean"], r0["min"], r0["q25"], r0["q50"], r0["q75"], r0["max"]) == (4, 40, 10, 17.5, 25, 47.5, 100)
    assert math.isclose(r0["std"], 40.8248, rel_tol=1e-5) and math.isclose(r1["std"], 141.4214, rel_tol=1e-5)
    assert (r1["q25"], r1["q50"], r1["q75"]) == (350, 400, 450)


def test_exact_quantiles_with_narrowing(spark):
    # Force the histogram narrowing passes with a tiny exact threshold.
    from txnscore.operators.quantiles import exact_quantiles

    values = [float(v) for v in np.random.default_rng(7).lognormal(8, 2, 5000).round(2)] + [5.0] * 700
    df = spark.createDataFrame([(0, v) for v in values] + [(1, None)], "g int, v double")
    got = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], max_exact=50, buckets=8)
    want = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    assert got[0]["n"] == len(values)
    assert np.allclose(got[0]["q"], want, rtol=1e-12)
    assert got[1] == {"n": 0, "q": [None, None, None]}


# Made-up message payloads covering each decoding rule.
PAYLOADS = [
    ('{"txn_id":1,"step":1,"amount":2.5}', 1, 2.5, False),
    ('{"txn_id":2,"step":"1","amount":"2.5"}', None, None, True),
    ('{"txn_id":3,"step":1.5,"amount":2}', None, 2.0, True),
    ('{"txn_id":4,"step":3000000000,"amount":1}', None, 1.0, True),
    ('{"txn_id":5,"step":1}', 1, None, False),
    ('{"txn_id":6,"STEP":1,"amount":1,"extra":2}', None, 1.0, False),
    ('{"txn_id":7,"step":1,"amount":NaN}', 1, float("nan"), False),
    ("oops", None, None, True),
    ("", None, None, True),
    ("[1,2]", None, None, True),
]


def test_decode_and_screen(spark):
    records = spark.createDataFrame(
        [(i, bytearray(p.encode())) for i, (p, *_rest) in enumerate(PAYLOADS)], "msg_id long, value binary"
    ).withColumn("publish_time", F.current_timestamp())
    rows = {r["msg_id"]: r for r in msg.screen(decode_topic_records(records)).collect()}
    for i, (_, step, amount, corrupt) in enumerate(PAYLOADS):
        r = rows[i]
        assert r["step"] == step and r["corrupt"] == corrupt, (i, r)
        assert (r["amount"] is None and amount is None) or (
            isinstance(amount, float) and (math.isnan(amount) and math.isnan(r["amount"]) or r["amount"] == amount)
        )
    assert rows[0]["reason"] == "null_feature" and rows[1]["reason"] == "corrupt" and rows[7]["txn_id"] is None


def test_sampling_ignores_partitioning(spark, six):
    many = six.union(six.where("txn_id = 2"))  # a repeated row: same id, same values
    a = sampling.stratified_split(many.repartition(1), 0.5, 2).collect()
    b = sampling.stratified_split(many.repartition(7, "amount"), 0.5, 2).collect()
    assert sorted((r["txn_id"], r["split"]) for r in a) == sorted((r["txn_id"], r["split"]) for r in b)
    counts = {}
    for r in a:
        counts[(r["isFraud"], r["split"])] = counts.get((r["isFraud"], r["split"]), 0) + 1
    assert counts[(0, "test")] + counts[(1, "test")] == 4  # ceil(0.5 x 7)
    assert fraction_threshold_hex(1.0) > "f" * 16 and fraction_threshold_hex(0.0) == "0" * 16


def test_one_hot_rows_cover_every_category(spark):
    df = spark.createDataFrame([(1, "B"), (1, "B"), (2, None), (3, "A")], "txn_id bigint, type string")
    found = sorted(tuple(r) for r in feat.one_hot_long(df).collect())
    assert found == [(1, "A", 0), (1, "B", 1), (2, "A", 0), (2, "B", 0), (3, "A", 1), (3, "B", 0)]
    assert feat.one_hot_long(df.where("txn_id = 2")).count() == 0
