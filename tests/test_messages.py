"""Messages as they are on the wire, odd CSV lines, and late rows on a stream."""

import datetime as dt
import math

from pyspark.sql import functions as F

from txnscore.functions.codec import decode_topic_records, encode_json
from txnscore.operators.quantiles import exact_quantiles
from txnscore.schema import TOPIC_RECORD_SCHEMA
from txnscore.sources.csv_uploads import parse_lenient, read_csv_lines
from txnscore.sources.topic import Topic
from txnscore.streaming import jobs

UTC = dt.timezone.utc


def records(spark, payloads, start=0):
    """Topic records around payloads made up for the tests."""
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = [(start + i, "t", 0, start + i, now, p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_published_numbers_are_unquoted(spark):
    rows = [(1, float("nan"), 'a"b'), (None, float("-inf"), None), (3, 1.5, ""), (4, None, "x}")]
    df = spark.createDataFrame(rows, "step int, amount double, type string")
    assert [r[0] for r in df.select(encode_json(df)).collect()] == [
        '{"step":1,"amount":NaN,"type":"a\\"b"}',
        '{"amount":-Infinity}',
        '{"step":3,"amount":1.5,"type":""}',
        '{"step":4,"type":"x}"}',
    ]


def test_payloads_that_do_not_fit(spark):
    payloads = [
        '{"amount":NaN,"step":1}',
        '{"amount":"NaN","step":1}',
        '{"amount": "Infinity"}',
        '{"event_time":123,"step":2}',
        '{"step":1} trailing',
        '{"step":1}{"step":2}',
        '{"type":"\\"amount\\":\\"NaN\\"","step":5}',
        "",
        '{"event_time":"2026-03-01T00:00:00Z"}',
    ]
    out = decode_topic_records(records(spark, payloads)).orderBy("msg_id").collect()
    assert [r["corrupt"] for r in out] == [False, True, True, True, True, True, False, True, False]
    assert math.isnan(out[0]["amount"]) and out[1]["amount"] is None and out[1]["step"] == 1
    assert [r["step"] for r in out] == [1, 1, None, 2, None, None, 5, None, None]
    assert out[3]["event_time"] is None and out[8]["event_time"] is not None


def test_text_for_a_number_is_found_however_its_key_is_written(spark):
    payloads = ['{"\\u0061mount":"NaN","step":1}', '{"amount":"NaN","amount":2.5}', '{"amount":2.5,"amount":"-Infinity"}']
    out = decode_topic_records(records(spark, payloads)).orderBy("msg_id").collect()
    assert [(r["amount"], r["corrupt"]) for r in out] == [(None, True), (2.5, False), (None, True)]


def test_nested_values_do_not_count_for_the_fields_of_the_message(spark):
    payloads = [
        '{"txn_id":1,"amount":2.5,"meta":{"amount":"2.50 EUR","event_time":7}}',
        '{"meta":[{"amount":"x"},{"amount":"NaN"}],"amount":3,"event_time":"2026-03-01T00:00:00Z"}',
        '{"meta":{"amount":"x"},"amount":"NaN"}',
        '{"meta":{"event_time":"x"},"event_time":12}',
    ]
    out = decode_topic_records(records(spark, payloads)).orderBy("msg_id").collect()
    assert [(r["amount"], r["corrupt"]) for r in out] == [(2.5, False), (3.0, False), (None, True), (None, True)]


def test_numbers_written_as_text_are_repaired_on_request(spark):
    payloads = [
        '{"txn_id":"12","amount":" 2.5 ","step":"3","meta":{"step":"x"}}',
        '{"txn_id":1,"amount":"1,234.50"}',
        '{"txn_id":1,"step":"2.5"}',
        '{"txn_id":"99999999999999999999"}',
        '{"txn_id":1,"step":2.5}',
        '{"txn_id":1,"amount":"NaN","oldbalanceOrg":null}',
        '{"txn_id":"1"} trailing',
        '{"txn_id":"1","event_time":5}',
        '{"txn_id":"1","event_time":"soon"}',
        '{"txn_id":"1","amount":tr',
        "",
    ]
    out = decode_topic_records(records(spark, payloads), text_numbers=True).orderBy("msg_id").collect()
    assert (out[0]["txn_id"], out[0]["amount"], out[0]["step"]) == (12, 2.5, 3)
    assert math.isnan(out[5]["amount"])
    assert [r["corrupt"] for r in out] == [False, True, True, True, True, False, True, True, True, True, True]


def test_csv_fields_with_line_ends_inside_quotes(spark):
    header = "nameOrig,step,amount"
    lines = [header, '"C1\rX",1,2\r', '"C2\u2028",2,3', 'C3\r\u2028,"4",5', '"a","6",7']
    table = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    out = parse_lenient(table).orderBy("line_no").collect()
    assert [(r["nameOrig"], r["step"]) for r in out] == [("C1\rX", 1), ("C2\u2028", 2), ("C3\r\u2028", 4), ("a", 6)]


def test_csv_files_with_long_quoted_fields(spark, scratch):
    long = "x, " * 40_000
    with open(f"{scratch}/a.csv", "w") as file:
        file.write(f'nameOrig,step,amount\n"{long}",1,2.5\nC1,"2",3\n')
    with open(f"{scratch}/b.csv", "w") as file:
        file.write('amount,extra,nameOrig\n7,z,"say ""hi"""\n')
    out = parse_lenient(read_csv_lines(spark, scratch)).orderBy("file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"], r["nameOrig"], r["step"], r["amount"]) for r in out] == [
        ("a.csv", 2, long, 1, 2.5),
        ("a.csv", 3, "C1", 2, 3.0),
        ("b.csv", 2, 'say "hi"', None, 7.0),
    ]


def test_quantiles_of_groups_with_infinities(spark):
    values = [float(v) for v in range(96)] + [float("-inf")] + [float("inf")] * 3
    df = spark.createDataFrame([("g", v) for v in values] + [("h", float("inf"))], "g string, v double")
    got = exact_quantiles(df, "g", "v", [0.0, 0.5, 1.0], max_exact=5, buckets=4)
    assert got == {"g": {"n": 100, "q": [float("-inf"), 48.5, float("inf")]}, "h": {"n": 1, "q": [float("inf")] * 3}}


def test_quantiles_of_more_groups_than_fit_at_once(spark):
    df = spark.range(400).selectExpr("id % 40 g", "double(id) v")
    got = exact_quantiles(df, "g", "v", [0.5], max_groups=7)
    assert got == {g: {"n": 10, "q": [g + 180.0]} for g in range(40)}


def test_late_messages_are_dropped_behind_the_watermark(spark, scratch):
    message = '{{"txn_id":{0},"event_time":"2026-04-01T{1}:00Z","step":1,"amount":1.0,"oldbalanceOrg":1.0,"newbalanceOrig":1.0,"oldbalanceDest":1.0,"newbalanceDest":1.0}}'
    for i, hour in enumerate(["01:00", "05:00", "00:40", "04:30"]):
        records(spark, [message.format(i, hour)], start=i).write.mode("append").parquet(f"{scratch}/topic")
    jobs.run_late_filter(spark, Topic(path=f"{scratch}/topic"), f"{scratch}/out", max_per_trigger=1)
    kept = jobs.on_time_messages(spark, f"{scratch}/out").where(F.col("txn_id").isNotNull())
    assert sorted(r["txn_id"] for r in kept.collect()) == [0, 1, 3]


def test_watermark_moves_within_a_micro_batch(spark, scratch):
    """One file holds what arrives in four hours, and the same rows are late as in micro-batches of an hour."""
    message = '{{"txn_id":{0},"event_time":"2026-04-01T{1}:00Z","step":1,"amount":1.0,"oldbalanceOrg":1.0,"newbalanceOrig":1.0,"oldbalanceDest":1.0,"newbalanceDest":1.0}}'
    arrivals = [("01:00", 1), ("05:00", 2), ("00:40", 2), ("04:00", 3), ("04:01", 3), ("04:30", 4)]
    texts = records(spark, [message.format(i, hour) for i, (hour, _) in enumerate(arrivals)])
    hours = F.element_at(F.array(*[F.lit(h) for _, h in arrivals]), F.get_json_object(F.col("value").cast("string"), "$.txn_id").cast("int") + 1)
    texts.withColumn("publish_time", F.timestamp_seconds(hours * 3600)).coalesce(1).write.parquet(f"{scratch}/topic")
    jobs.run_late_filter(spark, Topic(path=f"{scratch}/topic"), f"{scratch}/out", moves_every=3600)
    assert sorted(r["txn_id"] for r in jobs.on_time_messages(spark, f"{scratch}/out").collect()) == [0, 1, 2, 4, 5]
