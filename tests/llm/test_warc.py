import io

import pytest

from txnscore.llm.warc import digest, read_archives, record, records, write_archives

PAGES = [(5, "http://a/x y\n", "same"), (2, None, "same"), (9, "http://b", "same"), (3, "u", None), (4, "u", ""), (2, None, "same")]
PAGES += [(7, "u", "WARC/1.1\r\n\r\n" * 9000), (None, "u", "same"), (8, "u", "é" * 70000)]


def test_round_trip(spark, scratch):
    table = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "1 as original")
    out = read_archives(write_archives(table, f"{scratch}/warc", max_file_bytes=300)).collect()
    first = {"same": 2, "": 3}
    expected = []
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        source = first.get(html or "")
        source = source if page_id is not None and source is not None and page_id != source else None
        kind = "response" if source is None else "revisit"
        expected.append((page_id, kind, source, len(data), digest(data), data if source is None else None))
    key = lambda r: str(r)
    got = [(r[0], *r[2:6], bytes(r[6]) if r[6] is not None else None) for r in out]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert {r["url"] for r in out if r["page_id"] == 5} == {"http://a/x%20y%0A"}


def test_small_payloads_stay_responses(spark, scratch):
    table = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    out = read_archives(write_archives(table, f"{scratch}/warc", min_bytes=5)).collect()
    assert {r["record_type"] for r in out} == {"response"} and len(out) == len(PAGES)


def test_empty_table(spark, scratch):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(write_archives(table, f"{scratch}/warc")).count() == 0


def test_damaged_archives_are_refused():
    # Records damaged on purpose.
    good = record(1, "u", b"payload") + record(2, "u", b"payload", refers_to=1)
    assert [f["warc-type"] for f, _ in records(io.BytesIO(good))] == ["response", "revisit"]
    with pytest.raises(ValueError):
        list(records(io.BytesIO(good[:-40])))
