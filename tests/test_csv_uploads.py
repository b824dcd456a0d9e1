"""CSV upload parsing against a plain-Python reading of the same lines."""

import csv as pycsv
import math
import re

import pytest

from txnscore.operators.profile import value_profile
from txnscore.sources import csv_uploads as up
from txnscore.schema import DOUBLE_FIELDS, FIELD_NAMES, INT_FIELDS

INT_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")


def _strip(s):
    return re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", s)


def _convert(name, raw):
    if raw is None:
        return None
    if name in INT_FIELDS:
        t = _strip(raw)
        if INT_RE.fullmatch(t) and -(2**31) <= int(t) < 2**31:
            return int(t)
        return None
    if name in DOUBLE_FIELDS:
        t = _strip(raw)
        return float(t) if DOUBLE_RE.fullmatch(t) else None
    return raw


def brute_force(rows):
    """Per file: typed lines and the strict verdict, with the csv module."""
    files = {}
    for file_name, line_no, line in rows:
        files.setdefault(file_name, []).append((line_no, line))
    parsed, report = [], {}
    for name, lines in files.items():
        lines.sort()
        header_text = lines[0][1].rstrip("\r") if lines[0][1].endswith("\r") else lines[0][1]
        header_text = header_text[1:] if header_text.startswith("﻿") else header_text
        header = next(pycsv.reader([header_text]))
        data, bad, first_bad = 0, 0, None
        for line_no, line in lines[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            data += 1
            fields = next(pycsv.reader([text]))
            values, bad_fields = {}, 0
            for f in FIELD_NAMES:
                raw = fields[header.index(f)] if f in header and header.index(f) < len(fields) else None
                v = _convert(f, raw)
                values[f] = v
                bad_fields += v is None
            parsed.append((name, line_no, values, bad_fields))
            if len(fields) < len(header) or bad_fields:
                bad += 1
                first_bad = line_no if first_bad is None else min(first_bad, line_no)
        report[name] = (data, bad, first_bad, bad == 0)
    return parsed, report


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_and_validate_match_brute_force(spark, data_root, scale):
    lines = spark.read.parquet(f"{data_root}/{scale}/csv_lines.parquet").select("file_name", "line_no", "line")
    parsed, report = brute_force([tuple(r) for r in lines.collect()])
    got = {(r["file_name"], r["line_no"]): r for r in up.parse_lenient(lines).collect()}
    assert len(got) == len(parsed)
    for name, line_no, values, bad_fields in parsed:
        row = got[(name, line_no)]
        assert row["bad_fields"] == bad_fields, (name, line_no)
        for f in FIELD_NAMES:
            assert _same(row[f], values[f]), (name, line_no, f, row[f], values[f])
    rep = {r["file_name"]: tuple(r)[1:] for r in up.validation_report(lines).collect()}
    assert rep == report


# Made-up upload files for the test: a clean file, a reordered header with an
# extra column and a BOM with CRLF endings, and a file with dirty values.
ODD_LINES = [
    ("a.csv", 1, "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"),
    ("a.csv", 2, "1,PAYMENT,10.0,C1,100.0,90.0,M1,0.0,0.0,0,0"),
    ("a.csv", 3, ""),
    ("a.csv", 4, "2,TRANSFER, 5e2 ,C2,500,0,C9,NaN,-Infinity,1,1"),
    ("b.csv", 1, "﻿type,step,nameOrig,nameDest,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest,isFlaggedFraud,isFraud,channel\r"),
    ("b.csv", 2, 'CASH_OUT,3,C3,C9,"300.0",300,0,50,350,0,1,web\r'),
    ("b.csv", 3, 'CASH_OUT,3,,C9,300,300,0,50,350,0,1,web,extra\r'),
    ("c.csv", 1, "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"),
    ("c.csv", 2, '1.0,PAYMENT,"1,234.50",C1,1d,90,M1,0,0,0,0'),
    ("c.csv", 3, "4,PAYMENT,10,C1,100"),
    ("c.csv", 4, "# junk line"),
    ("c.csv", 5, "5,DEBIT,,C1,1,2,C8,3,4,0,0"),
]


def test_odd_upload_lines(spark):
    lines = spark.createDataFrame(ODD_LINES, "file_name string, line_no int, line string")
    rep = {r["file_name"]: tuple(r)[1:] for r in up.validation_report(lines).collect()}
    assert rep == {"a.csv": (2, 0, None, True), "b.csv": (2, 0, None, True), "c.csv": (4, 4, 2, False)}
    rows = {(r["file_name"], r["line_no"]): r for r in up.parse_lenient(lines).collect()}
    assert rows[("a.csv", 4)]["amount"] == 500.0 and math.isnan(rows[("a.csv", 4)]["oldbalanceDest"])
    assert rows[("b.csv", 2)]["amount"] == 300.0 and rows[("b.csv", 2)]["isFraud"] == 1
    assert rows[("b.csv", 3)]["nameOrig"] == "" and rows[("b.csv", 3)]["bad_fields"] == 0
    c2 = rows[("c.csv", 2)]
    assert c2["step"] is None and c2["amount"] is None and c2["oldbalanceOrg"] is None and c2["bad_fields"] == 3
    assert rows[("c.csv", 3)]["bad_fields"] == 6
    good, bad = up.split_good_bad(lines)
    reasons = {(r["file_name"], r["line_no"]): (r["reason"], r["bad_field"]) for r in bad.collect()}
    assert reasons == {
        ("c.csv", 2): ("bad_number", "step"),
        ("c.csv", 3): ("field_count", "newbalanceOrig"),
        ("c.csv", 4): ("field_count", "step"),
        ("c.csv", 5): ("bad_number", "amount"),
    }
    assert good.count() == 4
    assert sorted((r["file_name"], r["line_no"]) for r in up.accepted_lines(lines).collect()) == [
        ("a.csv", 2), ("a.csv", 4), ("b.csv", 2), ("b.csv", 3)
    ]
    types = {(r["file_name"], r["position"]): (r["column_name"], r["inferred_type"]) for r in up.infer_types(lines).collect()}
    assert types[("b.csv", 1)] == ("type", "STRING")
    assert types[("b.csv", 2)] == ("step", "INT")
    assert types[("a.csv", 3)] == ("amount", "STRING")  # " 5e2 " is not trimmed
    assert types[("a.csv", 5)] == ("oldbalanceOrg", "DOUBLE")
    assert types[("b.csv", 12)] == ("channel", "STRING")


def test_a_folder_with_differing_headers_is_one_typed_table(spark, tmp_path):
    """Made-up files: reordered, missing, repeated and differently spelled columns, short and long lines."""
    files = {
        "a.csv": 'n,big,x,flag,Name\n1,3000000000,1,true,"a, b"\n2,7,NaN,FALSE,\n\n1,7,1.0,true,"a, b"\n',
        "more/b.csv": "﻿x,n,name,n\r\n-0.0,-5,é,text\r\n0,+5\r\n1e0,6,z,9,beyond\r\n",
        "headers.csv": "unused,n\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    table = up.typed_table(up.read_csv_lines(spark, str(tmp_path)))
    assert table.dtypes == [
        ("Name", "string"), ("big", "bigint"), ("flag", "boolean"), ("n", "int"), ("name", "string"), ("unused", "string"), ("x", "double"),
    ]
    rows = sorted((tuple(None if v != v else v for v in r) for r in table.collect()), key=str)
    assert rows == sorted(
        [
            ("a, b", 3000000000, True, 1, None, None, 1.0),
            (None, 7, False, 2, None, None, None),
            ("a, b", 7, True, 1, None, None, 1.0),
            (None, None, None, -5, "é", None, 0.0),
            (None, None, None, 5, None, None, 0.0),
            (None, None, None, 6, "z", None, 1.0),
        ],
        key=str,
    )
    profile = {r["column_name"]: tuple(r)[1:] for r in value_profile(table).collect()}
    assert profile == {
        "Name": ("STRING", 6, 2, 1, None),
        "big": ("BIGINT", 6, 3, 2, 3000000014 / 3),
        "flag": ("BOOLEAN", 6, 3, 2, None),
        "n": ("INT", 6, 6, 5, 10 / 6),
        "name": ("STRING", 6, 2, 2, None),
        "unused": ("STRING", 6, 0, 0, None),
        "x": ("DOUBLE", 6, 5, 2, 3 / 5),
    }
