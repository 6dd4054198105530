"""JSON Lines decoding against a brute-force decoder built on Python's ``json``.

Python's ``json.loads`` has exactly the acceptance rules the decoder promises
(NaN and Infinity allowed, no byte-order mark, nothing after the value, last
repeated key wins), so classifying every line with it and comparing line by
line checks the Spark decoder on the delivered tables and on hand-made lines.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from storefront.sources import jsonlines as jl

INT_RANGES = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def _kind(obj, name):
    if name not in obj:
        return "absent"
    v = obj[name]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, dict):
        return "object"
    return "array"


def _typed(obj, name, dtype):
    kind = _kind(obj, name)
    v = obj.get(name)
    if dtype == "string":
        return v if kind == "string" else None
    if dtype == "double":
        return float(v) if kind in ("integer", "fraction") else None
    if dtype in INT_RANGES:
        lo, hi = INT_RANGES[dtype]
        return v if kind == "integer" and lo <= v <= hi else None
    return dict(v) if kind == "object" else None


def _require_string(kind):
    if kind in ("absent", "null"):
        return "missing_field"
    return None if kind == "string" else "bad_type"


def brute_force(value: str, source: str):
    """(reason or None, typed record or None) for one line."""
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if source == "business":
        fields = jl.BUSINESS_FIELDS
        reason = None
        if _kind(obj, "hours") not in ("absent", "null"):
            for name in ("business_id", "state", "city", "postal_code"):
                reason = reason or _require_string(_kind(obj, name))
            if reason is None and _kind(obj, "hours") != "object":
                reason = "bad_type"
    else:
        fields = jl.REVIEW_FIELDS
        cool = _kind(obj, "cool")
        if cool in ("absent", "null"):
            reason = "missing_field"
        elif cool != "integer":
            reason = "bad_type"
        elif obj["cool"] > 0:
            reason = _require_string(_kind(obj, "business_id"))
        else:
            reason = None
    if reason:
        return reason, None
    return None, tuple(_typed(obj, name, dtype) for name, dtype in fields)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(sorted(v))
    return v


def _spark_outcomes(classified, fields):
    out = {}
    for row in classified.collect():
        record = None if row["reason"] else tuple(_norm(row[n]) for n, _ in fields)
        out[row["line_no"]] = (row["reason"], record)
    return out


def _expected(lines, source):
    out = {}
    for line_no, value in lines:
        reason, record = brute_force(value, source)
        out[line_no] = (reason, None if record is None else tuple(_norm(v) for v in record))
    return out


def _lines(folder, table):
    t = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pydict()
    return list(zip(t["line_no"], t["value"]))


@pytest.mark.parametrize("folder_fixture", ["sf_tiny", "sf_small", "odd_dir"])
def test_business_lines_match_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    lines = _lines(folder, "business_lines")
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    got = _spark_outcomes(jl.classify_business_lines(df), jl.BUSINESS_FIELDS)
    assert got == _expected(lines, "business")


@pytest.mark.parametrize("folder_fixture", ["sf_tiny", "sf_small", "odd_dir"])
def test_review_lines_match_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    lines = _lines(folder, "review_lines")
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    got = _spark_outcomes(jl.classify_review_lines(df), jl.REVIEW_FIELDS)
    assert got == _expected(lines, "review")


# Made-up lines for the test, covering each acceptance rule and its edges.
EDGE_BUSINESS_LINES = [
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{"Monday":"9:0-17:0"}}',
    '  {"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{}}  ',
    '﻿{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{}}',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{}} trailing',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{}}]',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{}}}',
    '{"business_id":"a"}, {"business_id":"b"}',
    "{'business_id':'a'}",
    '{business_id:"a"}',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{"Monday":"9:0-17:0"',
    '', '   ', 'not json', '<html></html>', 'null', '42', 'NaN', '"text"', '[]', '[{"a":1}]',
    '{"business_id":"a","stars":NaN,"latitude":Infinity,"longitude":-Infinity}',
    '{"business_id":"a","stars":+Infinity}',
    '{"business_id":"a","stars":-INF}',
    '{"business_id":"a","name":"+INF in a name","stars":4.5}',
    '{"business_id":"a","name":"a ] bracket","hours":null}',
    '{"business_id":1,"state":"S","city":"C","postal_code":"1","hours":{}}',
    '{"state":"S","city":"C","postal_code":"1","hours":{}}',
    '{"business_id":null,"state":"S","city":"C","postal_code":"1","hours":{}}',
    '{"business_id":"a","city":"C","postal_code":"1","hours":{}}',
    '{"business_id":"a","state":"S","city":"C","postal_code":12345,"hours":{}}',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":"Monday 9-5"}',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":["9:0-17:0"]}',
    '{"business_id":"a","state":"S","city":"C","postal_code":"1","hours":{"Monday":"9:0-17:0","Monday":"10:0-18:0"}}',
    '{"business_id":"a","business_id":"b","state":"S","city":"C","postal_code":"1","hours":{}}',
    '{"business_id":5,"is_open":"1","review_count":2.0,"stars":4}',
    '{"business_id":"a","is_open":99999999999,"review_count":12,"categories":"Food, Bars"}',
    '{"business_id":"\\u00e9t\\u00e9","state":"S","city":"Caf\\u00e9","postal_code":"1","hours":{"Sunday":null}}',
    '{"business_id":"a","attributes":{"WiFi":"u\'free\'","Parking":"{\'garage\': False}","X":null}}',
    '\t{"business_id":"a"}\r',
]

EDGE_REVIEW_LINES = [
    '{"review_id":"r","business_id":"b","cool":1,"text":"line one\\nline two \\ud83d\\ude00","date":"2020-01-01 00:00:00"}',
    '{"review_id":"r","business_id":"b","cool":0}',
    '{"review_id":"r","business_id":"b","Cool":1}',
    '{"review_id":"r","Business_Id":"b","cool":1}',
    '{"review_id":"r","business_id":"b","cool":-1}',
    '{"review_id":"r","business_id":"b"}',
    '{"review_id":"r","business_id":"b","cool":null}',
    '{"review_id":"r","business_id":"b","cool":"3"}',
    '{"review_id":"r","business_id":"b","cool":2.5}',
    '{"review_id":"r","business_id":"b","cool":2.0}',
    '{"review_id":"r","business_id":"b","cool":true}',
    '{"review_id":"r","cool":3}',
    '{"review_id":"r","business_id":null,"cool":3}',
    '{"review_id":"r","business_id":77,"cool":3}',
    '{"review_id":"r","business_id":77,"cool":0}',
    '{"review_id":"r","cool":0,"stars":5,"useful":"many","funny":1.5}',
    '{"review_id":"r","business_id":"b","cool":1,"cool":0}',
    '{"review_id":"r","business_id":"b","cool":1} {"review_id":"s"}',
    '[]', '42', 'null', '"text"', '', 'NaN',
]


def test_edge_business_lines(spark):
    lines = list(enumerate(EDGE_BUSINESS_LINES))
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    assert _spark_outcomes(jl.classify_business_lines(df), jl.BUSINESS_FIELDS) == _expected(lines, "business")


def test_edge_review_lines(spark):
    lines = list(enumerate(EDGE_REVIEW_LINES))
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    assert _spark_outcomes(jl.classify_review_lines(df), jl.REVIEW_FIELDS) == _expected(lines, "review")


def test_accepted_plus_rejected_is_everything(spark, sf_small):
    b = spark.read.parquet(os.path.join(sf_small, "business_lines.parquet"))
    r = spark.read.parquet(os.path.join(sf_small, "review_lines.parquet"))
    counts = {(x.source, x.outcome): x.lines for x in jl.reject_counts_by_reason(b, r).collect()}
    assert sum(v for (s, _), v in counts.items() if s == "business") == b.count()
    assert sum(v for (s, _), v in counts.items() if s == "review") == r.count()
    rejects = jl.reject_bad_records(b, r)
    assert rejects.count() == sum(v for (_, o), v in counts.items() if o != "accepted")
    assert jl.scan_businesses(b).count() == counts[("business", "accepted")]
    assert jl.scan_reviews(r).count() == counts[("review", "accepted")]
    assert set(rejects.columns) == set(jl.REJECT_COLUMNS)


def test_read_text_lines_numbers_every_line(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    # Made-up delivery files for the test.
    (folder / "part-a.jsonl").write_text('{"a":1}\n{"a":2}\nnot json\n')
    (folder / "part-b.jsonl").write_text('{"a":3}\n\n{"a":4}\n')
    lines = jl.read_text_lines(spark, str(folder)).collect()
    numbers = {r.value: r.line_no for r in lines}
    assert len(set(numbers.values())) == 6
    assert numbers['{"a":1}'] < numbers['{"a":2}'] < numbers["not json"] and numbers['{"a":3}'] < numbers[""] < numbers['{"a":4}']
    assert sorted(r.value for r in lines) == sorted(['{"a":1}', '{"a":2}', 'not json', '{"a":3}', '', '{"a":4}'])


def test_scan_jobs_set_rejects_aside_and_match_decoding(spark, odd_dir):
    from conftest import rows_of
    from storefront import jobs
    b = spark.read.parquet(os.path.join(odd_dir, "business_lines.parquet"))
    r = spark.read.parquet(os.path.join(odd_dir, "review_lines.parquet"))
    assert rows_of(jobs.scan_businesses(spark, odd_dir)) == rows_of(jl.scan_businesses(b))
    assert rows_of(jobs.scan_reviews(spark, odd_dir)) == rows_of(jl.scan_reviews(r))
    assert rows_of(jobs.reject_bad_records(spark, odd_dir)) == rows_of(jl.reject_bad_records(b, r))
