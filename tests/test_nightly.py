"""The nightly job through real files, and the publication gate."""

from __future__ import annotations

import glob
import json
import os

import pytest

from conftest import rows_of
from storefront.plans import nightly, postconditions, publication, reports
from storefront.session import finished_folders, work_dir
from storefront.sources import delimited, jsonlines, tables

# Made-up deliveries for the test: the multi-row case plus undecodable lines.
BUSINESS_LINES = [
    '{"business_id":"e1","state":"AA","city":"Alpha","postal_code":"00001","is_open":1,"hours":{"Monday":"9:0-17:0"}}',
    '{"business_id":"e2","state":"AA","city":"Alpha","postal_code":"00001","is_open":1,"hours":{"Monday":"10:0-2:0","Tuesday":"10:0-0:0"}}',
    '{"business_id":"e3","state":"AA","city":"Alpha","postal_code":"00001","is_open":0,"hours":{"Sunday":"0:0-0:0"}}',
    '{"business_id":"e4","state":"AA","city":"Alpha","postal_code":"00001","is_open":1,"hours":null}',
    '{"business_id":"e5","state":"AA","city":"Alpha","postal_code":"00002","is_open":1,"hours":{}}',
    '{"business_id":"e6","state":"AA","city":"Alpha","postal_code":"00002","is_open":1,"hours":{"Sunday":"closed"}}',
    '{"business_id":"e7","state":"AA","city":"Alpha ","postal_code":"","is_open":0,"hours":{"Friday":"9:0-21:1"}}',
    '{"business_id":"e8","state":"BB","city":"Beta","postal_code":"00003","is_open":1,"hours":{"Monday":"9:0-21:0","Sunday":null}}',
    '{"business_id":"e9","state":"BB","city":"Beta","postal_code":"00003","is_open":1,"hours":{"Monday":"9:0-21:0"}}',
    '{"business_id":"e10","state":"CC","city":"Gamma","postal_code":"00004","is_open":1}',
    'not json',
    '{"business_id":"e11","state":"DD","postal_code":"1","hours":{}}',
]
REVIEW_COOL = {"e1": [1, 1], "e2": [9, 0, -1], "e3": [5, 5, 5], "e4": [7, 7, 7],
               "e6": [4], "e9": [0], "zz": [3]}


def _write_deliveries(folder):
    os.makedirs(folder / "in", exist_ok=True)
    (folder / "in" / "business.json").write_text("\n".join(BUSINESS_LINES) + "\n")
    reviews = [f'{{"review_id":"r{i}","business_id":"{b}","cool":{c}}}'
               for i, (b, c) in enumerate((b, c) for b, cs in REVIEW_COOL.items() for c in cs)]
    reviews.append('{"review_id":"bad","business_id":"e1","cool":"many"}')
    (folder / "in" / "review.json").write_text("\n".join(reviews) + "\n")


def _data_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            content = fh.read().splitlines()
        if content:
            assert content[0] in (";".join(publication.HOURS_COLUMNS), ";".join(publication.LATE_COLUMNS),
                                  ";".join(publication.COOLEST_COLUMNS))
            lines += content[1:]
    return sorted(lines)


def _run(spark, tmp_path, run_name):
    out = tmp_path / "out"
    lines_b = jsonlines.read_text_lines(spark, str(tmp_path / "in" / "business.json"))
    lines_r = jsonlines.read_text_lines(spark, str(tmp_path / "in" / "review.json"))
    summary = nightly.run_nightly(spark, lines_b, lines_r, str(out / "percentiles"),
                                  str(out / "late"), str(out / "coolest"), str(out / "rejects"),
                                  checks_output=str(tmp_path / run_name))
    return out, {r.output: r.rows for r in summary.collect()}


def test_nightly_writes_the_three_reports(spark, tmp_path):
    _write_deliveries(tmp_path)
    out, counts = _run(spark, tmp_path, "run1")
    assert counts == {"hours_percentiles": 4, "open_late": 2, "coolest_closed_sunday": 4, "rejects": 3}
    assert _data_lines(str(out / "percentiles")) == sorted([
        "AA;Alpha;00001;86400;105840;518400;570240", "AA;Alpha;00002;0;0;604800;604800",
        "AA;Alpha ;;43260;43260;561540;561540", "BB;Beta;00003;43200;43200;561600;561600"])
    assert _data_lines(str(out / "late")) == sorted(["AA;Alpha;2", "AA;Alpha ;1"])
    assert _data_lines(str(out / "coolest")) == sorted([
        "AA;Alpha;00001;e1;2", "AA;Alpha;00002;e5;0", "AA;Alpha ;;e7;0", "BB;Beta;00003;e8;0"])
    rejects = spark.read.parquet(str(out / "rejects")).collect()
    assert sorted((r.source, r.reason) for r in rejects) == [
        ("business", "missing_field"), ("business", "not_json"), ("review", "bad_type")]
    checks = spark.read.parquet(str(tmp_path / "run1")).collect()
    assert all(r.passed for r in checks) and len(checks) == len(postconditions.CHECKS)

    # A rerun replaces every output: same rows, never doubled.
    out2, counts2 = _run(spark, tmp_path, "run2")
    assert counts2 == counts
    assert _data_lines(str(out2 / "coolest")) == _data_lines(str(out / "coolest"))
    assert spark.read.parquet(str(out / "rejects")).count() == 3


def test_failed_postcondition_blocks_publication():
    failing = [{"check": "one_row_per_area", "failures": 2, "passed": False},
               {"check": "weekly_range", "failures": 0, "passed": True}]
    with pytest.raises(postconditions.PublicationBlocked):
        postconditions.enforce(failing)


def test_postconditions_catch_a_broken_report(spark, sf_small):
    b, r = tables.businesses(spark, sf_small), tables.reviews(spark, sf_small)
    q3 = reports.report_coolest_closed_sunday(b, r)
    broken = q3.unionByName(q3.limit(2))
    result = {x.check: x.failures for x in postconditions.report_postconditions(
        b, r, reports.report_hours_percentiles(b), reports.report_open_late(b), broken).collect()}
    assert result["one_row_per_area"] == 2
    assert result["percentile_order"] == 0


def test_postconditions_pass_on_correct_reports(spark, odd_dir):
    rows = rows_of(publication.check_report_postconditions_job(spark, odd_dir))
    assert rows == sorted(((c, 0, True) for c in postconditions.CHECKS), key=repr)


def test_each_delivery_may_be_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "line_no bigint, value string")
    full_b = spark.createDataFrame(list(enumerate(BUSINESS_LINES)), "line_no bigint, value string")
    full_r = spark.createDataFrame([(0, '{"review_id":"r","business_id":"e1","cool":1}')], "line_no bigint, value string")
    for i, (b, r) in enumerate([(empty, full_r), (full_b, empty), (empty, empty)]):
        summary = nightly.run_nightly(spark, b, r, *(str(tmp_path / f"{i}-{k}") for k in range(4)))
        counts = {row.output: row.rows for row in summary.collect()}
        assert counts["open_late"] == (2 if b is full_b else 0)
        assert counts["rejects"] == (2 if b is full_b else 0)


def test_a_city_may_hold_any_text(spark, tmp_path):
    # A made-up city name with everything that delimited text finds hard.
    city = 'C\nD;"E" '
    lines = spark.createDataFrame([(0, json.dumps({"business_id": "b", "state": "S", "city": city, "postal_code": "1",
                                                   "hours": {"Monday": "9:0-22:0"}}))], "line_no bigint, value string")
    nightly.run_nightly(spark, lines, lines.limit(0), *(str(tmp_path / str(k)) for k in range(4)))
    late = delimited.read_report_csv(spark, str(tmp_path / "1"), "state string, city string, count bigint")
    assert [tuple(r) for r in late.collect()] == [("S", city, 1)]


def test_a_failed_check_leaves_earlier_outputs(spark, tmp_path, monkeypatch):
    _write_deliveries(tmp_path)
    out, _ = _run(spark, tmp_path, "run1")
    before = _data_lines(str(out / "coolest"))
    monkeypatch.setattr(reports, "report_coolest_closed_sunday", lambda b, r, real=reports.report_coolest_closed_sunday: (
        real(b, r).unionByName(real(b, r))))
    with pytest.raises(postconditions.PublicationBlocked, match="one_row_per_area"):
        _run(spark, tmp_path, "run2")
    assert _data_lines(str(out / "coolest")) == before
    assert not all(r.passed for r in spark.read.parquet(str(tmp_path / "run2")).collect())


def test_no_staged_copy_is_left(spark, tmp_path):
    _write_deliveries(tmp_path)
    before = set(finished_folders(spark, work_dir(spark)))
    shared = work_dir(spark).removeprefix("file:")
    old = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    _run(spark, tmp_path, "run1")
    left = set(os.listdir(shared)) - old if os.path.isdir(shared) else set()
    assert not {name for name in left if name.startswith(("nightly-deliveries", "staged-reports"))}
    assert set(finished_folders(spark, work_dir(spark))) == before


def test_command_line_takes_two_inputs_and_three_outputs(spark, tmp_path, monkeypatch):
    _write_deliveries(tmp_path)
    monkeypatch.setattr(nightly, "build_session", lambda name: spark)
    nightly.main(["--input_businesses", str(tmp_path / "in" / "business.json"), "--input_review", str(tmp_path / "in" / "review.json"),
                  "--output_business_percentiles_prefix", str(tmp_path / "percentiles"),
                  "--output_close_business_prefix", str(tmp_path / "late"),
                  "--output_business_cool_reviews_prefix", str(tmp_path / "coolest")])
    assert [len(_data_lines(str(tmp_path / name))) for name in ("percentiles", "late", "coolest")] == [4, 2, 4]
