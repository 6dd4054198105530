"""Single-span rules and small end-to-end cases built in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from storefront.functions.hours import late_close_minutes, open_minutes, parse_span
from storefront.plans import reports
from storefront.sources.delimited import format_delimited

# span, parses, open seconds, open past 21:00
SPAN_CASES = [
    ("10:0-23:0", True, 46800, True),
    ("10:0-0:0", True, 50400, True),
    ("10:0-2:0", True, 57600, True),
    ("18:30-2:15", True, 27900, True),
    ("0:0-0:0", True, 86400, True),
    ("0:0-5:0", True, 18000, False),
    ("9:0-21:0", True, 43200, False),
    ("9:0-21:1", True, 43260, True),
    ("22:0-23:0", True, 3600, True),
    ("9:0-9:0", True, 0, False),
    ("22:0-22:0", True, 0, True),
    ("07:05-16:00", True, 32100, False),
    (" 7:0 - 16:0 ", True, 32400, False),
    ("+7:0-16:0", True, 32400, False),
    ("9:0-24:0", False, 0, False),
    ("9:60-17:0", False, 0, False),
    ("99999999999:0-1:0", False, 0, False),
    ("9-17", False, 0, False),
    ("9:0:0-17:0:0", False, 0, False),
    ("9:0-12:0,14:0-22:0", False, 0, False),
    ("closed", False, 0, False),
    ("", False, 0, False),
    (None, False, 0, False),
]


def test_span_rules(spark):
    df = spark.createDataFrame([(s,) for s, *_ in SPAN_CASES], "span string")
    o, c = parse_span(F.col("span"))
    late = F.coalesce(late_close_minutes(o, c) > 21 * 60, F.lit(False))
    got = df.select("span", o.isNotNull(), (open_minutes(o, c) * 60).cast("bigint"), late).collect()
    assert [tuple(r) for r in got] == SPAN_CASES


BUSINESS_DDL = ("business_id string, state string, city string, postal_code string, "
                "is_open int, hours map<string,string>")
REVIEW_DDL = "business_id string, cool bigint"


def _frames(spark, businesses, reviews):
    return (spark.createDataFrame(businesses, BUSINESS_DDL),
            spark.createDataFrame(reviews, REVIEW_DDL))


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def test_two_business_case(spark):
    a_hours = dict(zip(WEEKDAYS, ["7:0-16:0"] * 4 + ["7:0-22:0", "11:0-20:0", "13:0-18:0"]))
    b_hours = dict(zip(WEEKDAYS[:6], ["10:0-18:0", "11:0-20:0", "10:0-18:0", "11:0-20:0",
                                      "11:0-20:0", "11:0-20:0"]))
    b, r = _frames(spark, [("A", "NV", "North Las Vegas", "89030", 0, a_hours),
                           ("B", "NC", "Cornelius", "28031", 1, b_hours)],
                   [("A", 1), ("B", 1)])
    assert rows_of(reports.report_hours_percentiles(b)) == sorted([
        ("NV", "North Las Vegas", "89030", 234000, 234000, 370800, 370800),
        ("NC", "Cornelius", "28031", 187200, 187200, 417600, 417600)], key=repr)
    assert rows_of(reports.report_open_late(b)) == [("NV", "North Las Vegas", 1)]
    assert rows_of(reports.report_coolest_closed_sunday(b, r)) == [("NC", "Cornelius", "28031", "B", 1)]


def test_multi_row_case(spark):
    businesses = [
        ("e1", "AA", "Alpha", "00001", 1, {"Monday": "9:0-17:0"}),
        ("e2", "AA", "Alpha", "00001", 1, {"Monday": "10:0-2:0", "Tuesday": "10:0-0:0"}),
        ("e3", "AA", "Alpha", "00001", 0, {"Sunday": "0:0-0:0"}),
        ("e4", "AA", "Alpha", "00001", 1, None),
        ("e5", "AA", "Alpha", "00002", 1, {}),
        ("e6", "AA", "Alpha", "00002", 1, {"Sunday": "closed"}),
        ("e7", "AA", "Alpha ", "", 0, {"Friday": "9:0-21:1"}),
        ("e8", "BB", "Beta", "00003", 1, {"Monday": "9:0-21:0", "Sunday": None}),
        ("e9", "BB", "Beta", "00003", 1, {"Monday": "9:0-21:0"}),
        ("e10", "CC", "Gamma", "00004", 1, None),
    ]
    cool = {"e1": [1, 1], "e2": [9, 0, -1], "e3": [5, 5, 5], "e4": [7, 7, 7],
            "e6": [4], "e9": [0], "zz": [3]}
    b, r = _frames(spark, businesses, [(k, v) for k, vs in cool.items() for v in vs])
    assert rows_of(reports.report_hours_percentiles(b)) == sorted([
        ("AA", "Alpha", "00001", 86400, 105840, 518400, 570240),
        ("AA", "Alpha", "00002", 0, 0, 604800, 604800),
        ("AA", "Alpha ", "", 43260, 43260, 561540, 561540),
        ("BB", "Beta", "00003", 43200, 43200, 561600, 561600)], key=repr)
    assert rows_of(reports.report_open_late(b)) == sorted(
        [("AA", "Alpha", 2), ("AA", "Alpha ", 1)], key=repr)
    assert rows_of(reports.report_coolest_closed_sunday(b, r)) == sorted([
        ("AA", "Alpha", "00001", "e1", 2), ("AA", "Alpha", "00002", "e5", 0),
        ("AA", "Alpha ", "", "e7", 0), ("BB", "Beta", "00003", "e8", 0)], key=repr)
    # Summing votes instead of counting reviews picks e2 (9 votes).
    by_sum = rows_of(reports.report_coolest_by_vote_sum(b, r))
    assert ("AA", "Alpha", "00001", "e2", 9) in by_sum


def test_percentile_of_one_to_hundred(spark):
    from storefront.functions.percentiles import exact_percentiles
    df = spark.range(1, 101).select(exact_percentiles(F.col("id"), (95.0, 50.0)).alias("p"))
    assert df.collect()[0].p == [95, 50]


def test_repeated_business_counts_once_in_coolest(spark):
    b, r = _frames(spark, [("x", "S", "C", "1", 1, {}), ("x", "S", "C", "1", 1, {}),
                           ("x", "S", "B", "1", 1, {}), ("y", "S", "C", "1", 1, {})],
                   [("x", 1), ("y", 1), ("y", 2)])
    # x keeps its smallest location (S, B, 1); y wins (S, C, 1) with two reviews.
    assert rows_of(reports.report_coolest_closed_sunday(b, r)) == sorted(
        [("S", "B", "1", "x", 1), ("S", "C", "1", "y", 2)], key=repr)
    # Repeated rows count each time in the hours report.
    pct = rows_of(reports.report_hours_percentiles(b))
    assert ("S", "C", "1", 0, 0, 604800, 604800) in pct


def test_ties_go_to_smallest_id(spark):
    b, r = _frames(spark, [("b2", "S", "C", "1", 1, {}), ("b1", "S", "C", "1", 1, {}),
                           ("b3", "S", "C", "1", 1, {})], [("b2", 1), ("b3", 1)])
    assert rows_of(reports.report_coolest_closed_sunday(b, r)) == [("S", "C", "1", "b2", 1)]


def test_format_delimited(spark):
    df = spark.createDataFrame([(1, "foo", True, None)], "a int, b string, c boolean, d string")
    assert format_delimited(df, ["a", "b", "c", "d"]).collect()[0].line == "1;foo;True;None"


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_results_survive_repartitioning(spark, sf_small, partitions):
    b = spark.read.parquet(f"{sf_small}/businesses.parquet")
    base = rows_of(reports.report_hours_percentiles(b))
    assert rows_of(reports.report_hours_percentiles(b.repartition(partitions))) == base
