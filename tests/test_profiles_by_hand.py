"""Profiles and clock-time reports on a listing small enough to work out by hand."""

from __future__ import annotations

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from storefront.plans import profiling, reports
from storefront.sources.jsonlines import BUSINESS_FIELDS

# Made-up listing for the test.
LISTING = [
    ("a", "S", "C", "1", {"Monday": "9:0-17:0", "Tuesday": "10:0-2:0"}),
    ("b", "S", "C", "1", {"Monday": "8:0-0:0", "Sunday": None, "sunday": "1:0-2:0"}),
    ("b", "S", "C", "1", {"sunday": "1:0-2:0", "Sunday": None, "Monday": "8:0-0:0"}),
    ("c", "S", "D", "2", {"Sunday": "closed", "Friday": "9:0-21:30"}),
    ("c", "S", "D", "2", {}),
    ("e", "S", "D", None, {"Monday": "9:0-23:0"}),
    ("f", "S", "D", "2", None),
]


@pytest.fixture
def listing(spark):
    table = spark.createDataFrame(LISTING, "business_id string, state string, city string, postal_code string, hours map<string,string>")
    return table.select(*(F.col(name) if name in table.columns else F.lit(None).cast(kind).alias(name) for name, kind in BUSINESS_FIELDS))


def test_clock_times(listing):
    assert rows_of(reports.clock_time_percentiles(listing)) == [
        ("S", "C", "1", 30600, 35460, 86400, 92520), ("S", "D", "2", 32400, 32400, 77400, 77400)]


def test_late_by_cutoff(listing):
    assert rows_of(reports.report_open_late_cutoffs(listing)) == [
        ("20:00", "S", "C", 3), ("20:00", "S", "D", 1), ("21:00", "S", "C", 3), ("21:00", "S", "D", 1),
        ("22:00", "S", "C", 3), ("23:00", "S", "C", 3)]


def test_orphan_reviews(spark, listing):
    votes = [("x", 1), ("x", 0), ("x", None), ("a", 5), (None, 3), ("A", 1)]
    assert rows_of(profiling.profile_orphan_reviews(spark.createDataFrame(votes, "business_id string, cool bigint"), listing)) == [
        ("A", 1, 1), ("x", 3, 1)]


def test_repeated_ids(listing):
    assert rows_of(profiling.profile_duplicate_business_ids(listing)) == [("b", 2, 1), ("c", 2, 2)]


def test_unparsed_spans(listing):
    listed = {row.day: (row.listed, row.unparsed) for row in profiling.profile_hours_parse_failures(listing).collect()}
    assert listed == {"Monday": (4, 0), "Tuesday": (1, 0), "Wednesday": (0, 0), "Thursday": (0, 0), "Friday": (1, 0),
                      "Saturday": (0, 0), "Sunday": (1, 1)}


def test_missing_day(listing):
    assert rows_of(profiling.profile_missing_day(listing)) == [("a", 3), ("c", 3), ("e", 3)]
