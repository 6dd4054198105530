"""Merged reviews, report versions and conformed locations."""

from __future__ import annotations

import json

import pytest
from conftest import duck, duck_rows, rows_of

from storefront.operators.reviews import latest_edits
from storefront.plans import locations, merging, publication, reports, versions
from storefront.sources import jsonlines, tables

REVIEWS = jsonlines.REVIEW_SCHEMA_DDL


def review(review_id, business_id, useful, cool, text=""):
    return (review_id, "u", business_id, 5.0, useful, 0, cool, text, "2020-01-01 00:00:00")


def test_latest_edit_is_one_whole_row(spark):
    rows = [review("a", "y", 1, 9, "old"), review("a", "x", 2, None), review("a", "x", 2, 0, "new"), review("a", "z", 2, 0, "tie"),
            review("b", None, 3, 1), review("b", "q", 3, 1, "named"), review("c", None, 0, None)]
    want = [rows[2], rows[5], rows[6]]
    assert rows_of(latest_edits(spark.createDataFrame(rows, REVIEWS))) == sorted(want, key=repr)


def test_merging_keeps_one_copy_and_sets_lines_aside(spark, tmp_path):
    stored = spark.createDataFrame([review("a", "x", 1, 1, "old"), review("b", "x", 5, 1, "kept"), review("b", "x", 5, 1, "kept")], REVIEWS)
    # Made-up delivery for the test: an edit, an older copy, a new review, one without an id, one broken line.
    delivered = [("a", 2, "edited\n;"), ("b", 4, "older"), ("c", 0, "new"), (None, 0, "nameless")]
    lines = [json.dumps({"review_id": i, "business_id": "x", "useful": useful, "cool": 1, "text": text}) for i, useful, text in delivered] + ["oops"]
    merged = merging.merge_reviews(stored, spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string"), str(tmp_path))
    assert sorted((row.review_id, row.text) for row in merged.collect()) == [("a", "edited\n;"), ("b", "kept"), ("c", "new")]
    assert [row.text for row in spark.read.parquet(f"{tmp_path}/without_id").collect()] == ["nameless"]
    assert [row.value for row in jsonlines.read_staged(spark, f"{tmp_path}/delivery", "rejected").collect()] == ["oops"]


def test_latest_edit_report_ignores_redeliveries(spark, odd_dir):
    businesses, stored = tables.businesses(spark, odd_dir), tables.reviews(spark, odd_dir)
    once = rows_of(reports.report_coolest_closed_sunday_latest_edit(businesses, stored))
    assert once == rows_of(reports.report_coolest_closed_sunday_latest_edit(businesses, stored.unionByName(stored)))
    assert once == duck_rows(duck(odd_dir), reports.COOLEST_BY_LATEST_EDIT_SQL)


def test_versions_differ_where_values_do(spark, sf_tiny):
    old = publication.compute_reports(tables.businesses(spark, sf_tiny), tables.reviews(spark, sf_tiny))
    assert versions.compare_reports(old, old).collect() == []
    late = old["open_late"].collect()
    changed = [(late[0].state, late[0]["city"], late[0]["count"] + 1), ("New", "Town", 1), *(tuple(row) for row in late[2:])]
    new = old | {"open_late": spark.createDataFrame(changed, old["open_late"].schema)}
    want = [("open_late", late[0].state, late[0].city, "", "count", str(late[0]["count"]), str(late[0]["count"] + 1)),
            ("open_late", late[1].state, late[1].city, "", "count", str(late[1]["count"]), None),
            ("open_late", "New", "Town", "", "count", None, "1")]
    assert rows_of(versions.compare_reports(old, new)) == sorted(want, key=repr)
    assert rows_of(versions.compare_reports(new, old)) == sorted(((*row[:5], row[6], row[5]) for row in want), key=repr)


@pytest.mark.parametrize("folder", ["odd_dir", "sf_tiny"])
def test_conformed_locations(spark, request, folder):
    path = request.getfixturevalue(folder)
    once = locations.conform_locations(tables.businesses(spark, path))
    assert rows_of(once) == duck_rows(duck(path), locations.CONFORMED_LOCATIONS_SQL)
    assert rows_of(locations.conform_locations(once)) == rows_of(once)
