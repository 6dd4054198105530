"""Reviewer estimates and review bursts against exact counts."""

from __future__ import annotations

from conftest import duck, duck_rows, rows_of

from storefront.plans import activity
from storefront.sources import tables


def exact_reviewers(businesses, reviews):
    places = {}
    for b in businesses:
        place = (b.state, b.city, b.postal_code)
        if None not in place:
            places[b.business_id] = min(places.get(b.business_id, place), place, key=lambda p: [x.encode() for x in p])
    people = {}
    for r in reviews:
        if place := places.get(r.business_id):
            for level, size in (("postal_code", 3), ("city", 2), ("state", 1), ("all", 0)):
                people.setdefault((level, *place[:size], *[None] * (3 - size)), set()).add(r.user_id)
    return {key: len(ids) for key, ids in people.items()}


def test_reviewers_are_close_and_add_up(spark, data_root, odd_dir):
    for folder in (odd_dir, f"{data_root}/sf0.1"):
        b, r = tables.businesses(spark, folder), tables.reviews(spark, folder)
        want = exact_reviewers(b.collect(), r.collect())
        early, late = r.where("date < '2020'"), r.where("date >= '2015'")
        added = activity.add_sketches(activity.reviewer_sketches(b, early), activity.reviewer_sketches(b, late))
        for sketches in (activity.reviewer_sketches(b, r), added):
            found = {tuple(row)[:4]: row.reviewers for row in activity.distinct_reviewers(sketches).collect()}
            assert found.keys() == want.keys()
            assert all(abs(found[key] - n) <= 0.05 * n + 1 for key, n in want.items())


def test_bursts_equal_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert rows_of(activity.find_review_bursts_job(spark, folder)) == duck_rows(duck(folder), activity.REVIEW_BURSTS_SQL)


def test_a_burst_ends_after_three_days(spark):
    rows = [("b", "r1", "2026-01-01 10:00:00", 0), ("b", "r2", "2026-01-04 10:00:00", 1), ("b", "r3", "2026-01-07 10:00:00", None),
            ("b", "r3", "2026-01-08 10:00:00", 2), ("b", "r4", "2026-01-10 10:00:01", 1), (None, "r5", "2026-01-10 10:00:02", 1)]
    found = activity.find_review_bursts(spark.createDataFrame(rows, "business_id string, review_id string, date string, cool bigint"))
    assert list(map(tuple, found.collect())) == [("b", "2026-01-01 10:00:00", "2026-01-07 10:00:00", 3, 2)]
