"""Stretches of the week and the half-hour sweep against marking every minute."""

from __future__ import annotations

from collections import Counter

from storefront.functions.hours import DAYS
from storefront.operators import opening
from storefront.operators.schedule import daily_open_seconds
from storefront.sources import tables


def open_minutes(days) -> set[int]:
    """Minutes of the week covered by (weekday, opening, open seconds) triples."""
    return {(day * 1440 + start + k) % 10080 for day, start, seconds in days if seconds for k in range(seconds // 60)}


def runs(minutes: set[int]) -> list[tuple[int, int]]:
    starts = sorted(m for m in minutes if m == 0 or m - 1 not in minutes)
    return [(s, next(e for e in range(s + 1, 10081) if e == 10080 or e not in minutes)) for s in starts]


def test_nights_that_run_into_the_next_day(spark):
    rows = [("a", {"Monday": "18:0-2:0", "Tuesday": "1:0-3:0"}), ("b", {"Sunday": "20:0-4:0", "Monday": "4:0-5:0"}),
            ("c", {d: "0:0-0:0" for d in DAYS}), ("d", {}), ("e", None), ("f", {"Monday": "9:0-9:0", "Friday": "closed"}), ("g", {"Sunday": "22:0-0:0"})]
    found = opening.merge_weekly_hours(spark.createDataFrame(rows, "business_id string, hours map<string,string>"))
    assert sorted(map(tuple, found.collect())) == [("a", 1080, 1620), ("b", 0, 300), ("b", 9840, 10080), ("c", 0, 10080), ("g", 9960, 10080)]


def test_listing_equals_marked_minutes(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        listing = tables.businesses(spark, folder)
        # Rows may repeat an id, so that each gets one of its own.
        rows = [row.asDict() | {"business_id": str(k)} for k, row in enumerate(listing.collect())]
        listing = spark.createDataFrame(rows, listing.schema)
        days = {}
        for row in daily_open_seconds(listing).collect():
            days.setdefault(row.business_id, []).append((DAYS.index(row.day), row.open_minute, row.open_seconds))
        marked = {i: open_minutes(x) for i, x in days.items()}
        assert sorted(map(tuple, opening.merge_weekly_hours(listing).collect())) == sorted((i, *run) for i, x in marked.items() for run in runs(x))

        want = Counter()
        for row in rows:
            if None not in (row["hours"], row["state"], row["city"]):
                for slot in range(336):
                    want[row["state"], row["city"], DAYS[slot // 48], f"{slot % 48 // 2:02d}:{slot % 2 * 30:02d}"] += slot * 30 in marked[row["business_id"]]
        found = opening.open_businesses_by_half_hour(listing).collect()
        assert len(found) == len(want) and {tuple(r)[:4]: r.open_businesses for r in found} == dict(want)
