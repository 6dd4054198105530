"""The business history against replaying the deliveries line by line."""

from __future__ import annotations

import datetime
import json

from storefront.plans import history
from storefront.session import new_run_dir
from storefront.sources import jsonlines, tables

LINES = "line_id bigint, source string, file_name string, delivery_date date, value string"


def expected(lines, records):
    """Versions per business, where ``records`` has the decoded record of each accepted line."""
    nights = {}
    for line in lines:
        nights[line.file_name] = min(nights.get(line.file_name, line.delivery_date), line.delivery_date)
    listed = {}
    for line in sorted(lines, key=lambda x: x.line_id):
        record = records.get(line.line_id)
        if record and record["business_id"] is not None:
            listed.setdefault(record["business_id"], {})[nights[line.file_name]] = tuple(record[c] for c in history.COMPARED)
    found = []
    for business_id, by_night in listed.items():
        kept = []
        for night in sorted(by_night):
            if not kept or kept[-1][1] != by_night[night]:
                kept.append((night, by_night[night]))
        ends = [night for night, _ in kept[1:]] + [None]
        found += [(business_id, night, end, *content) for (night, content), end in zip(kept, ends)]
    return found


def test_history_equals_replay(spark, data_root, odd_dir):
    for folder in (odd_dir, f"{data_root}/sf0.1"):
        lines = tables.delivered_lines(spark, folder)
        business = lines.where("source = 'business'")
        decoded = jsonlines.scan_businesses(business.selectExpr("line_id as line_no", "value")).collect()
        found = history.business_history(lines, new_run_dir(spark, "history")).collect()
        want = expected(business.collect(), {row.line_no: row.asDict() for row in decoded})
        assert len(found) == len(want) and {tuple(row)[:2]: tuple(row) for row in found} == {row[:2]: row for row in want}


def test_a_file_sent_again_keeps_its_night(spark):
    def line(k, name, day, city, business="b"):
        value = json.dumps({"business_id": business, "city": city, "hours": None})
        return k, "business", name, datetime.date(2026, 1, day), value

    rows = [line(1, "one", 1, "Old"), line(2, "two", 2, "New"), line(3, "one", 5, "Old"), line(4, "three", 3, "New"), line(5, "two", 6, "Newer"),
            line(6, "three", 3, "Nameless", None), (7, "business", "three", datetime.date(2026, 1, 3), "{")]
    output = new_run_dir(spark, "history")
    found = history.business_history(spark.createDataFrame(rows, LINES), output)
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.city) for r in found.orderBy("valid_from").collect()] == [(1, 2, "Old"), (2, 3, "Newer"), (3, None, "New")]
    assert spark.read.parquet(f"{output}/without_id").count() == 1
    assert [r.city for r in history.current_listing(found).collect()] == ["New"]
