"""Monthly counts of streamed deliveries against counting them in Python."""

from __future__ import annotations

import datetime
import json

from storefront.session import new_run_dir
from storefront.sources import jsonlines, tables
from storefront.streaming import months
from storefront.streaming.reviews import read_batches, read_stream


def expected(rows):
    """Counts per month of (delivery_date, line_id, review_id, date) rows."""
    first = {}
    for night, _, review_id, date in sorted(rows):
        first.setdefault(review_id, (night, date[:7]))
    found = {}
    for night, month in first.values():
        year, number = map(int, month.split("-"))
        late = night > datetime.date(year + number // 12, number % 12 + 1, 7)
        found.setdefault(month, [0, 0])[late] += 1
    return sorted((month, *counts) for month, counts in found.items())


def test_counts_equal_plain_counting(spark, data_root, odd_dir):
    for folder in (odd_dir, f"{data_root}/sf0.1"):
        lines = tables.delivered_lines(spark, folder).where("source = 'review'")
        nights = {row.line_id: row.delivery_date for row in lines.collect()}
        records = jsonlines.scan_reviews(lines.selectExpr("line_id as line_no", "value")).collect()
        rows = [(nights[r.line_no], r.line_no, r.review_id, r.date) for r in records if r.review_id is not None and r.date is not None]
        assert sorted(map(tuple, months.stream_monthly_review_counts_job(spark, folder).collect())) == expected(rows)


def test_resumes_and_publishes_once(spark):
    def deliver(path, night, *reviews):
        rows = [(k, "review", "f", night, json.dumps({"review_id": i, "cool": 0, "date": date})) for k, (i, date) in enumerate(reviews)]
        spark.createDataFrame(rows, months.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        stream = read_stream(spark, path, months.LINES_SCHEMA)
        months.start_monthly_counts(stream, f"{run}/out", f"{run}/checkpoint", available_now=True).awaitTermination()

    run = new_run_dir(spark, "months")
    may, june = "2026-05-30 10:00:00", "2026-06-01 10:00:00"
    deliver(f"{run}/in", datetime.date(2026, 6, 7), ("a", may), ("b", june), ("x", "2026-02-30 10:00:00"))
    deliver(f"{run}/in", datetime.date(2026, 6, 8), ("a", may), ("c", may), ("b", june))
    deliver(f"{run}/in", datetime.date(2026, 7, 8), ("d", may), ("e", june), ("c", may))
    assert sorted(map(tuple, months.monthly_counts(spark, f"{run}/out").collect())) == [("2026-05", 1, 2), ("2026-06", 1, 1)]
    published = read_batches(spark, f"{run}/out/published", months.PUBLISHED_SCHEMA).collect()
    assert sorted(map(tuple, published)) == [("2026-05", 1, 1), ("2026-06", 1, 2)]
    assert {r.review_id for r in read_batches(spark, f"{run}/out/late", months.SEEN_SCHEMA).collect()} == {"c", "d", "e"}
