"""Audited deliveries and replayed reports against going through the nights one by one."""

from __future__ import annotations

import datetime
from collections import Counter

from conftest import rows_of

from storefront.plans import audit, history, replay
from storefront.plans.publication import compute_reports
from storefront.session import new_run_dir
from storefront.sources import jsonlines, tables

LINES = "line_id bigint, source string, file_name string, delivery_date date, value string"


def expected_audit(lines, accepted):
    """The audit's rows, where ``accepted`` has the ids of all accepted lines."""
    files, found = {}, []
    for line in lines:
        if line.source in audit.SOURCES:
            files.setdefault((line.source, line.file_name), {}).setdefault(line.delivery_date, []).append(line)
    for (source, name), nights in files.items():
        before = None
        for night in sorted(nights):
            values = Counter(line.value for line in nights[night])
            status = "new" if before is None else "rerun" if before == values else "changed"
            before, good = values, sum(line.line_id in accepted for line in nights[night])
            found.append((source, night, name, status, values.total(), good, values.total() - good))
    dates = {row[1] for row in found}
    night = min(dates, default=None)
    while dates and night <= max(dates):
        found += [(source, night, None, "missing", 0, 0, 0) for source in audit.SOURCES if not any(row[:2] == (source, night) for row in found)]
        night += datetime.timedelta(1)
    return sorted(found, key=repr)


def test_audit_equals_plain_reading(spark, data_root, odd_dir):
    for folder in (odd_dir, f"{data_root}/sf0.1"):
        lines = tables.delivered_lines(spark, folder)
        of = lambda source: lines.where(f"source = '{source}'").selectExpr("line_id as line_no", "value")
        accepted = {row.line_no for scan, source in ((jsonlines.scan_businesses, "business"), (jsonlines.scan_reviews, "review"))
                    for row in scan(of(source)).select("line_no").collect()}
        output = new_run_dir(spark, "audit")
        found = rows_of(audit.audit_deliveries(lines, output))
        assert found == expected_audit(lines.collect(), accepted)
        assert spark.read.parquet(f"{output}/quarantine").count() == sum(row[-1] for row in found)


def test_order_of_lines_is_no_change_but_their_number_is(spark):
    days = {1: "abb", 2: "bab", 3: "aab", 5: "aab"}
    rows = [(10 * day + k, "review", "f", datetime.date(2026, 1, day), value) for day, values in days.items() for k, value in enumerate(values)]
    rows.append((99, "other", "f", datetime.date(2026, 3, 1), "a"))
    found = audit.audit_deliveries(spark.createDataFrame(rows, LINES), new_run_dir(spark, "audit")).where("source = 'review'").orderBy("delivery_date").collect()
    assert [row.status for row in found] == ["new", "rerun", "changed", "missing", "rerun"]
    assert audit.audit_deliveries(spark.createDataFrame([], LINES), new_run_dir(spark, "audit")).collect() == []


def test_replay_equals_computing_each_night(spark, data_root):
    lines = tables.delivered_lines(spark, f"{data_root}/sf0.01")
    output = new_run_dir(spark, "replay")
    summary = {(row.night, row.report): tuple(row)[2:] for row in replay.replay_reports(lines, output).collect()}
    nights = sorted({row.delivery_date for row in lines.select("delivery_date").distinct().collect()})
    assert len(summary) == 3 * len(nights)
    for (night, report), (rows, appeared, vanished, _) in summary.items():
        earlier = nights[nights.index(night) - 1] if night != nights[0] else None
        assert rows == summary.get((earlier, report), (0,))[0] + appeared - vanished
    listing = spark.read.parquet(f"{output}/businesses/history")
    came = {row.file_name: row.night for row in history.first_nights(lines, "review").collect()}
    decoded = jsonlines.scan_reviews(lines.where("source = 'review'").selectExpr("line_id as line_no", "value")).collect()
    files = {row.line_id: row.file_name for row in lines.collect()}
    middle, old = len(nights) // 2, {}
    for night in nights[middle : middle + 2]:
        current = {}
        for row in sorted(decoded, key=lambda r: (came[files[r.line_no]], r.line_no)):
            if row.review_id is not None and came[files[row.line_no]] <= night:
                current[row.review_id] = (row.business_id, row.cool)
        reviews = spark.createDataFrame(list(current.values()), "business_id string, cool bigint")
        tonight = listing.where(f"valid_from <= date'{night}' and (valid_to is null or valid_to > date'{night}')")
        for name, report in compute_reports(tonight, reviews).items():
            want, size = rows_of(report), len(replay.PLACES[name])
            assert want and rows_of(spark.read.parquet(f"{output}/{name}/night={night}").select(report.columns)) == want
            before, old[name] = old.get(name), {row[:size]: row for row in want}
            if before is not None:
                new, changed = old[name], sum(before.get(place, row) != row for place, row in old[name].items())
                assert summary[night, name] == (len(new), len(new.keys() - before.keys()), len(before.keys() - new.keys()), changed)


def test_replay_of_nothing(spark):
    assert replay.replay_reports(spark.createDataFrame([], LINES), new_run_dir(spark, "replay")).collect() == []
