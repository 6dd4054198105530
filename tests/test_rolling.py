"""The rolling percentiles report against the report over each night's listing."""

from __future__ import annotations

import datetime

from storefront.operators.schedule import AREA
from storefront.plans import history, rolling
from storefront.plans.reports import report_hours_percentiles
from storefront.session import new_run_dir
from storefront.sources import tables


def expected(versions, nights):
    """Changed report rows, from the whole report of every night."""
    found, before = [], {}
    for night in nights:
        listing = versions.where((versions.valid_from <= night) & (versions.valid_to.isNull() | (versions.valid_to > night)))
        now = {tuple(row)[:3]: tuple(row)[3:] for row in report_hours_percentiles(listing).collect()}
        found += [(night, *place, *now.get(place, (None,) * 4)) for place in now.keys() | before.keys() if now.get(place) != before.get(place)]
        before = now
    return found


def test_every_night_equals_its_whole_report(spark, odd_dir):
    versions = history.business_history_job(spark, odd_dir)
    nights = sorted(row[0] for row in versions.select("valid_from").distinct().collect())
    kept = nights[:3] + nights[-3:]
    # Fewer nights, so that their whole reports are soon made.
    few = versions.where(versions.valid_from.isin(kept) & (versions.valid_to.isNull() | versions.valid_to.isin(kept))).cache()
    want = sorted(expected(few, kept), key=repr)
    log = rolling.update_report(rolling.moves(few), new_run_dir(spark, "rolling"))
    assert sorted(map(tuple, log.collect()), key=repr) == want
    now = report_hours_percentiles(history.current_listing(few))
    assert sorted(map(tuple, rolling.current_report(log).collect())) == sorted(map(tuple, now.collect()))


def test_updates_reruns_and_corrections_end_alike(spark, data_root):
    versions = history.business_history_job(spark, f"{data_root}/sf0.1").cache()
    split, second = datetime.date(2026, 10, 1), datetime.date(2026, 9, 10)
    early = versions.where(versions.valid_from < split).selectExpr("* except (valid_to)", "case when valid_to < date'2026-10-01' then valid_to end as valid_to")
    # The first delivery of a night may break off: some of its listings are missing.
    broken = early.where("not (valid_from = date'2026-09-10')")
    whole = sorted(map(tuple, rolling.update_report(rolling.moves(versions), new_run_dir(spark, "rolling")).collect()), key=repr)
    paths = [new_run_dir(spark, "rolling") for _ in range(4)]
    rolling.update_report(rolling.moves(broken), paths[0])
    rolling.update_report(rolling.moves(early, second), paths[1], paths[0], second)
    rolling.update_report(rolling.moves(versions, split), paths[2], paths[1], split)
    log = rolling.update_report(rolling.moves(versions, split), paths[3], paths[2], split)
    assert sorted(map(tuple, log.collect()), key=repr) == whole
    assert len({row[:4] for row in whole}) == len(whole) and {row[1:4] for row in whole} == {tuple(r) for r in log.select(*AREA).distinct().collect()}
