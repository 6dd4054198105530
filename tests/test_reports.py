"""The location reports against independent DuckDB formulations, on the
snapshot tables and on the copy rich in nulls, repeats and odd spellings."""

from __future__ import annotations

import pytest

from conftest import duck, duck_rows, rows_of
from storefront.plans import reports
from storefront.sources import tables

FOLDERS = ["sf_tiny", "sf_small", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_hours_percentiles_match_sql(spark, folder):
    got = rows_of(reports.report_hours_percentiles(tables.businesses(spark, folder)))
    want = duck_rows(duck(folder), reports.weekly_percentiles_sql())
    assert got == want and got


def test_hours_percentiles_active_match_sql(spark, folder):
    got = rows_of(reports.report_hours_percentiles(tables.businesses(spark, folder), active_only=True))
    assert got == duck_rows(duck(folder), reports.weekly_percentiles_sql(active_only=True))


def test_clock_percentiles_match_sql(spark, folder):
    got = rows_of(reports.clock_time_percentiles(tables.businesses(spark, folder)))
    assert got == duck_rows(duck(folder), reports.CLOCK_PERCENTILES_BY_AREA_SQL)


def test_open_late_match_sql(spark, folder):
    got = rows_of(reports.report_open_late(tables.businesses(spark, folder)))
    assert got == duck_rows(duck(folder), reports.open_late_sql()) and got


def test_open_late_active_match_sql(spark, folder):
    got = rows_of(reports.report_open_late(tables.businesses(spark, folder), active_only=True))
    assert got == duck_rows(duck(folder), reports.open_late_sql(active_only=True))


def test_open_late_cutoffs_match_sql(spark, folder):
    df = reports.report_open_late_cutoffs(tables.businesses(spark, folder))
    got = rows_of(df)
    assert got == duck_rows(duck(folder), reports.OPEN_LATE_BY_CUTOFF_SQL)
    at_21 = sorted(((r[1], r[2], r[3]) for r in got if r[0] == "21:00"), key=repr)
    assert at_21 == rows_of(reports.report_open_late(tables.businesses(spark, folder)))


def test_coolest_closed_sunday_match_sql(spark, folder):
    b, r = tables.businesses(spark, folder), tables.reviews(spark, folder)
    got = rows_of(reports.report_coolest_closed_sunday(b, r))
    assert got == duck_rows(duck(folder), reports.coolest_sql()) and got


def test_coolest_active_match_sql(spark, folder):
    b, r = tables.businesses(spark, folder), tables.reviews(spark, folder)
    got = rows_of(reports.report_coolest_closed_sunday(b, r, active_only=True))
    assert got == duck_rows(duck(folder), reports.coolest_sql(active_only=True))


def test_coolest_by_vote_sum_match_sql(spark, folder):
    b, r = tables.businesses(spark, folder), tables.reviews(spark, folder)
    got = rows_of(reports.report_coolest_by_vote_sum(b, r))
    assert got == duck_rows(duck(folder), reports.coolest_sql(by_sum=True))


def test_review_activity_by_month_match_sql(spark, folder):
    b, r = tables.businesses(spark, folder), tables.reviews(spark, folder)
    got = rows_of(reports.report_review_activity_by_month(b, r))
    assert got == duck_rows(duck(folder), reports.REVIEW_ACTIVITY_BY_MONTH_SQL) and got


def test_open_hours_by_weekday_match_sql(spark, folder):
    got = rows_of(reports.open_hours_by_weekday(tables.businesses(spark, folder)))
    assert got == duck_rows(duck(folder), reports.OPEN_HOURS_BY_WEEKDAY_SQL) and got
