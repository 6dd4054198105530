"""Per-business operators and profiles against DuckDB formulations, plus
brute-force checks where the result allows a choice among rows."""

from __future__ import annotations

import pytest

from conftest import duck, duck_rows, rows_of
from storefront import jobs
from storefront.operators import reviews as review_ops
from storefront.operators import schedule
from storefront.plans import profiling, reports

FOLDERS = ["sf_tiny", "sf_small", "odd_dir"]

SQL_CASES = [
    (jobs.daily_open_seconds, schedule.DAILY_OPEN_SECONDS_SQL),
    (jobs.weekly_open_closed_seconds, schedule.WEEKLY_OPEN_CLOSED_SECONDS_SQL),
    (jobs.filter_active_businesses, schedule.ACTIVE_BUSINESSES_SQL),
    (jobs.count_reviews_per_business, review_ops.COOL_REVIEWS_PER_BUSINESS_SQL),
    (jobs.sum_cool_votes, review_ops.COOL_VOTES_PER_BUSINESS_SQL),
    (jobs.vote_histogram, review_ops.VOTE_HISTOGRAM_SQL),
    (jobs.profile_missing_day, profiling.MISSING_DAY_EXAMPLES_SQL),
    (jobs.profile_orphan_reviews, profiling.ORPHAN_REVIEWS_SQL),
    (jobs.profile_duplicate_business_ids, profiling.DUPLICATE_BUSINESS_IDS_SQL),
    (jobs.profile_hours_parse_failures, profiling.HOURS_PARSE_FAILURES_SQL),
    (jobs.profile_location_spellings, profiling.LOCATION_SPELLINGS_SQL),
    (jobs.profile_review_redeliveries, profiling.REVIEW_REDELIVERIES_SQL),
    (jobs.filter_has_hours, schedule.HAS_HOURS_SQL),
    (jobs.flatten_hours, schedule.FLATTEN_HOURS_SQL),
    (jobs.parse_hours, reports.PARSED_HOURS_SQL),
    (jobs.filter_open_past, reports.OPEN_PAST_BUSINESSES_SQL),
    (jobs.filter_closed_on_day, schedule.CLOSED_ON_SUNDAY_SQL),
    (jobs.filter_cool_reviews, review_ops.COOL_REVIEWS_SQL),
    (jobs.duration_percentiles, reports.WEEKLY_OPEN_PERCENTILES_SQL),
    (jobs.count_by_city, reports.BUSINESSES_PER_CITY_SQL),
    (jobs.join_review_counts, reports.SCORED_CANDIDATES_SQL),
    (jobs.format_delimited, reports.OPEN_LATE_LINES_SQL),
    (jobs.write_report_csv, reports.open_late_sql()),
]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_job_matches_sql(spark, folder, job, sql):
    got = rows_of(job(spark, folder))
    assert got == duck_rows(duck(folder), sql)


def test_vote_histogram_has_every_value(spark, folder):
    rows = jobs.vote_histogram(spark, folder).collect()
    assert [r.cool for r in sorted(rows)] == list(range(-1, 503))


def test_weekly_seconds_within_week(spark, folder):
    for r in jobs.weekly_open_closed_seconds(spark, folder).collect():
        assert 0 <= r.open_seconds <= 604800 and r.open_seconds + r.closed_seconds == 604800


def test_dedupe_keeps_smallest_location(spark, folder):
    b = spark.read.parquet(f"{folder}/businesses.parquet").collect()
    by_id = {}
    for r in b:
        by_id.setdefault(r.business_id, []).append(r)

    def order(r):
        return tuple(x for k in ("state", "city", "postal_code")
                     for x in ((r[k] is None), r[k] or ""))

    got = {r.business_id: r for r in jobs.dedupe_business_ids(spark, folder).collect()}
    assert set(got) == set(by_id)
    for bid, copies in by_id.items():
        best = min(order(c) for c in copies)
        allowed = [(c.state, c.city, c.postal_code, c.is_open, c.hours)
                   for c in copies if order(c) == best]
        row = got[bid]
        assert row.copies == len(copies)
        assert (row.state, row.city, row.postal_code, row.is_open, row.hours) in allowed


def test_sample_nonzero_votes_is_first_by_id(spark, folder):
    reviews = spark.read.parquet(f"{folder}/reviews.parquet").collect()
    candidates = [r for r in reviews if r.cool is not None and r.cool != 0]
    got = jobs.sample_nonzero_votes(spark, folder).collect()
    if not candidates:
        assert got == []
        return
    first = min(r.review_id.encode() for r in candidates)
    assert len(got) == 1 and got[0].review_id.encode() == first
    assert got[0] in [r for r in candidates if r.review_id.encode() == first]
    assert got[0].cool != 0


def test_location_spellings_brute_force(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/businesses.parquet").collect()
            if r.state is not None and r.city is not None]
    per_spelling = {}
    for r in rows:
        per_spelling[(r.state, r.city)] = per_spelling.get((r.state, r.city), 0) + 1
    folded = {}
    for (state, city), n in per_spelling.items():
        folded.setdefault((state.strip().upper(), city.strip().lower()), []).append((state, city, n))
    want = sorted(((fs, fc, s, c, n, len(group)) for (fs, fc), group in folded.items()
                   if len(group) > 1 for s, c, n in group), key=repr)
    assert rows_of(jobs.profile_location_spellings(spark, folder)) == want
