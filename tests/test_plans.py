"""Plan shapes: no Python in any plan, filters and pruning reach the scan,
and every aggregate has a map-side partial stage before its shuffle."""

from __future__ import annotations

import pytest

from storefront import jobs
from storefront.operators.reviews import count_reviews_per_business
from storefront.plans import reports
from storefront.sources import tables

BATCH_JOBS = [
    jobs.report_hours_percentiles, jobs.report_open_late, jobs.report_coolest_closed_sunday,
    jobs.report_open_late_cutoffs, jobs.report_coolest_by_vote_sum, jobs.clock_time_percentiles,
    jobs.approx_hours_percentiles, jobs.daily_open_seconds, jobs.weekly_open_closed_seconds,
    jobs.dedupe_business_ids, jobs.count_reviews_per_business, jobs.sum_cool_votes,
    jobs.vote_histogram, jobs.profile_orphan_reviews, jobs.profile_duplicate_business_ids,
    jobs.profile_hours_parse_failures, jobs.profile_missing_day, jobs.scan_businesses,
    jobs.scan_reviews, jobs.reject_counts_by_reason, jobs.report_review_activity_by_month,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_report_scans_are_pruned_and_filtered(spark, sf_small):
    b = tables.businesses(spark, sf_small)
    plan = reports.report_open_late(b)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(hours)" in plan
    assert "ReadSchema: struct<city:string,state:string,postal_code:string,hours:map<string,string>>" in plan


AGGREGATES = {
    "hours percentiles": lambda b, r: reports.report_hours_percentiles(b),
    "open late": lambda b, r: reports.report_open_late(b),
    "coolest closed on Sunday": reports.report_coolest_closed_sunday,
    "cool reviews per business": lambda b, r: count_reviews_per_business(r),
    "review activity by month": reports.report_review_activity_by_month,
}


@pytest.mark.parametrize("report", AGGREGATES.values(), ids=AGGREGATES.keys())
def test_aggregates_are_partial_before_the_shuffle(spark, sf_small, report):
    plan = _plan(report(tables.businesses(spark, sf_small), tables.reviews(spark, sf_small)))
    # In the tree text a child follows its parent: the partial aggregate must
    # sit below the first shuffle.
    assert "Exchange hashpartitioning" in plan and "partial_" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_")


def test_hot_keys_keep_whole_results(spark):
    # Made-up rows for the test: one business holds a third of all reviews and
    # one area a third of all businesses.
    businesses = [(f"b{i:04d}", "S", "Hot" if i % 3 == 0 else f"C{i % 7}", "1", 1, {})
                  for i in range(300)]
    reviews = [("b0000", 1)] * 600 + [(f"b{i % 300:04d}", i % 3) for i in range(1200)]
    b = spark.createDataFrame(businesses, "business_id string, state string, city string, "
                                          "postal_code string, is_open int, hours map<string,string>")
    r = spark.createDataFrame(reviews, "business_id string, cool bigint").repartition(16)
    got = {(x.city, x.business_id): x.cool_reviews
           for x in reports.report_coolest_closed_sunday(b, r).collect()}
    counts = {}
    for bid, cool in reviews:
        if cool > 0:
            counts[bid] = counts.get(bid, 0) + 1
    best = {}
    for bid, _, city, _, _, _ in businesses:
        key = (-counts.get(bid, 0), bid)
        best[city] = min(best.get(city, key), key)
    assert got == {(city, bid): -neg for city, (neg, bid) in best.items()}
    late = {x.city: x["count"] for x in reports.businesses_per_city(b).collect()}
    assert late["Hot"] == 100 and sum(late.values()) == 300
