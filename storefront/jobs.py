"""Table-level entry points: each takes a session and a folder of tables.

Every function reads the tables it needs from ``folder`` (one Parquet dataset
per table, see ``sources.tables``) and returns the job's result as a
DataFrame, without collecting it. They are thin: the work is in the
``DataFrame -> DataFrame`` functions they call, which a pipeline can compose
directly over its own inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import opening, schedule
from storefront.operators import reviews as review_ops
from storefront.plans import history, profiling, reports
from storefront.session import new_run_dir
from storefront.sources import delimited, jsonlines, tables


# Location reports.

def _written(report: DataFrame, name: str) -> DataFrame:
    """Compute a report once, write it as ``;``-delimited text with a header, and return its rows."""
    spark = report.sparkSession
    run = new_run_dir(spark, name)
    report.write.parquet(f"{run}/rows")
    rows = spark.read.schema(report.schema).parquet(f"{run}/rows")
    delimited.write_report_csv(rows, f"{run}/report")
    return rows


def report_hours_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return _written(reports.report_hours_percentiles(tables.businesses(spark, folder)), "hours_percentiles")


def report_hours_percentiles_active(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_hours_percentiles(tables.businesses(spark, folder), active_only=True)


def approx_hours_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_hours_percentiles(tables.businesses(spark, folder))


def clock_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clock_time_percentiles(tables.businesses(spark, folder))


def approx_clock_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_clock_time_percentiles(tables.businesses(spark, folder))


def report_open_late(spark: SparkSession, folder: str) -> DataFrame:
    return _written(reports.report_open_late(tables.businesses(spark, folder)), "open_late")


def report_open_late_active(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_open_late(tables.businesses(spark, folder), active_only=True)


def report_open_late_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_open_late_cutoffs(tables.businesses(spark, folder))


def report_coolest_closed_sunday(spark: SparkSession, folder: str) -> DataFrame:
    report = reports.report_coolest_closed_sunday(tables.businesses(spark, folder), tables.reviews(spark, folder))
    return _written(report, "coolest_closed_sunday")


def report_coolest_closed_sunday_latest_edit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_coolest_closed_sunday_latest_edit(tables.businesses(spark, folder), tables.reviews(spark, folder))


def report_coolest_closed_sunday_active(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_coolest_closed_sunday(tables.businesses(spark, folder),
                                                tables.reviews(spark, folder), active_only=True)


def report_coolest_by_vote_sum(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_coolest_by_vote_sum(tables.businesses(spark, folder),
                                              tables.reviews(spark, folder))


def report_review_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_review_activity_by_month(tables.businesses(spark, folder),
                                                   tables.reviews(spark, folder))


def report_open_hours_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_hours_by_weekday(tables.businesses(spark, folder))


def join_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scored_candidates(tables.businesses(spark, folder), tables.reviews(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_open_percentiles(tables.businesses(spark, folder))


def count_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.businesses_per_city(tables.businesses(spark, folder))


def filter_open_past(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_past_businesses(tables.businesses(spark, folder))


# Per-business and per-day building blocks.

def filter_has_hours(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.filter_has_hours(tables.businesses(spark, folder))


def flatten_hours(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.flatten_hours(tables.businesses(spark, folder))


def parse_hours(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.parse_hours(tables.businesses(spark, folder))


def filter_closed_on_day(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.filter_closed_on_day(tables.businesses(spark, folder))


def filter_cool_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return review_ops.filter_cool_reviews(tables.reviews(spark, folder))


def format_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The open-late report rendered as ``;``-delimited lines."""
    late = reports.report_open_late(tables.businesses(spark, folder))
    return delimited.format_delimited(late, ["state", "city", "count"])


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the open-late report as ``;``-delimited CSV and read it back."""
    path = f"{new_run_dir(spark, 'report-csv')}/open_late"
    delimited.write_report_csv(reports.report_open_late(tables.businesses(spark, folder)), path)
    back = delimited.read_report_csv(spark, path, "state string, city string, count bigint")
    return back.fillna("", subset=["state", "city"])

def daily_open_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.daily_open_seconds(tables.businesses(spark, folder))


def weekly_open_closed_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.weekly_open_closed_seconds(tables.businesses(spark, folder))


def filter_active_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.filter_active(tables.businesses(spark, folder))


def dedupe_business_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.dedupe_business_ids(tables.businesses(spark, folder))


def count_reviews_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return review_ops.count_reviews_per_business(tables.reviews(spark, folder))


def sum_cool_votes(spark: SparkSession, folder: str) -> DataFrame:
    return review_ops.sum_cool_votes(tables.reviews(spark, folder))


# Profiles.

def profile_missing_day(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_missing_day(tables.businesses(spark, folder))


def sample_nonzero_votes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sample_nonzero_votes(tables.reviews(spark, folder))


def vote_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.vote_histogram(spark, tables.reviews(spark, folder))


def profile_orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_orphan_reviews(tables.reviews(spark, folder),
                                            tables.businesses(spark, folder))


def profile_duplicate_business_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicate_business_ids(tables.businesses(spark, folder))


def profile_hours_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_hours_parse_failures(tables.businesses(spark, folder))


def profile_review_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_review_redeliveries(tables.reviews(spark, folder))


def profile_location_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_location_spellings(tables.businesses(spark, folder))


# Decoding the raw deliveries.

def _scan(spark: SparkSession, classified: DataFrame, fields, source: str) -> DataFrame:
    """The accepted records of a delivery; rejected lines are set aside beside them."""
    path = new_run_dir(spark, f"{source}-delivery")
    jsonlines.stage_delivery(classified, [n for n, _ in fields], path, source)
    return jsonlines.read_staged(spark, path, "accepted", fields).select("line_no", *[n for n, _ in fields])


def scan_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the business delivery; rejected lines are set aside beside it."""
    classified = jsonlines.classify_business_lines(tables.business_lines(spark, folder))
    return _scan(spark, classified, jsonlines.BUSINESS_FIELDS, "business")


def scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the review delivery; rejected lines are set aside beside it."""
    classified = jsonlines.classify_review_lines(tables.review_lines(spark, folder))
    return _scan(spark, classified, jsonlines.REVIEW_FIELDS, "review")


def reject_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of both deliveries (warning per source) and return it."""
    run = new_run_dir(spark, "quarantine")
    businesses = jsonlines.classify_business_lines(tables.business_lines(spark, folder), ())
    reviews = jsonlines.classify_review_lines(tables.review_lines(spark, folder), ())
    return (jsonlines.write_rejects(businesses, f"{run}/business", "business")
            .unionByName(jsonlines.write_rejects(reviews, f"{run}/review", "review")))


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return jsonlines.reject_counts_by_reason(tables.business_lines(spark, folder),
                                             tables.review_lines(spark, folder))


# Jobs over all delivered nights.

def merge_weekly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of the week in which each currently listed business is open."""
    listing = history.business_history(tables.delivered_lines(spark, folder), new_run_dir(spark, "business-history"))
    return opening.merge_weekly_hours(history.current_listing(listing))


def open_businesses_by_half_hour(spark: SparkSession, folder: str) -> DataFrame:
    return opening.open_businesses_by_half_hour(tables.businesses(spark, folder))
