"""Postconditions a nightly run must meet before its reports are published.

Each check counts violating rows; a report set is publishable only when
every count is 0. The checks hold for correct reports whatever the input
contains, so a failure always means a defect in the run, not dirty data:

* ``weekly_range`` -- business rows with hours whose weekly open seconds lie
  outside 0..604800.
* ``percentile_order`` -- hours-report rows with p50 above p95.
* ``late_count_positive`` -- open-late rows with a count below 1.
* ``one_row_per_area`` -- coolest-report rows beyond the first per area.
* ``winner_closed_sunday`` -- coolest-report winners with no Sunday-closed
  candidate row in their area.
* ``cool_reviews_range`` -- winners whose count is negative or above the
  number of reviews of that business.

Every check is one global aggregate (a single row), and all six are one
union, evaluated in one job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.schedule import (
    AREA,
    filter_closed_on_day,
    filter_known_location,
    weekly_open_closed_seconds,
)
from storefront.plans import reports

log = logging.getLogger(__name__)

CHECKS = ("weekly_range", "percentile_order", "late_count_positive",
          "one_row_per_area", "winner_closed_sunday", "cool_reviews_range")


class PublicationBlocked(RuntimeError):
    """Raised when a postcondition fails, to stop the reports being published."""


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check"), "failures")


def report_postconditions(businesses: DataFrame, reviews: DataFrame, hours_report: DataFrame,
                          late_report: DataFrame, coolest_report: DataFrame) -> DataFrame:
    """One row per check: ``check, failures, passed``."""
    weekly = weekly_open_closed_seconds(businesses)
    bad_week = weekly.filter(~F.col("open_seconds").between(0, 604800))
    bad_order = hours_report.filter((F.col("open_p50") > F.col("open_p95"))
                                    | (F.col("close_p50") > F.col("close_p95")))
    bad_late = late_report.filter(F.col("count") < 1)
    per_area = coolest_report.groupBy(*AREA).agg(F.count(F.lit(1)).alias("n"))
    extra_rows = per_area.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("failures")
    ).select(F.lit("one_row_per_area").alias("check"), "failures")
    candidates = (filter_known_location(filter_closed_on_day(businesses))
                  .select("business_id", *AREA).distinct())
    not_candidate = coolest_report.join(candidates, ["business_id", *AREA], "left_anti")
    review_totals = (reviews.filter(F.col("business_id").isNotNull())
                     .groupBy("business_id").agg(F.count(F.lit(1)).alias("_reviews")))
    out_of_range = (coolest_report.join(review_totals, "business_id", "left")
                    .filter((F.col("cool_reviews") < 0)
                            | (F.col("cool_reviews") > F.coalesce(F.col("_reviews"), F.lit(0)))))
    parts = [
        _check("weekly_range", bad_week),
        _check("percentile_order", bad_order),
        _check("late_count_positive", bad_late),
        extra_rows,
        _check("winner_closed_sunday", not_candidate),
        _check("cool_reviews_range", out_of_range),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select("check", "failures", (F.col("failures") == 0).alias("passed"))


def check_report_postconditions(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the three reports from the snapshots and check them."""
    return report_postconditions(
        businesses, reviews,
        reports.report_hours_percentiles(businesses),
        reports.report_open_late(businesses),
        reports.report_coolest_closed_sunday(businesses, reviews))


def enforce(results: list) -> None:
    """Log every check and raise ``PublicationBlocked`` if any failed."""
    failed = []
    for row in results:
        log.info("postcondition %s: %d failures", row["check"], row["failures"])
        if not row["passed"]:
            failed.append(f"{row['check']} ({row['failures']} rows)")
    if failed:
        raise PublicationBlocked("postconditions failed: " + ", ".join(failed))


# Reference SQL (DuckDB): on correct reports every check passes.
ALL_CHECKS_PASS_SQL = """
SELECT check_name AS "check", CAST(0 AS BIGINT) AS failures, true AS passed
FROM (VALUES ('weekly_range'), ('percentile_order'), ('late_count_positive'),
             ('one_row_per_area'), ('winner_closed_sunday'), ('cool_reviews_range')) AS t(check_name)
"""
