"""Publishing the three location reports together, or not at all.

The reports are computed into a staging folder of their own and checked there.
Each check's outcome is recorded beside the outputs. If one fails,
``PublicationBlocked`` is raised and the outputs of earlier runs stay as they
are; otherwise every report replaces its predecessor. The staged copies are
removed once they are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storefront.plans import postconditions, reports
from storefront.session import drop_own_folder, new_run_dir
from storefront.sources import delimited, tables

HOURS_COLUMNS = ("state", "city", "postal_code", "open_p50", "open_p95", "close_p50", "close_p95")
LATE_COLUMNS = ("state", "city", "count")
COOLEST_COLUMNS = ("state", "city", "postal_code", "business_id", "cool_reviews")


@dataclass(frozen=True)
class ReportPaths:
    """Where the reports go: one folder each."""

    hours_percentiles: str
    open_late: str
    coolest_closed_sunday: str

    @classmethod
    def inside(cls, folder: str) -> ReportPaths:
        return cls(*(f"{folder}/{name}" for name in cls.__dataclass_fields__))


def compute_reports(businesses: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """The three reports by name, with their columns in order."""
    return {
        "hours_percentiles": reports.report_hours_percentiles(businesses).select(*HOURS_COLUMNS),
        "open_late": reports.report_open_late(businesses).select(*LATE_COLUMNS),
        "coolest_closed_sunday": reports.report_coolest_closed_sunday(businesses, reviews).select(*COOLEST_COLUMNS),
    }


def publish_reports(spark: SparkSession, businesses: DataFrame, reviews: DataFrame,
                    paths: ReportPaths, checks_path: str) -> dict[str, int]:
    """Compute, check and write the reports; returns the rows of each."""
    staging, rows, staged = new_run_dir(spark, "staged-reports"), {}, {}
    try:
        for name, report in compute_reports(businesses, reviews).items():
            obs = Observation(name)
            report.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{staging}/{name}")
            rows[name], staged[name] = obs.get["rows"], spark.read.schema(report.schema).parquet(f"{staging}/{name}")
        postconditions.report_postconditions(businesses, reviews, *staged.values()).write.mode("overwrite").parquet(checks_path)
        postconditions.enforce(spark.read.parquet(checks_path).collect())
        for name, report in staged.items():
            delimited.write_report_csv(report, getattr(paths, name))
    finally:
        drop_own_folder(spark, staging)
    return rows


def check_report_postconditions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports of ``folder``'s snapshots if they pass; returns the recorded checks."""
    run = new_run_dir(spark, "checked-reports")
    publish_reports(spark, tables.businesses(spark, folder), tables.reviews(spark, folder),
                    ReportPaths.inside(run), f"{run}/postconditions")
    return spark.read.parquet(f"{run}/postconditions")
