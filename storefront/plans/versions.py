"""What changed in the location reports since their previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators.schedule import AREA
from storefront.plans.nightly import accepted_records
from storefront.plans.publication import compute_reports
from storefront.session import apply_job_conf, drop_own_folder, new_run_dir
from storefront.sources import tables

KEY = ("report", *AREA, "measure")


def store_version(reports: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write one version of the reports to a folder of its own; returns what was written."""
    stored = {}
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")
        stored[name] = report.sparkSession.read.schema(report.schema).parquet(f"{folder}/{name}")
    return stored


def _values(reports: dict[str, DataFrame]) -> DataFrame:
    """Every value of the reports as a row of text, with its place and measure."""
    rows = None
    for name, report in reports.items():
        place = [F.col(k) if k in report.columns else F.lit("").alias(k) for k in AREA]
        measures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value")) for m in report.columns if m not in AREA]
        one = report.select(F.lit(name).alias("report"), *place, F.inline(F.array(*measures)))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def compare_reports(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Values that appeared, vanished or changed: the key, ``old_value`` and ``new_value``.

    A value is null in the version that lacks its place.
    """
    both = _values(old).withColumn("is_new", F.lit(False)).unionByName(_values(new).withColumn("is_new", F.lit(True)))
    return (both.groupBy(*KEY)
            .agg(F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
                 F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def compare_report_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tonight's reports, from the raw deliveries, against those of the stored snapshots."""
    apply_job_conf(spark)
    versions, staging = new_run_dir(spark, "report-versions"), new_run_dir(spark, "staged-deliveries")
    old = store_version(compute_reports(tables.businesses(spark, folder), tables.reviews(spark, folder)), f"{versions}/previous")
    try:
        records = accepted_records(spark, tables.business_lines(spark, folder), tables.review_lines(spark, folder), staging)
        new = store_version(compute_reports(*records), f"{versions}/tonight")
    finally:
        drop_own_folder(spark, staging)
    return compare_reports(old, new)
