"""The nightly batch job: decode both deliveries, quarantine bad lines, and
write the three location reports.

Flow (each arrow is one Spark job):

1. Each delivery is classified once and staged as Parquet under the shared working
   folder, split by outcome: accepted lines keep only the fields the reports read,
   rejected lines keep the raw value and the reason. One pass over the input
   produces both, and the decoded businesses are then shared by all three reports.
2. The reports are staged, checked and published (``plans.publication``). If a check
   fails, ``PublicationBlocked`` is raised and earlier outputs stay as they are.
3. The quarantine is written to its table, and the staged deliveries are removed.

Every output is written with ``overwrite`` and committed by Spark only when all its
tasks finish, so a rerun after a stopped or failed run replaces each output wholly,
never partially or twice.

Run it with ``spark-submit --py-files storefront.zip storefront/plans/nightly.py
--input_businesses ...`` or ``python -m storefront.plans.nightly`` (see ``main``).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storefront.plans.publication import ReportPaths, publish_reports
from storefront.session import apply_job_conf, build_session, drop_own_folder, new_run_dir
from storefront.sources import jsonlines, tables

log = logging.getLogger(__name__)

BUSINESS_REPORT_FIELDS = ("business_id", "state", "city", "postal_code", "is_open", "hours")
REVIEW_REPORT_FIELDS = ("business_id", "cool")


def accepted_records(spark: SparkSession, business_lines: DataFrame, review_lines: DataFrame,
                     folder: str) -> tuple[DataFrame, DataFrame]:
    """Stage both deliveries in ``folder``; the accepted businesses and reviews with the fields of the reports."""
    jsonlines.stage_delivery(jsonlines.classify_business_lines(business_lines, BUSINESS_REPORT_FIELDS),
                             BUSINESS_REPORT_FIELDS, f"{folder}/business", "business")
    jsonlines.stage_delivery(jsonlines.classify_review_lines(review_lines, REVIEW_REPORT_FIELDS),
                             REVIEW_REPORT_FIELDS, f"{folder}/review", "review")
    kinds = dict(jsonlines.BUSINESS_FIELDS) | dict(jsonlines.REVIEW_FIELDS)
    businesses, reviews = (
        jsonlines.read_staged(spark, f"{folder}/{source}", "accepted", [(n, kinds[n]) for n in fields]).select(*fields)
        for source, fields in (("business", BUSINESS_REPORT_FIELDS), ("review", REVIEW_REPORT_FIELDS)))
    return businesses, reviews


def run_nightly(spark: SparkSession, business_lines: DataFrame, review_lines: DataFrame,
                hours_output: str, late_output: str, coolest_output: str, rejects_output: str,
                checks_output: str | None = None) -> DataFrame:
    """Run the whole job; returns one row per output with the data rows written.

    The outcome of every check goes to ``checks_output``, by default a new folder in the shared working folder.
    """
    apply_job_conf(spark)
    staging = new_run_dir(spark, "nightly-deliveries")
    try:
        businesses, reviews = accepted_records(spark, business_lines, review_lines, staging)
        rows = publish_reports(spark, businesses, reviews, ReportPaths(hours_output, late_output, coolest_output),
                               checks_output or new_run_dir(spark, "postconditions"))
        rejects = [jsonlines.read_staged(spark, f"{staging}/{source}", "rejected")
                   .select(F.lit(source).alias("source"), "line_no", "value", "reason") for source in ("business", "review")]
        obs = Observation("rejects")
        (rejects[0].unionByName(rejects[1]).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(rejects_output))
        rows["rejects"] = obs.get["rows"]
    finally:
        drop_own_folder(spark, staging)
    log.info("nightly outputs: %s", rows)
    return spark.createDataFrame([(name, int(n)) for name, n in rows.items()], "output string, rows bigint")


def nightly_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly job on ``folder``'s deliveries into a fresh run folder."""
    run_dir = new_run_dir(spark, "nightly")
    return run_nightly(spark, tables.business_lines(spark, folder), tables.review_lines(spark, folder),
                       f"{run_dir}/out/hours_percentiles", f"{run_dir}/out/open_late",
                       f"{run_dir}/out/coolest_closed_sunday", f"{run_dir}/out/rejects")


def main(argv: list[str] | None = None) -> None:
    """Command line: two JSON Lines inputs, three report folders and, if wished, a rejects folder."""
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input_businesses", required=True)
    parser.add_argument("--input_review", required=True)
    parser.add_argument("--output_business_percentiles_prefix", required=True)
    parser.add_argument("--output_close_business_prefix", required=True)
    parser.add_argument("--output_business_cool_reviews_prefix", required=True)
    parser.add_argument("--output_rejects", help="by default a new folder in the shared working folder")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session("storefront-nightly")
    summary = run_nightly(
        spark,
        jsonlines.read_text_lines(spark, args.input_businesses),
        jsonlines.read_text_lines(spark, args.input_review),
        args.output_business_percentiles_prefix,
        args.output_close_business_prefix,
        args.output_business_cool_reviews_prefix,
        args.output_rejects or new_run_dir(spark, "rejects"))
    for row in summary.collect():
        log.info("%s: %d rows", row.output, row.rows)


if __name__ == "__main__":
    main()
