"""Folding a nightly review delivery into the stored review table.

Reviews arrive again when they are edited. The merged table keeps the latest edit of
each. It is written to a folder of its own, so that a failed run leaves the previous
table whole; lines that can't be used are set aside beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators.reviews import latest_edits
from storefront.session import new_run_dir
from storefront.sources import jsonlines, tables

FIELDS = [name for name, _ in jsonlines.REVIEW_FIELDS]


def merge_reviews(stored: DataFrame, review_lines: DataFrame, output: str) -> DataFrame:
    """Merge the delivered lines into the stored reviews; returns the merged table.

    ``output`` gets ``delivery`` (accepted records and, apart, the rejected lines with
    their reason), ``without_id`` (records that name no review) and ``reviews``.
    """
    spark = stored.sparkSession
    jsonlines.stage_delivery(jsonlines.classify_review_lines(review_lines), FIELDS, f"{output}/delivery", "review")
    delivered = jsonlines.read_staged(spark, f"{output}/delivery", "accepted", jsonlines.REVIEW_FIELDS)
    delivered.where("review_id is null").select("line_no", *FIELDS).write.mode("overwrite").parquet(f"{output}/without_id")
    current = latest_edits(stored.select(*FIELDS).unionByName(delivered.where("review_id is not null").select(*FIELDS)))
    current.write.mode("overwrite").parquet(f"{output}/reviews")
    return spark.read.schema(jsonlines.REVIEW_SCHEMA_DDL).parquet(f"{output}/reviews")


def merge_review_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's reviews with its review lines merged in, one current copy of each."""
    return merge_reviews(tables.reviews(spark, folder), tables.review_lines(spark, folder), new_run_dir(spark, "merged-reviews"))
