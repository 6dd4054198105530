"""The version history of the business listing, from all nightly deliveries.

A business's record lasts until a later night delivers another one. Any past listing
can be read from the history: the versions with ``valid_from`` up to that night and
``valid_to`` after it, or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.session import new_run_dir
from storefront.sources import jsonlines, tables

#: What tells two versions of a business apart.
COMPARED = ("name", "address", "city", "state", "postal_code", "latitude", "longitude", "is_open", "hours")
FIELDS = [(name, kind) for name, kind in jsonlines.BUSINESS_FIELDS if name == "business_id" or name in COMPARED]

#: A delivered line is named by its place in the delivery.
_PLACE = "struct<line_id: bigint, file_name: string, delivery_date: date>"


def stage_lines(lines: DataFrame, source: str, path: str, keep: tuple[str, ...]) -> None:
    """Decode the delivered lines of a source into ``path`` with the fields to ``keep``, rejected ones apart with their reason."""
    classify = {"business": jsonlines.classify_business_lines, "review": jsonlines.classify_review_lines}[source]
    place = F.struct("line_id", "file_name", "delivery_date").alias("line_no")
    jsonlines.stage_delivery(classify(lines.where(F.col("source") == source).select(place, "value"), keep), keep, path, source)


def staged_records(spark: SparkSession, path: str, fields) -> DataFrame:
    """The accepted records with the ``line_id``, ``file_name`` and ``delivery_date`` of their lines."""
    return jsonlines.read_staged(spark, path, "accepted", fields, _PLACE).select("line_no.*", *[name for name, _ in fields])


def staged_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines: ``line_id, file_name, delivery_date``, the raw ``value`` and the ``reason``."""
    return jsonlines.read_staged(spark, path, "rejected", line_no=_PLACE).select("line_no.*", "value", "reason")


def first_nights(lines: DataFrame, source: str) -> DataFrame:
    """The ``night`` on which each ``file_name`` of a source first came."""
    return lines.where(F.col("source") == source).groupBy("file_name").agg(F.min("delivery_date").alias("night"))


def versions(records: DataFrame, nights: DataFrame) -> DataFrame:
    """One row per version of a business, with the nights it starts and ends.

    ``nights`` has the ``night`` of each ``file_name``. Of a business's records of one night the
    last one delivered counts.
    """
    content = F.struct(*COMPARED)
    nightly = records.join(nights, "file_name").groupBy("business_id", "night").agg(F.max_by(content, "line_id").alias("listed"))
    # Maps can't be compared, their sorted entries can.
    comparable = F.struct(*[F.col(f"listed.{name}") for name in COMPARED if name != "hours"], F.array_sort(F.map_entries("listed.hours")).alias("hours"))
    by_night = Window.partitionBy("business_id").orderBy("night")
    told = nightly.withColumn("told", comparable)
    told = told.withColumn("before", F.lag("told").over(by_night)).where("before is null or not (told <=> before)")
    return told.select("business_id", F.col("night").alias("valid_from"), F.lead("night").over(by_night).alias("valid_to"), "listed.*")


def business_history(lines: DataFrame, output: str) -> DataFrame:
    """Build the history from ``lines`` and write it to the new folder ``output``; returns the table.

    A file that is sent again keeps the night on which it first came. ``output`` gets ``delivery``
    (decoded records and, apart, rejected lines), ``without_id`` (records that name no business)
    and ``history``.
    """
    spark = lines.sparkSession
    stage_lines(lines, "business", f"{output}/delivery", tuple(name for name, _ in FIELDS))
    records = staged_records(spark, f"{output}/delivery", FIELDS)
    records.where("business_id is null").write.parquet(f"{output}/without_id")
    found = versions(records.where("business_id is not null"), first_nights(lines, "business"))
    found.write.parquet(f"{output}/history")
    return spark.read.schema(found.schema).parquet(f"{output}/history")


def current_listing(history: DataFrame) -> DataFrame:
    """The latest version of every business."""
    return history.where("valid_to is null").drop("valid_from", "valid_to")


def business_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The version history of the businesses in the folder's delivered lines."""
    return business_history(tables.delivered_lines(spark, folder), new_run_dir(spark, "business-history"))
