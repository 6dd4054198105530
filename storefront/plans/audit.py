"""What came each night: new deliveries, reruns, changed redeliveries and missed nights.

A delivery is one file of a source on one night. Two deliveries of a file are told apart by
the number of their lines and two sums of hashes over them, which don't depend on the order of
the lines and are partly summed before the shuffle, however large a file is.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.plans.history import stage_lines, staged_records, staged_rejects
from storefront.session import new_run_dir
from storefront.sources import tables

log = logging.getLogger(__name__)

SOURCES = ("business", "review")
AUDIT_SCHEMA = "source string, delivery_date date, file_name string, status string, lines bigint, accepted bigint, rejected bigint"
_DELIVERY = ["source", "file_name", "delivery_date"]


def deliveries(lines: DataFrame) -> DataFrame:
    """Each delivery with its ``lines`` and whether it is ``new``, a ``rerun`` or ``changed``."""
    sums = [F.sum(F.xxhash64(F.lit(salt), "value").cast("decimal(38,0)")).alias(f"sum_{salt}") for salt in (1, 2)]
    told = lines.where(F.col("source").isin(*SOURCES)).groupBy(*_DELIVERY).agg(F.count(F.lit(1)).alias("lines"), *sums)
    content = F.struct("lines", "sum_1", "sum_2")
    before = F.lag(content).over(Window.partitionBy("source", "file_name").orderBy("delivery_date"))
    status = F.when(before.isNull(), "new").when(before == content, "rerun").otherwise("changed")
    return told.select(*_DELIVERY, "lines", status.alias("status"))


def missed_nights(found: DataFrame) -> DataFrame:
    """``source`` and ``delivery_date`` of every night without a delivery, between the first and the last of all."""
    span = found.agg(F.min("delivery_date").alias("first"), F.max("delivery_date").alias("last")).where("first is not null")
    nights = span.select(F.explode(F.sequence("first", "last")).alias("delivery_date"))
    both = nights.select(F.explode(F.array(*map(F.lit, SOURCES))).alias("source"), "delivery_date")
    return both.join(found, ["source", "delivery_date"], "left_anti")


def audit_deliveries(lines: DataFrame, output: str) -> DataFrame:
    """One row per delivery and per missed night, written to the new folder ``output``; returns the table.

    ``output`` gets ``audit``, ``quarantine`` (rejected lines with their file, night and reason) and the
    decoded lines. Every missed night is logged as a warning.
    """
    spark, accepted, rejects = lines.sparkSession, None, None
    for source in SOURCES:
        stage_lines(lines, source, f"{output}/decoded/{source}", ())
        records, bad = (read(spark, f"{output}/decoded/{source}", *more).select(F.lit(source).alias("source"), "*")
                        for read, more in ((staged_records, [()]), (staged_rejects, [])))
        accepted = records if accepted is None else accepted.unionByName(records)
        rejects = bad if rejects is None else rejects.unionByName(bad)
    rejects.write.parquet(f"{output}/quarantine")
    usable = accepted.groupBy(*_DELIVERY).agg(F.count(F.lit(1)).alias("accepted"))
    found = deliveries(lines).join(usable, _DELIVERY, "left").withColumn("accepted", F.coalesce("accepted", F.lit(0)))
    rows = found.select("source", "delivery_date", "file_name", "status", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"))
    rows.write.parquet(f"{output}/audit/deliveries")
    came = spark.read.schema(AUDIT_SCHEMA).parquet(f"{output}/audit/deliveries")
    none = F.lit(0).cast("bigint")
    missed = missed_nights(came).select("source", "delivery_date", F.lit(None).cast("string").alias("file_name"), F.lit("missing").alias("status"),
                                        none.alias("lines"), none.alias("accepted"), none.alias("rejected"))
    missed.write.parquet(f"{output}/audit/missed")
    missed = spark.read.schema(AUDIT_SCHEMA).parquet(f"{output}/audit/missed")
    for row in missed.orderBy("delivery_date", "source").toLocalIterator():
        log.warning("no %s delivery on %s", row.source, row.delivery_date)
    return came.unionByName(missed)


def audit_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the folder's delivered lines."""
    return audit_deliveries(tables.delivered_lines(spark, folder), new_run_dir(spark, "delivery-audit"))
