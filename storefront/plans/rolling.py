"""The hours percentiles report kept current from changed listings only.

What is stored is how the distribution of weekly open seconds moved: per night and
(state, city, postal_code), by how many listings each value grew or shrank. The sum up to a
night is that night's distribution, so that no listing is read again. An update recomputes
the places that it touches and leaves all others as they are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.hours import SECONDS_PER_WEEK
from storefront.functions.percentiles import exact_percentiles
from storefront.operators.schedule import AREA, report_input, with_weekly_seconds
from storefront.plans.history import business_history
from storefront.plans.reports import PERCENTS
from storefront.session import new_run_dir
from storefront.sources import tables

MOVES_SCHEMA = "night date, state string, city string, postal_code string, open_seconds bigint, listings bigint"
MEASURES = ("open_p50", "open_p95", "close_p50", "close_p95")
LOG_SCHEMA = "night date, state string, city string, postal_code string, " + ", ".join(f"{m} bigint" for m in MEASURES)


def moves(history: DataFrame, since: date | None = None) -> DataFrame:
    """By how many listings each value of weekly open seconds moved, per night and place.

    ``history`` has the versions of the listing. With ``since``, only versions that start or end from that night on are read.
    """
    if since:
        history = history.where((F.col("valid_from") >= since) | (F.col("valid_to") >= since))
    versions = with_weekly_seconds(report_input(history.select("valid_from", "valid_to", *AREA, "hours")))
    ends = F.array(F.struct(F.col("valid_from").alias("night"), F.lit(1).alias("by")), F.struct(F.col("valid_to").alias("night"), F.lit(-1).alias("by")))
    moved = versions.select(*AREA, "open_seconds", F.inline(ends)).where("night is not null")
    if since:
        moved = moved.where(F.col("night") >= since)
    return moved.groupBy("night", *AREA, "open_seconds").agg(F.sum("by").alias("listings")).where("listings != 0")


def changed_rows(moved: DataFrame) -> DataFrame:
    """The report rows that are new, gone or different on a night, from all moves of their places.

    A row that is gone has null measures.
    """
    by_value = Window.partitionBy(*AREA, "open_seconds").orderBy("night")
    held = moved.select(*AREA, "open_seconds", F.col("night").alias("since"), F.lead("night").over(by_value).alias("until"),
                        F.sum("listings").over(by_value).alias("count"))
    nights = moved.select("night", *AREA).distinct()
    standing = (nights.join(held.where("count > 0"), list(AREA)).where("since <= night and (until is null or until > night)")
                .groupBy("night", *AREA).agg(exact_percentiles(F.col("open_seconds"), PERCENTS, F.col("count")).alias("o"),
                                             exact_percentiles(SECONDS_PER_WEEK - F.col("open_seconds"), PERCENTS, F.col("count")).alias("c")))
    rows = nights.join(standing, ["night", *AREA], "left").select(
        "night", *AREA, F.struct(*(F.get(F.col(m[0]), k % 2).alias(m) for k, m in enumerate(MEASURES))).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*AREA).orderBy("night"))
    nothing = F.struct(*(F.lit(None).cast("bigint").alias(m) for m in MEASURES))
    rows = rows.withColumn("before", F.coalesce(before, nothing))
    return rows.where("not (now <=> before)").select("night", *AREA, "now.*")


def update_report(moved: DataFrame, output: str, stored: str | None = None, since: date | None = None) -> DataFrame:
    """Bring the stored report up to date; returns the log of all changed report rows.

    ``moved`` are the moves from the night ``since`` on. They replace what ``stored`` has of these nights, so that a
    rerun changes nothing and a file completed later corrects its night. The new folder ``output`` gets the moves and the
    log; ``stored`` stays as it is. Without ``stored`` the report starts anew.
    """
    spark = moved.sparkSession
    if stored is None:
        moved.write.parquet(f"{output}/moves")
        changed_rows(spark.read.schema(MOVES_SCHEMA).parquet(f"{output}/moves")).write.parquet(f"{output}/log")
        return spark.read.schema(LOG_SCHEMA).parquet(f"{output}/log")
    old = spark.read.schema(MOVES_SCHEMA).parquet(f"{stored}/moves")
    new = old.where(F.col("night") < since).unionByName(moved.where(F.col("night") >= since))
    new.write.parquet(f"{output}/moves")
    new = spark.read.schema(MOVES_SCHEMA).parquet(f"{output}/moves")
    touched = old.unionByName(new).where(F.col("night") >= since).select(*AREA).distinct()
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{stored}/log").join(touched, list(AREA), "left_anti").select("night", *AREA, *MEASURES)
    log.unionByName(changed_rows(new.join(touched, list(AREA), "left_semi"))).write.parquet(f"{output}/log")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{output}/log")


def current_report(log: DataFrame) -> DataFrame:
    """The report as of the latest night."""
    latest = log.groupBy(*AREA).agg(F.max_by(F.struct(*MEASURES), "night").alias("now"))
    return latest.select(*AREA, "now.*").where("open_p50 is not null")


def update_hours_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the hours percentiles report over the folder's delivered nights."""
    history = business_history(tables.delivered_lines(spark, folder), new_run_dir(spark, "business-history"))
    return update_report(moves(history), new_run_dir(spark, "hours-percentiles"))
