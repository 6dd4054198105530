"""The three location reports of every delivered night, each as a version of its own.

Nights are not replayed one after the other. A listing and a review's votes hold from one night
to another, so every version is parsed and joined once; it then counts for each night on
which it holds, in aggregates that are partly done before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.hours import SECONDS_PER_WEEK
from storefront.functions.percentiles import exact_percentiles
from storefront.operators.grouping import top_by_count
from storefront.operators.reviews import filter_cool_reviews
from storefront.operators.schedule import (
    AREA,
    CITY,
    filter_closed_on_day,
    filter_known_location,
    latest_close,
    report_input,
    with_week,
    with_weekly_seconds,
)
from storefront.plans.history import business_history, first_nights, stage_lines, staged_records
from storefront.plans.reports import PERCENTS
from storefront.session import new_run_dir
from storefront.sources import jsonlines, tables

REVIEW_FIELDS = [(name, kind) for name, kind in jsonlines.REVIEW_FIELDS if name in ("review_id", "business_id", "cool")]
PLACES = {"hours_percentiles": AREA, "open_late": CITY, "coolest_closed_sunday": AREA}


def _calendar(nights: list[date]) -> Column:
    return F.array(*map(F.lit, nights)).cast("array<date>")


def on_each_night(rows: DataFrame, nights: list[date]) -> DataFrame:
    """Each row once for every ``night`` from its ``valid_from`` until before its ``valid_to``, if any."""
    holds = lambda night: (night >= F.col("valid_from")) & (F.col("valid_to").isNull() | (night < F.col("valid_to")))
    return rows.select("*", F.explode(F.filter(_calendar(nights), holds)).alias("night")).drop("valid_from", "valid_to")


def hours_percentiles_by_night(history: DataFrame, nights: list[date]) -> DataFrame:
    weeks = with_weekly_seconds(report_input(history.select("valid_from", "valid_to", *AREA, "hours")))
    counts = (on_each_night(weeks.select("valid_from", "valid_to", *AREA, "open_seconds"), nights)
              .groupBy("night", *AREA, "open_seconds").agg(F.count(F.lit(1)).alias("listings")))
    found = counts.groupBy("night", *AREA).agg(
        exact_percentiles(F.col("open_seconds"), PERCENTS, F.col("listings")).alias("open"),
        exact_percentiles(SECONDS_PER_WEEK - F.col("open_seconds"), PERCENTS, F.col("listings")).alias("close"))
    return found.select("night", *AREA, *(F.col(side)[k].alias(f"{side}_p{int(p)}") for side in ("open", "close") for k, p in enumerate(PERCENTS)))


def open_late_by_night(history: DataFrame, nights: list[date], cutoff_minute: int = 21 * 60) -> DataFrame:
    week = with_week(report_input(history.select("valid_from", "valid_to", *AREA, "hours")))
    late = week.select("valid_from", "valid_to", *CITY, latest_close(week).alias("close")).where(F.col("close") > cutoff_minute)
    return on_each_night(late, nights).groupBy("night", *CITY).agg(F.count(F.lit(1)).alias("count"))


def cool_reviews_over_time(reviews: DataFrame, nights_of_files: DataFrame) -> DataFrame:
    """``cool_reviews`` per business from ``valid_from`` until before ``valid_to``.

    Of the lines with one ``review_id``, the one in the file that came last counts, then the one with the largest ``line_id``.
    """
    line = F.max_by(F.struct("business_id", "cool"), "line_id").alias("line")
    current = reviews.where("review_id is not null").join(nights_of_files, "file_name").groupBy("review_id", "night").agg(line)
    current = current.select("night", F.lead("night").over(Window.partitionBy("review_id").orderBy("night")).alias("until"), "line.*")
    ends = F.array(F.struct("night", F.lit(1).alias("by")), F.struct(F.col("until").alias("night"), F.lit(-1).alias("by")))
    moves = (filter_cool_reviews(current).where("business_id is not null").select("business_id", F.inline(ends)).where("night is not null")
             .groupBy("business_id", "night").agg(F.sum("by").alias("by")).where("by != 0"))
    by_night = Window.partitionBy("business_id").orderBy("night")
    return moves.select("business_id", F.sum("by").over(by_night).alias("cool_reviews"), F.col("night").alias("valid_from"), F.lead("night").over(by_night).alias("valid_to"))


def coolest_by_night(history: DataFrame, counts: DataFrame, nights: list[date], day: str = "Sunday") -> DataFrame:
    """Per night and area, the business closed on ``day`` with the largest count; a count of 0 can win."""
    candidates = filter_known_location(filter_closed_on_day(history, day)).select("business_id", *AREA, "valid_from", "valid_to")
    later = counts.select("business_id", "cool_reviews", F.col("valid_from").alias("since"), F.col("valid_to").alias("until"))
    # Both hold from the later start to the earlier end, which `least` finds as it skips nulls.
    reviewed = (candidates.join(later, "business_id").withColumns({"valid_from": F.greatest("valid_from", "since"), "valid_to": F.least("valid_to", "until")})
                .drop("since", "until"))
    # Every candidate also stands with no reviews, which only counts where none of its area has any.
    standing = candidates.withColumn("cool_reviews", F.lit(0).cast("bigint")).unionByName(reviewed)
    return top_by_count(on_each_night(standing, nights), ("night", *AREA), "cool_reviews")


def changes(report: DataFrame, place: tuple[str, ...], nights: list[date]) -> DataFrame:
    """Per night the report's ``rows`` and how many ``appeared``, ``vanished`` and ``changed`` since the night before."""
    number = F.array_position(_calendar(nights), F.col("night"))
    values = F.struct(*(name for name in report.columns if name not in (*place, "night")))
    by_place = Window.partitionBy(*place).orderBy("number")
    rows = report.select(*place, number.alias("number"), values.alias("now")).select(
        "number", "now", *(F.coalesce(side("number").over(by_place), F.lit(-1)).alias(name) for side, name in ((F.lag, "before"), (F.lead, "after"))),
        F.lag("now").over(by_place).alias("old"))
    stayed, one = F.col("before") == F.col("number") - 1, F.lit(1)
    tonight = F.struct("number", one.alias("rows"), (~stayed).cast("int").alias("appeared"), F.lit(0).alias("vanished"),
                       (stayed & ~F.col("old").eqNullSafe(F.col("now"))).cast("int").alias("changed"))
    gone = F.struct((F.col("number") + 1).alias("number"), F.lit(0).alias("rows"), F.lit(0).alias("appeared"),
                    (F.col("after") != F.col("number") + 1).cast("int").alias("vanished"), F.lit(0).alias("changed"))
    sums = (F.sum(name).alias(name) for name in ("rows", "appeared", "vanished", "changed"))
    return (rows.select(F.inline(F.array(tonight, gone))).where(F.col("number") <= len(nights)).groupBy("number").agg(*sums)
            .select(F.get(_calendar(nights), (F.col("number") - 1).cast("int")).alias("night"), "rows", "appeared", "vanished", "changed"))


def replay_reports(lines: DataFrame, output: str) -> DataFrame:
    """Write the reports of all nights in ``lines`` to the new folder ``output``; returns what changed each night.

    ``output`` gets a folder for each report with one ``night=...`` folder for each night, the business history, and the
    decoded deliveries with rejected lines apart. As a replay has a folder of its own, it never doubles or half
    replaces earlier reports. Returns one row per night and report: ``night, report, rows, appeared, vanished, changed``.
    """
    spark = lines.sparkSession
    nights = [row.delivery_date for row in lines.select("delivery_date").distinct().orderBy("delivery_date").collect()]
    history = business_history(lines, f"{output}/businesses")
    stage_lines(lines, "review", f"{output}/reviews", tuple(name for name, _ in REVIEW_FIELDS))
    counts = cool_reviews_over_time(staged_records(spark, f"{output}/reviews", REVIEW_FIELDS), first_nights(lines, "review"))
    found = {"hours_percentiles": hours_percentiles_by_night(history, nights), "open_late": open_late_by_night(history, nights),
             "coolest_closed_sunday": coolest_by_night(history, counts, nights)}
    log = spark.createDataFrame([(night, name) for night in nights for name in found], "night date, report string")
    changed = None
    for name, report in found.items():
        report.hint("rebalance", F.col("night")).write.partitionBy("night").parquet(f"{output}/{name}")
        stored = spark.read.schema(report.schema).parquet(f"{output}/{name}")
        one = changes(stored, PLACES[name], nights).withColumn("report", F.lit(name))
        changed = one if changed is None else changed.unionByName(one)
    numbers = (F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("rows", "appeared", "vanished", "changed"))
    return log.join(changed, ["night", "report"], "left").select("night", "report", *numbers)


def replay_nightly_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the reports from night to night over the folder's delivered lines."""
    return replay_reports(tables.delivered_lines(spark, folder), new_run_dir(spark, "replayed-reports"))
