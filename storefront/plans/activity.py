"""Who reviews where, and in what bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.operators.schedule import AREA, filter_known_location
from storefront.session import new_run_dir
from storefront.sources import tables

#: Buckets of a reviewer sketch as a power of two: a standard error of about 0.8 %.
SKETCH_SIZE = 14
#: Reviews further apart than this belong to different bursts.
BURST_GAP_SECONDS = 3 * 86_400


def reviewer_sketches(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (state, city, postal_code), a sketch of the people who review there.

    A repeated business id takes its smallest location. Reviews without a known location
    are left out.
    """
    places = (filter_known_location(businesses).groupBy("business_id").agg(F.min(F.struct(*AREA)).alias("place"))
              .select("business_id", "place.*"))
    located = reviews.where("business_id is not null and user_id is not null").select("business_id", "user_id").join(places, "business_id")
    return located.groupBy(*AREA).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("reviewers"))


def add_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored sketches with those of later reviews added, without reading earlier reviews again."""
    return stored.unionByName(new).groupBy(*AREA).agg(F.hll_union_agg("reviewers").alias("reviewers"))


def distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimated reviewers per postal code, city, state and overall.

    ``level`` names the level; location columns finer than it are null. Someone who reviews in
    two areas counts once in an area that holds both.
    """
    rolled = sketches.rollup(*AREA).agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("bigint").alias("reviewers"), F.grouping_id().alias("coarse"))
    level = F.when(F.col("coarse") == 0, "postal_code").when(F.col("coarse") == 1, "city").when(F.col("coarse") == 3, "state").otherwise("all")
    return rolled.where("reviewers > 0").select(level.alias("level"), *AREA, "reviewers")


def distinct_reviewers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers by area, from sketches kept in a table that later reviews can be added to."""
    path = new_run_dir(spark, "reviewer-sketches")
    sketches = reviewer_sketches(tables.businesses(spark, folder), tables.reviews(spark, folder))
    sketches.write.parquet(path)
    return distinct_reviewers(spark.read.schema(sketches.schema).parquet(path))


def find_review_bursts(reviews: DataFrame, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` reviews of a business, none more than three days after the one before.

    Rows that repeat a review are one review, with their earliest date, and cool if any of them has
    cool votes. Reviews are counted by day first: those of one day always share a run, and a
    business with a large part of all reviews has no more days than any other.

    Returns ``business_id, first_date, last_date, reviews, cool_reviews``.
    """
    once = (reviews.where("business_id is not null").groupBy("business_id", "review_id")
            .agg(F.min("date").alias("date"), F.max(F.coalesce(F.col("cool") > 0, F.lit(False))).alias("cool")))
    days = (once.groupBy("business_id", F.substring("date", 1, 10).alias("day"))
            .agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").alias("reviews"), F.count_if("cool").alias("cool_reviews")))
    in_order = Window.partitionBy("business_id").orderBy("day")
    gap = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lag("last").over(in_order)), F.to_timestamp_ntz("first"))
    runs = days.withColumn("starts", F.coalesce(gap > BURST_GAP_SECONDS, F.lit(True)).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return (runs.groupBy("business_id", "run")
            .agg(F.min("first").alias("first_date"), F.max("last").alias("last_date"),
                 F.sum("reviews").alias("reviews"), F.sum("cool_reviews").alias("cool_reviews"))
            .where(F.col("reviews") >= least).drop("run"))


def find_review_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of reviews in the folder."""
    return find_review_bursts(tables.reviews(spark, folder))


REVIEW_BURSTS_SQL = """
WITH once AS (
  SELECT business_id, review_id, min(strptime(date, '%Y-%m-%d %H:%M:%S')) AS reviewed_at, bool_or(coalesce(cool > 0, false)) AS cool
  FROM reviews WHERE business_id IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN epoch(reviewed_at) - epoch(lag(reviewed_at) OVER w) <= 259200 THEN 0 ELSE 1 END AS starts FROM once
  WINDOW w AS (PARTITION BY business_id ORDER BY reviewed_at, review_id)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY business_id ORDER BY reviewed_at, review_id) AS run FROM marked)
SELECT business_id, strftime(min(reviewed_at), '%Y-%m-%d %H:%M:%S') AS first_date, strftime(max(reviewed_at), '%Y-%m-%d %H:%M:%S') AS last_date,
       count(*) AS reviews, count(*) FILTER (cool) AS cool_reviews
FROM runs GROUP BY business_id, run HAVING count(*) >= 3
"""
