"""Review transforms: cool-vote filters and per-business aggregates.

Every aggregate here is a plain ``groupBy`` with a partial (map-side) stage,
so a business that receives a large share of all reviews is reduced to one
row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.grouping import nulls_last_key


def filter_cool_reviews(reviews: DataFrame, vote_column: str = "cool") -> DataFrame:
    """Keep reviews with a positive vote count; zero, negative and null are dropped."""
    return reviews.filter(F.col(vote_column) > 0)


def count_reviews_per_business(reviews: DataFrame, vote_column: str = "cool") -> DataFrame:
    """Per non-null business id, the number of reviews with a positive vote count.

    Repeated review rows count each time; ids that match no business stay in.
    """
    return (filter_cool_reviews(reviews, vote_column)
            .filter(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("cool_reviews")))


def latest_edits(reviews: DataFrame) -> DataFrame:
    """One whole row per review id: the copy that was edited last.

    Votes only grow, so the latest edit has the highest ``useful``, then the highest
    ``cool`` (null lowest), then the smallest ``business_id`` (null last).
    """
    order = F.struct(F.coalesce(-F.col("useful"), F.lit(2**62)), F.coalesce(-F.col("cool"), F.lit(2**62)),
                     nulls_last_key("business_id"))
    row = F.struct(*(name for name in reviews.columns if name != "review_id"))
    return reviews.groupBy("review_id").agg(F.min_by(row, order).alias("_row")).select(
        *(name if name == "review_id" else F.col(f"_row.{name}") for name in reviews.columns))


def sum_cool_votes(reviews: DataFrame, vote_column: str = "cool") -> DataFrame:
    """Per non-null business id, the sum of positive vote counts."""
    return (filter_cool_reviews(reviews, vote_column)
            .filter(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.sum(vote_column).cast("bigint").alias("cool_votes")))


def vote_counts(reviews: DataFrame, vote_column: str = "cool") -> DataFrame:
    """Number of reviews per non-null vote value."""
    return (reviews.filter(F.col(vote_column).isNotNull())
            .groupBy(F.col(vote_column).alias("cool"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def zero_filled_histogram(spark, counts: DataFrame, low: int = -1, high: int = 502) -> DataFrame:
    """One row per integer value in ``low..high``, with the count or 0.

    The value range is a parameter of the report, so it is a small generated
    table; the counts side is already aggregated.
    """
    values = spark.range(low, high + 1).select(F.col("id").alias("cool"))
    in_range = counts.filter(F.col("cool").between(low, high))
    return (values.join(in_range, "cool", "left")
            .select("cool", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews")))


# Reference SQL (DuckDB) over a view named ``reviews``.

COOL_REVIEWS_PER_BUSINESS_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS cool_reviews
FROM reviews WHERE cool > 0 AND business_id IS NOT NULL
GROUP BY business_id
"""

COOL_VOTES_PER_BUSINESS_SQL = """
SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_votes
FROM reviews WHERE cool > 0 AND business_id IS NOT NULL
GROUP BY business_id
"""

VOTE_HISTOGRAM_SQL = """
SELECT v.cool, CAST(count(r.cool) AS BIGINT) AS reviews
FROM range(-1, 503) AS v(cool) LEFT JOIN reviews r ON r.cool = v.cool
GROUP BY v.cool
"""

COOL_REVIEWS_SQL = "SELECT * FROM reviews WHERE cool > 0"
