"""Data-profiling jobs over the snapshots.

These answer questions a data team asks before trusting the reports: which
businesses never list a day, how cool votes are distributed, which reviews
point at unknown businesses, which business ids repeat, and how many opening
spans silently fail to parse. Each is a distributed aggregate; the only
limits are the ones that are the point of the profile (a few example ids, the
first nonzero review).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.hours import DAYS
from storefront.operators.grouping import nulls_last_key
from storefront.operators.reviews import vote_counts, zero_filled_histogram
from storefront.operators.schedule import filter_has_hours, with_week

BUSINESS_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code",
                    "latitude", "longitude", "stars", "review_count", "is_open",
                    "attributes", "categories", "hours")


def profile_missing_day(businesses: DataFrame, day: str = "Sunday", examples: int = 4) -> DataFrame:
    """Businesses with hours whose map has no ``day`` key at all, with example ids.

    ``missing`` counts qualifying rows (repeats each time); one output row per
    example id, the ``examples`` smallest distinct ids. An explicit null under
    the key does not qualify, and other spellings are other keys.
    """
    qualifying = filter_has_hours(businesses).filter(~F.map_contains_key("hours", F.lit(day)))
    total = qualifying.agg(F.count(F.lit(1)).cast("bigint").alias("missing"))
    first_ids = qualifying.select("business_id").distinct().orderBy("business_id").limit(examples)
    return first_ids.select("business_id", total.scalar().alias("missing"))


def sample_nonzero_votes(reviews: DataFrame, n: int = 1) -> DataFrame:
    """The first ``n`` reviews by review id with a nonzero cool count (negatives qualify)."""
    return reviews.filter(F.col("cool").isNotNull() & (F.col("cool") != 0)).orderBy("review_id").limit(n)


def vote_histogram(spark: SparkSession, reviews: DataFrame, low: int = -1, high: int = 502) -> DataFrame:
    """Number of reviews per cool value in ``low..high``, zero-filled."""
    return zero_filled_histogram(spark, vote_counts(reviews), low, high)


def profile_orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review counts per non-null business id that no business row carries.

    Reviews are aggregated per id first, so the anti join compares one row per
    reviewed id with the distinct business ids.
    """
    per_id = (reviews.filter(F.col("business_id").isNotNull())
              .groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("reviews"),
                   F.count_if(F.col("cool") > 0).alias("cool_reviews")))
    known = businesses.select("business_id").filter(F.col("business_id").isNotNull()).distinct()
    return (per_id.join(known, "business_id", "left_anti")
            .select("business_id", F.col("reviews").cast("bigint"), F.col("cool_reviews").cast("bigint")))


def _version_key(df: DataFrame) -> list:
    """Columns identifying a row's content; maps are compared as sorted entries."""
    key = []
    for name in BUSINESS_COLUMNS:
        if name in ("attributes", "hours"):
            key.append(F.array_sort(F.map_entries(F.col(name))).alias(name))
        else:
            key.append(F.col(name))
    return key


def profile_duplicate_business_ids(businesses: DataFrame) -> DataFrame:
    """Business ids on two or more rows: number of copies and of distinct versions.

    Two rows are one version when every column is equal, nulls equal to nulls
    and maps equal as sets of entries. Repeated ids are found by counting ids
    alone (only ids cross the shuffle); only their rows are then grouped by
    content, first per (id, content) -- exact copies collapse map-side -- and
    then per id.
    """
    repeated = (businesses.groupBy("business_id").agg(F.count(F.lit(1)).alias("_copies"))
                .filter(F.col("_copies") >= 2).select("business_id"))
    candidates = businesses.join(repeated, "business_id", "left_semi")
    versions = (candidates.select(*_version_key(candidates))
                .groupBy(*BUSINESS_COLUMNS)
                .agg(F.count(F.lit(1)).alias("n")))
    per_id = versions.groupBy("business_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"))
    return per_id.filter(F.col("copies") >= 2)


def profile_hours_parse_failures(businesses: DataFrame) -> DataFrame:
    """Per day, listed spans (non-null under the exact key) and how many fail to parse."""
    rows = filter_has_hours(businesses).select("hours")
    parsed = with_week(rows)
    aggs = []
    for day in DAYS:
        listed = F.col("hours").getItem(day).isNotNull()
        unparsed = listed & F.col(f"{day.lower()}_open").isNull()
        aggs += [F.count_if(listed).alias(f"{day}_listed"),
                 F.count_if(unparsed).alias(f"{day}_unparsed")]
    counts = parsed.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(day).alias("day"),
                                 F.col(f"{day}_listed").cast("bigint").alias("listed"),
                                 F.col(f"{day}_unparsed").cast("bigint").alias("unparsed"))
                        for day in DAYS])
    return counts.select(F.inline(stacked))


def dedupe_business_ids(businesses: DataFrame) -> DataFrame:
    """One row per business id, keeping a copy with the smallest location.

    Location order is (state, city, postal_code), binary, nulls last; the
    choice among copies at the same location is arbitrary. ``copies`` is the
    number of rows with that id. One aggregate with a map-side stage.
    """
    order = nulls_last_key("state", "city", "postal_code")
    picked = F.min_by(F.struct("state", "city", "postal_code", "is_open", "hours"), order)
    return (businesses.groupBy("business_id")
            .agg(picked.alias("_row"), F.count(F.lit(1)).cast("bigint").alias("copies"))
            .select("business_id", "_row.state", "_row.city", "_row.postal_code",
                    "_row.is_open", "_row.hours", "copies"))


REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                  "text", "date")


def profile_review_redeliveries(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once: copies, distinct versions, and the
    spread of their cool votes.

    Re-delivered edits raise votes; the counting reports count every copy, so
    this shows how much of a business's count comes from repeats. Repeated ids
    are found first by counting ids alone (a partial aggregate: only ids cross
    the shuffle); only the rows of those ids -- a small share -- are then
    grouped by their full content, so review texts are never shuffled for the
    ids that occur once. The semi join is planned at run time: broadcast when
    the repeated ids are few, sort-merge otherwise.
    """
    repeated = (reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("_copies"))
                .filter(F.col("_copies") >= 2).select("review_id"))
    candidates = reviews.join(repeated, "review_id", "left_semi")
    versions = (candidates.groupBy(*REVIEW_COLUMNS)
                .agg(F.count(F.lit(1)).alias("n")))
    per_id = versions.groupBy("review_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("cool").alias("min_cool"),
        F.max("cool").alias("max_cool"))
    return per_id.filter(F.col("copies") >= 2)


# Reference SQL (DuckDB) over views named after the tables.

MISSING_DAY_EXAMPLES_SQL = """
WITH q AS (SELECT business_id FROM businesses
           WHERE hours IS NOT NULL AND NOT map_contains(hours, 'Sunday'))
SELECT business_id, (SELECT CAST(count(*) AS BIGINT) FROM q) AS missing
FROM (SELECT DISTINCT business_id FROM q ORDER BY business_id LIMIT 4)
"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE cool > 0) AS BIGINT) AS cool_reviews
FROM reviews
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id
"""

DUPLICATE_BUSINESS_IDS_SQL = """
WITH v AS (
  SELECT DISTINCT business_id, name, address, city, state, postal_code, latitude, longitude,
         stars, review_count, is_open, list_sort(map_entries(attributes)) AS attributes,
         categories, list_sort(map_entries(hours)) AS hours
  FROM businesses
),
c AS (SELECT business_id, count(*) AS copies FROM businesses GROUP BY business_id HAVING count(*) >= 2)
SELECT c.business_id, CAST(c.copies AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM v WHERE v.business_id = c.business_id) AS BIGINT) AS versions
FROM c
"""

HOURS_PARSE_FAILURES_SQL = r"""
SELECT day,
       CAST(count(hours[day]) AS BIGINT) AS listed,
       CAST(count(hours[day]) FILTER (WHERE (
            TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 1) AS INTEGER) BETWEEN 0 AND 23
        AND TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 2) AS INTEGER) BETWEEN 0 AND 59
        AND TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 3) AS INTEGER) BETWEEN 0 AND 23
        AND TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 4) AS INTEGER) BETWEEN 0 AND 59
       ) IS NOT TRUE) AS BIGINT) AS unparsed
FROM (SELECT * FROM businesses WHERE hours IS NOT NULL)
CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'),
                   ('Friday'), ('Saturday'), ('Sunday')) AS d(day)
GROUP BY day
"""


def profile_location_spellings(businesses: DataFrame) -> DataFrame:
    """Cities spelled more than one way: the raw (state, city) spellings that
    collapse to the same location once case and surrounding spaces are ignored.

    The reports compare locations exactly, so every extra spelling splits a
    city's rows; this profile lists those splits with the number of business
    rows under each spelling. Rows are counted per raw spelling first (a
    partial aggregate), and the spellings per folded location are then counted
    over those few aggregated rows, so a city holding a large share of the
    businesses is never gathered into one task.
    """
    located = businesses.filter(F.col("state").isNotNull() & F.col("city").isNotNull())
    per_spelling = (located.groupBy("state", "city")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("businesses"))
                    .select(F.upper(F.trim(F.col("state"))).alias("folded_state"),
                            F.lower(F.trim(F.col("city"))).alias("folded_city"),
                            "state", "city", "businesses"))
    spellings = (per_spelling.groupBy("folded_state", "folded_city")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"))
                 .filter(F.col("spellings") > 1))
    return (per_spelling.join(spellings, ["folded_state", "folded_city"])
            .select("folded_state", "folded_city", "state", "city", "businesses", "spellings"))


LOCATION_SPELLINGS_SQL = """
WITH s AS (
  SELECT upper(trim(state)) AS folded_state, lower(trim(city)) AS folded_city, state, city,
         CAST(count(*) AS BIGINT) AS businesses
  FROM businesses WHERE state IS NOT NULL AND city IS NOT NULL
  GROUP BY state, city
)
SELECT folded_state, folded_city, state, city, businesses, spellings
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY folded_state, folded_city) AS BIGINT) AS spellings FROM s)
WHERE spellings > 1
"""

REVIEW_REDELIVERIES_SQL = """
WITH v AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, count(*) AS n
  FROM reviews GROUP BY ALL
)
SELECT review_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       min(cool) AS min_cool, max(cool) AS max_cool
FROM v GROUP BY review_id HAVING sum(n) >= 2
"""
