"""The location reports.

* ``report_hours_percentiles`` -- median and 95th percentile of weekly open
  and closed seconds per (state, city, postal_code).
* ``report_open_late`` -- businesses open past 21:00 on any day, per (state, city).
* ``report_coolest_closed_sunday`` -- per (state, city, postal_code), the
  business without Sunday hours that has the most reviews with positive cool
  votes.

plus their variants (only businesses still open, several cutoffs, vote sums,
clock-time and approximate percentiles).

Report inputs are businesses rows with non-null hours (an empty map counts)
and a full, non-null location. Locations are compared exactly: no trimming,
case or Unicode folding. Repeated business rows count each time in the hours
reports and once in the review report.

Plan shapes (all checked with ``explain``):

* hours percentiles: scan -> project -> partial ``ObjectHashAggregate`` ->
  one exchange on the location -> final aggregate. Closed-time percentiles
  are their own aggregate (``close_p95`` is ``604800 - open_p5``).
* open late: scan -> filter -> partial count -> exchange -> final count.
* coolest: reviews are counted per business before the join (partial
  aggregate), candidates are reduced to one row per business id the same way;
  both sides arrive hash-partitioned on ``business_id``, so the left join adds
  no exchange. The winner per area is one more partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.percentiles import approx_percentiles, exact_percentiles
from storefront.operators.grouping import top_by_count
from storefront.operators.reviews import count_reviews_per_business, latest_edits, sum_cool_votes
from storefront.functions.hours import DAYS, day_span, open_minutes, span_numbers
from storefront.operators.schedule import (
    AREA,
    CITY,
    filter_active,
    filter_closed_on_day,
    filter_known_location,
    latest_close,
    parsed_clock_times,
    report_input,
    with_span_minutes,
    with_week,
    with_weekly_seconds,
)

PERCENTS = (50.0, 95.0)
LATE_CUTOFFS = (20 * 60, 21 * 60, 22 * 60, 23 * 60)


def _percentile_columns(open_col: str, close_col: str, exact: bool, accuracy: int) -> list:
    if exact:
        o = exact_percentiles(F.col(open_col), PERCENTS)
        c = exact_percentiles(F.col(close_col), PERCENTS)
    else:
        o = approx_percentiles(F.col(open_col), PERCENTS, accuracy)
        c = approx_percentiles(F.col(close_col), PERCENTS, accuracy)
    return [o.alias("_open"), c.alias("_close")]


def _spread_percentiles(df: DataFrame) -> DataFrame:
    return df.select(
        *AREA,
        F.col("_open")[0].cast("bigint").alias("open_p50"),
        F.col("_open")[1].cast("bigint").alias("open_p95"),
        F.col("_close")[0].cast("bigint").alias("close_p50"),
        F.col("_close")[1].cast("bigint").alias("close_p95"),
    )


def report_hours_percentiles(businesses: DataFrame, active_only: bool = False,
                             exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """p50 and p95 of weekly open and closed seconds per (state, city, postal_code)."""
    rows = with_weekly_seconds(report_input(businesses, active_only))
    agg = rows.groupBy(*AREA).agg(*_percentile_columns("open_seconds", "closed_seconds", exact, accuracy))
    return _spread_percentiles(agg)


def approx_hours_percentiles(businesses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Weekly open and closed seconds percentiles with rank error ``n / accuracy``."""
    return report_hours_percentiles(businesses, exact=False, accuracy=accuracy)


def clock_time_percentiles(businesses: DataFrame, exact: bool = True,
                           accuracy: int = 10000) -> DataFrame:
    """p50 and p95 of opening and closing clock seconds over parsed business-days.

    Closing times at or past midnight get 24 hours added so they sort last.
    """
    days = parsed_clock_times(report_input(businesses))
    agg = days.groupBy(*AREA).agg(
        *_percentile_columns("open_clock_seconds", "close_clock_seconds", exact, accuracy))
    return _spread_percentiles(agg)


def approx_clock_time_percentiles(businesses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Clock-time percentiles with rank error ``n / accuracy``."""
    return clock_time_percentiles(businesses, exact=False, accuracy=accuracy)


def report_open_late(businesses: DataFrame, cutoff_minute: int = 21 * 60,
                     active_only: bool = False) -> DataFrame:
    """Number of businesses open past the cutoff on any day, per (state, city).

    The late test is a conditional count inside the aggregate rather than a
    filter in front of it: a filter would be pushed below the projection that
    parses the seven spans and duplicate that parsing in the generated code.
    Cities without a late business are dropped after the aggregate.
    """
    week = with_week(report_input(businesses, active_only))
    counts = (week.select(*CITY, latest_close(week).alias("_close"))
              .groupBy(*CITY)
              .agg(F.count_if(F.col("_close") > cutoff_minute).cast("bigint").alias("count")))
    return counts.filter(F.col("count") > 0)


def format_cutoff(minute: int) -> str:
    return f"{minute // 60:02d}:{minute % 60:02d}"


def report_open_late_cutoffs(businesses: DataFrame,
                             cutoffs: tuple[int, ...] = LATE_CUTOFFS) -> DataFrame:
    """Businesses open past each cutoff on any day, per (cutoff, state, city).

    One aggregate counts every cutoff at once (a conditional count each), and
    the per-cutoff columns are then unpivoted; rows with a zero count are
    dropped, so every listed (cutoff, state, city) has a late business.
    """
    week = with_week(report_input(businesses))
    close = latest_close(week).alias("_close")
    counts = (week.select(*CITY, close)
              .groupBy(*CITY)
              .agg(*[F.count_if(F.col("_close") > k).alias(f"late_{k}") for k in cutoffs]))
    stacked = counts.select(
        *CITY,
        F.inline(F.array(*[F.struct(F.lit(format_cutoff(k)).alias("cutoff"),
                                    F.col(f"late_{k}").alias("count")) for k in cutoffs])))
    return (stacked.filter(F.col("count") > 0)
            .select("cutoff", *CITY, F.col("count").cast("bigint").alias("count")))


def closed_on_day_candidates(businesses: DataFrame, day: str = "Sunday",
                             active_only: bool = False) -> DataFrame:
    """One candidate per business id: hours present, no span for ``day``, full location.

    A business id listed more than once keeps its smallest location.
    """
    rows = filter_known_location(filter_closed_on_day(businesses, day))
    if active_only:
        rows = filter_active(rows)
    smallest = F.min(F.struct(*[F.col(k) for k in AREA])).alias("_area")
    return (rows.groupBy("business_id").agg(smallest)
            .select("business_id", *[F.col(f"_area.{k}").alias(k) for k in AREA]))


def join_review_counts(candidates: DataFrame, per_business: DataFrame,
                       measure: str = "cool_reviews") -> DataFrame:
    """Left join of one-row-per-id candidates to per-business measures.

    A candidate without reviews gets 0; measures of ids that are not
    candidates are dropped.
    """
    return (candidates.join(per_business, "business_id", "left")
            .withColumn(measure, F.coalesce(F.col(measure), F.lit(0)).cast("bigint")))


def coolest(candidates: DataFrame, per_business: DataFrame, measure: str = "cool_reviews") -> DataFrame:
    """Per area, the candidate with the largest measure; ties go to the smallest id."""
    scored = join_review_counts(candidates, per_business, measure)
    return top_by_count(scored, AREA, measure).select(*AREA, "business_id", measure)


def scored_candidates(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every Sunday-closed candidate with its number of positively voted reviews."""
    candidates = closed_on_day_candidates(businesses)
    return join_review_counts(candidates, count_reviews_per_business(reviews)).select(
        "business_id", *AREA, "cool_reviews")


def duration_percentiles(rows: DataFrame, value: str, keys: tuple[str, ...] = AREA,
                         percents: tuple[float, ...] = PERCENTS) -> DataFrame:
    """Exact, truncated percentiles of ``value`` per ``keys``: columns ``p<percent>``."""
    agg = rows.groupBy(*keys).agg(exact_percentiles(F.col(value), percents).alias("_p"))
    return agg.select(*keys, *[F.col("_p")[i].cast("bigint").alias(f"p{int(p)}")
                               for i, p in enumerate(percents)])


def weekly_open_percentiles(businesses: DataFrame) -> DataFrame:
    """p50 and p95 of weekly open seconds per area (one measure of the hours report)."""
    return duration_percentiles(with_weekly_seconds(report_input(businesses)), "open_seconds")


def count_by(rows: DataFrame, keys: tuple[str, ...] = CITY) -> DataFrame:
    """Rows per key; keys without rows produce no output row."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def businesses_per_city(businesses: DataFrame) -> DataFrame:
    """Report-input businesses (hours and a full location) per (state, city)."""
    return count_by(report_input(businesses))


def open_past_businesses(businesses: DataFrame, cutoff_minute: int = 21 * 60) -> DataFrame:
    """Id and location of every report-input business open past the cutoff on any day."""
    week = with_week(report_input(businesses).select("business_id", *AREA, "hours"))
    flagged = week.select("business_id", *AREA, latest_close(week).alias("_close"))
    return flagged.filter(F.col("_close") > cutoff_minute).select("business_id", *AREA)


def report_coolest_closed_sunday(businesses: DataFrame, reviews: DataFrame,
                                 active_only: bool = False, day: str = "Sunday") -> DataFrame:
    """Per area, the business closed on ``day`` with the most positively voted reviews.

    Reviews of unknown businesses are ignored; a count of 0 can win; ties go
    to the smallest business id.
    """
    candidates = closed_on_day_candidates(businesses, day, active_only)
    return coolest(candidates, count_reviews_per_business(reviews), "cool_reviews")


def report_coolest_closed_sunday_latest_edit(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """The coolest Sunday-closed business per area, each review counted once by its latest edit.

    A review is delivered again when it is edited, which makes the plain report count it twice.
    """
    current = latest_edits(reviews.select("review_id", "business_id", "useful", "cool"))
    return coolest(closed_on_day_candidates(businesses), count_reviews_per_business(current))


def report_coolest_by_vote_sum(businesses: DataFrame, reviews: DataFrame,
                               day: str = "Sunday") -> DataFrame:
    """Per area, the business closed on ``day`` with the largest sum of positive cool votes."""
    candidates = closed_on_day_candidates(businesses, day)
    return coolest(candidates, sum_cool_votes(reviews), "cool_votes")


def open_hours_by_weekday(businesses: DataFrame) -> DataFrame:
    """Per (state, city) and weekday: report-input businesses, how many list a
    parseable span that day, their share, and the median open seconds of those.

    The seven days become rows with a narrow ``inline`` (no shuffle); the
    aggregate then has a partial stage, and the median keeps one counter per
    distinct daily duration (at most 1,441), whatever the city's size.
    """
    rows = report_input(businesses)
    days = rows.select(*CITY, F.inline(F.array(*[
        F.struct(F.lit(d).alias("day"), day_span("hours", d).alias("_span")) for d in DAYS])))
    numbered = days.select(*CITY, "day", span_numbers(F.col("_span")).alias("_n"))
    parsed = with_span_minutes(numbered, {"span": "_n"}, [*CITY, "day"], {"span": ("o", "c")})
    seconds = (open_minutes(F.col("o"), F.col("c")) * 60).cast("bigint")
    agg = (parsed.select(*CITY, "day", F.col("o").isNotNull().alias("_open"), seconds.alias("_s"))
           .groupBy(*CITY, "day")
           .agg(F.count(F.lit(1)).cast("bigint").alias("businesses"),
                F.count_if("_open").cast("bigint").alias("open_businesses"),
                F.percentile(F.when(F.col("_open"), F.col("_s")), F.lit(0.5)).alias("_median")))
    return agg.select(*CITY, "day", "businesses", "open_businesses",
                      (F.col("open_businesses") / F.col("businesses")).alias("open_share"),
                      F.floor(F.round("_median", 6)).cast("bigint").alias("median_open_seconds"))


def business_locations(businesses: DataFrame) -> DataFrame:
    """One (state, city) per business id: the smallest among its rows with both set."""
    located = businesses.filter(F.col("state").isNotNull() & F.col("city").isNotNull())
    smallest = F.min(F.struct(F.col("state"), F.col("city"))).alias("_loc")
    return (located.groupBy("business_id").agg(smallest)
            .select("business_id", F.col("_loc.state").alias("state"), F.col("_loc.city").alias("city")))


def report_review_activity_by_month(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and positively voted reviews per (state, city) and review month.

    Shows whether the coolest-business ranking rests on old or recent reviews.
    Reviews are first reduced to one row per (business, month) -- a partial
    aggregate that collapses even a business holding a large share of all
    reviews -- and only that is joined to the one-row-per-business locations.
    Reviews of unknown businesses are left out; the month is ``yyyy-MM`` of the
    review date.
    """
    per_business = (reviews.filter(F.col("business_id").isNotNull())
                    .groupBy("business_id", F.substring("date", 1, 7).alias("month"))
                    .agg(F.count(F.lit(1)).alias("_reviews"),
                         F.count_if(F.col("cool") > 0).alias("_cool")))
    located = per_business.join(business_locations(businesses), "business_id")
    return (located.groupBy("state", "city", "month")
            .agg(F.sum("_reviews").cast("bigint").alias("reviews"),
                 F.sum("_cool").cast("bigint").alias("cool_reviews")))


# Reference SQL (DuckDB) for the reports, over views named after the tables.
# Rows are expanded to one row per (business row, day) and parsed there, an
# independent formulation of the unrolled Spark expressions.

PARSED_DAYS_SQL = r"""
base AS (
  SELECT row_number() OVER () AS rid, *
  FROM businesses
  WHERE hours IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
),
spans AS (
  SELECT rid, state, city, postal_code, is_open, day, hours[day] AS span,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 1) AS INTEGER) AS oh,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 2) AS INTEGER) AS om,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 3) AS INTEGER) AS ch,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 4) AS INTEGER) AS cm
  FROM base CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'),
                               ('Friday'), ('Saturday'), ('Sunday')) AS d(day)
),
days AS (
  SELECT rid, state, city, postal_code, is_open, day,
         CASE WHEN oh BETWEEN 0 AND 23 AND om BETWEEN 0 AND 59 AND ch BETWEEN 0 AND 23 AND cm BETWEEN 0 AND 59
              THEN oh * 60 + om END AS o,
         CASE WHEN oh BETWEEN 0 AND 23 AND om BETWEEN 0 AND 59 AND ch BETWEEN 0 AND 23 AND cm BETWEEN 0 AND 59
              THEN ch * 60 + cm END AS c
  FROM spans
)
"""

WEEKLY_PERCENTILES_BY_AREA_SQL = "WITH " + PARSED_DAYS_SQL + r""",
weekly AS (
  SELECT rid, state, city, postal_code, is_open,
         60 * sum(CASE WHEN o IS NULL THEN 0 WHEN c = 0 OR c < o THEN c + 1440 - o ELSE c - o END) AS w
  FROM days GROUP BY rid, state, city, postal_code, is_open
)
SELECT state, city, postal_code,
       CAST(floor(round(quantile_cont(w, 0.5), 6)) AS BIGINT) AS open_p50,
       CAST(floor(round(quantile_cont(w, 0.95), 6)) AS BIGINT) AS open_p95,
       CAST(floor(round(quantile_cont(604800 - w, 0.5), 6)) AS BIGINT) AS close_p50,
       CAST(floor(round(quantile_cont(604800 - w, 0.95), 6)) AS BIGINT) AS close_p95
FROM weekly {where}
GROUP BY state, city, postal_code
"""

CLOCK_PERCENTILES_BY_AREA_SQL = "WITH " + PARSED_DAYS_SQL + r"""
SELECT state, city, postal_code,
       CAST(floor(round(quantile_cont(60 * o, 0.5), 6)) AS BIGINT) AS open_p50,
       CAST(floor(round(quantile_cont(60 * o, 0.95), 6)) AS BIGINT) AS open_p95,
       CAST(floor(round(quantile_cont(60 * CASE WHEN c = 0 OR c < o THEN c + 1440 ELSE c END, 0.5), 6)) AS BIGINT) AS close_p50,
       CAST(floor(round(quantile_cont(60 * CASE WHEN c = 0 OR c < o THEN c + 1440 ELSE c END, 0.95), 6)) AS BIGINT) AS close_p95
FROM days WHERE o IS NOT NULL
GROUP BY state, city, postal_code
"""

LATE_ROWS_SQL = "WITH " + PARSED_DAYS_SQL + r""",
late AS (
  SELECT rid, state, city, is_open,
         max(CASE WHEN o IS NULL THEN NULL WHEN c = 0 OR c < o THEN 1440 ELSE c END) AS close_at
  FROM days GROUP BY rid, state, city, is_open
)
"""

OPEN_LATE_BY_CITY_SQL = LATE_ROWS_SQL + r"""
SELECT state, city, CAST(count(*) AS BIGINT) AS count
FROM late WHERE close_at > 1260 {where}
GROUP BY state, city
"""

OPEN_LATE_BY_CUTOFF_SQL = LATE_ROWS_SQL + r"""
SELECT printf('%02d:%02d', k // 60, k % 60) AS cutoff, state, city, CAST(count(*) AS BIGINT) AS count
FROM late CROSS JOIN (VALUES (1200), (1260), (1320), (1380)) AS t(k)
WHERE close_at > k
GROUP BY k, state, city
"""

COOLEST_CLOSED_SUNDAY_SQL = r"""
WITH cand AS (
  SELECT business_id, state, city, postal_code,
         row_number() OVER (PARTITION BY business_id ORDER BY state, city, postal_code) AS rn
  FROM businesses
  WHERE hours IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
    AND hours['Sunday'] IS NULL {where}
),
per_business AS (
  SELECT business_id, {measure} AS score
  FROM reviews WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
),
scored AS (
  SELECT c.state, c.city, c.postal_code, c.business_id, COALESCE(p.score, 0) AS score
  FROM cand c LEFT JOIN per_business p ON c.business_id = p.business_id
  WHERE c.rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, city, postal_code
                               ORDER BY score DESC, business_id) AS pos
  FROM scored
)
SELECT state, city, postal_code, business_id, CAST(score AS BIGINT) AS {name}
FROM ranked WHERE pos = 1
"""


def weekly_percentiles_sql(active_only: bool = False) -> str:
    return WEEKLY_PERCENTILES_BY_AREA_SQL.format(where="WHERE is_open = 1" if active_only else "")


def open_late_sql(active_only: bool = False) -> str:
    return OPEN_LATE_BY_CITY_SQL.format(where="AND is_open = 1" if active_only else "")


def coolest_sql(active_only: bool = False, by_sum: bool = False) -> str:
    return COOLEST_CLOSED_SUNDAY_SQL.format(
        where="AND is_open = 1" if active_only else "",
        measure="sum(cool)" if by_sum else "count(*)",
        name="cool_votes" if by_sum else "cool_reviews")


COOLEST_BY_LATEST_EDIT_SQL = """
WITH edits AS (
  SELECT business_id, cool,
         row_number() OVER (PARTITION BY review_id ORDER BY useful DESC, cool DESC NULLS LAST, business_id NULLS LAST) AS rn
  FROM reviews
),
candidates AS (
  SELECT business_id, min((state, city, postal_code)) AS area
  FROM businesses
  WHERE hours IS NOT NULL AND hours['Sunday'] IS NULL
    AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
  GROUP BY business_id
),
scored AS (
  SELECT c.area, c.business_id, count(e.business_id) AS n
  FROM candidates c LEFT JOIN edits e ON e.business_id = c.business_id AND e.rn = 1 AND e.cool > 0
  GROUP BY ALL
)
SELECT area[1] AS state, area[2] AS city, area[3] AS postal_code, business_id, CAST(n AS BIGINT) AS cool_reviews
FROM scored QUALIFY row_number() OVER (PARTITION BY area ORDER BY n DESC, business_id) = 1
"""

REVIEW_ACTIVITY_BY_MONTH_SQL = """
WITH loc AS (
  SELECT business_id, state, city,
         row_number() OVER (PARTITION BY business_id ORDER BY state, city) AS rn
  FROM businesses WHERE state IS NOT NULL AND city IS NOT NULL
)
SELECT l.state, l.city, substr(r.date, 1, 7) AS month,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE r.cool > 0) AS BIGINT) AS cool_reviews
FROM reviews r JOIN loc l ON r.business_id = l.business_id AND l.rn = 1
GROUP BY l.state, l.city, substr(r.date, 1, 7)
"""


OPEN_PAST_BUSINESSES_SQL = "WITH " + PARSED_DAYS_SQL + r""",
late AS (
  SELECT rid, max(CASE WHEN o IS NULL THEN NULL WHEN c = 0 OR c < o THEN 1440 ELSE c END) AS close_at
  FROM days GROUP BY rid
)
SELECT b.business_id, b.state, b.city, b.postal_code
FROM base b JOIN late l ON b.rid = l.rid
WHERE l.close_at > 1260
"""

WEEKLY_OPEN_PERCENTILES_SQL = "WITH " + PARSED_DAYS_SQL + r""",
weekly AS (
  SELECT rid, state, city, postal_code,
         60 * sum(CASE WHEN o IS NULL THEN 0 WHEN c = 0 OR c < o THEN c + 1440 - o ELSE c - o END) AS w
  FROM days GROUP BY rid, state, city, postal_code
)
SELECT state, city, postal_code,
       CAST(floor(round(quantile_cont(w, 0.5), 6)) AS BIGINT) AS p50,
       CAST(floor(round(quantile_cont(w, 0.95), 6)) AS BIGINT) AS p95
FROM weekly GROUP BY state, city, postal_code
"""

BUSINESSES_PER_CITY_SQL = """
SELECT state, city, CAST(count(*) AS BIGINT) AS count
FROM businesses
WHERE hours IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
GROUP BY state, city
"""

SCORED_CANDIDATES_SQL = """
WITH cand AS (
  SELECT business_id, state, city, postal_code,
         row_number() OVER (PARTITION BY business_id ORDER BY state, city, postal_code) AS rn
  FROM businesses
  WHERE hours IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
    AND hours['Sunday'] IS NULL
),
per_business AS (
  SELECT business_id, count(*) AS n FROM reviews
  WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
)
SELECT c.business_id, c.state, c.city, c.postal_code, CAST(COALESCE(p.n, 0) AS BIGINT) AS cool_reviews
FROM cand c LEFT JOIN per_business p ON c.business_id = p.business_id
WHERE c.rn = 1
"""

OPEN_LATE_LINES_SQL = ("SELECT state || ';' || city || ';' || CAST(count AS VARCHAR) AS line FROM ("
                       + OPEN_LATE_BY_CITY_SQL.format(where="") + ")")


def _parse_hours_sql() -> str:
    pattern = r"'^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$'"
    columns = []
    for day in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"):
        g = [f"TRY_CAST(regexp_extract(hours['{day}'], {pattern}, {i}) AS INTEGER)" for i in (1, 2, 3, 4)]
        valid = (f"{g[0]} BETWEEN 0 AND 23 AND {g[1]} BETWEEN 0 AND 59 AND "
                 f"{g[2]} BETWEEN 0 AND 23 AND {g[3]} BETWEEN 0 AND 59")
        columns.append(f"CASE WHEN {valid} THEN {g[0]} * 60 + {g[1]} END AS {day.lower()}_open")
        columns.append(f"CASE WHEN {valid} THEN {g[2]} * 60 + {g[3]} END AS {day.lower()}_close")
    return ("SELECT business_id, state, city, postal_code, " + ", ".join(columns) + " FROM businesses")


PARSED_HOURS_SQL = _parse_hours_sql()

OPEN_HOURS_BY_WEEKDAY_SQL = "WITH " + PARSED_DAYS_SQL + r"""
SELECT state, city, day,
       CAST(count(*) AS BIGINT) AS businesses,
       CAST(count(o) AS BIGINT) AS open_businesses,
       count(o) / count(*) AS open_share,
       CAST(floor(round(quantile_cont(60 * CASE WHEN c = 0 OR c < o THEN c + 1440 - o ELSE c - o END, 0.5)
                        FILTER (WHERE o IS NOT NULL), 6)) AS BIGINT) AS median_open_seconds
FROM days
GROUP BY state, city, day
"""
