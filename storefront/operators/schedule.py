"""DataFrame transforms over business opening hours.

The business table carries ``hours`` as ``MAP<STRING, STRING>`` from an exact
day name (``Monday`` .. ``Sunday``) to an opening span. Keys in any other
spelling (``sunday``, ``Monday ``) are not days and are ignored.

``with_week`` adds, for each of the seven days, the parsed opening and closing
minutes as ``<day>_open`` / ``<day>_close`` columns; the other transforms build
on it. All of them are narrow (no shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.hours import (
    DAYS,
    SECONDS_PER_WEEK,
    closing_clock_minutes,
    day_span,
    late_close_minutes,
    minutes_from_parts,
    open_minutes,
    span_numbers,
    span_parts,
)

AREA = ("state", "city", "postal_code")
CITY = ("state", "city")


def _open_col(day: str) -> str:
    return f"{day.lower()}_open"


def _close_col(day: str) -> str:
    return f"{day.lower()}_close"


def filter_has_hours(businesses: DataFrame) -> DataFrame:
    """Keep businesses whose ``hours`` is not null (an empty map is kept)."""
    return businesses.filter(F.col("hours").isNotNull())


def filter_known_location(businesses: DataFrame, keys: tuple[str, ...] = AREA) -> DataFrame:
    """Keep rows whose location keys are all non-null."""
    return businesses.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def filter_active(businesses: DataFrame) -> DataFrame:
    """Keep businesses still operating (``is_open = 1``); 0 and null are dropped."""
    return businesses.filter(F.col("is_open") == 1)


def report_input(businesses: DataFrame, active_only: bool = False) -> DataFrame:
    """Rows the location reports use: hours present and a full location."""
    rows = filter_known_location(filter_has_hours(businesses))
    return filter_active(rows) if active_only else rows


def _numbers_col(day: str) -> str:
    return f"_{day.lower()}_numbers"


def flatten_hours(businesses: DataFrame) -> DataFrame:
    """Id, location and the raw span of each day as ``hours_monday`` .. ``hours_sunday``.

    Day names are matched exactly; a missing day is null.
    """
    return businesses.select("business_id", *AREA,
                             *[day_span("hours", d).alias(f"hours_{d.lower()}") for d in DAYS])


def parse_hours(businesses: DataFrame) -> DataFrame:
    """Id, location and the parsed ``<day>_open`` / ``<day>_close`` minutes."""
    week = with_week(businesses.select("business_id", *AREA, "hours"))
    return week.select("business_id", *AREA,
                       *[c for d in DAYS for c in (_open_col(d), _close_col(d))])


def with_span_numbers(businesses: DataFrame) -> DataFrame:
    """Add each day's ``span_numbers`` (one pattern match per day and row)."""
    return businesses.select(
        "*", *[span_numbers(day_span("hours", day)).alias(_numbers_col(day)) for day in DAYS])


def _part_col(day: str, i: int) -> str:
    return f"_{day.lower()}_{i}"


def with_span_minutes(df: DataFrame, numbers: dict[str, str], keep: list[str],
                      names: dict[str, tuple[str, str]]) -> DataFrame:
    """From ``numbers`` columns (``span_numbers``), add opening and closing minutes.

    Parsing runs in three small projections -- numbers, their integer parts,
    then the minutes -- so each step is computed once and every generated
    method stays small. The minutes come out of a one-element ``inline``,
    which keeps later filters on them from being pushed back into the parse.
    """
    parts = df.select(*keep, *[p.alias(_part_col(key, i)) for key, col in numbers.items()
                               for i, p in enumerate(span_parts(F.col(col)))])
    minutes = []
    for key in numbers:
        opening, closing = minutes_from_parts(*[F.col(_part_col(key, i)) for i in range(4)])
        open_name, close_name = names[key]
        minutes += [opening.alias(open_name), closing.alias(close_name)]
    return parts.select(*keep, F.inline(F.array(F.struct(*minutes))))


def with_week(businesses: DataFrame) -> DataFrame:
    """Add parsed ``<day>_open`` and ``<day>_close`` minutes for the seven days."""
    columns = businesses.columns
    return with_span_minutes(with_span_numbers(businesses),
                             {day: _numbers_col(day) for day in DAYS}, columns,
                             {day: (_open_col(day), _close_col(day)) for day in DAYS})


def _days(df: DataFrame) -> list[tuple[Column, Column]]:
    return [(F.col(_open_col(d)), F.col(_close_col(d))) for d in DAYS]


def weekly_open_seconds(df: DataFrame) -> Column:
    """Seconds open over the week; ``df`` must come from ``with_week``."""
    total = reduce(lambda a, b: a + b, [open_minutes(o, c) for o, c in _days(df)])
    return (total * 60).cast("bigint")


def latest_close(df: DataFrame) -> Column:
    """Largest cutoff-comparable closing minute over the parsed days (null if none).

    A business is open past cutoff ``k`` exactly when this value is ``> k``.
    """
    return F.greatest(*[late_close_minutes(o, c) for o, c in _days(df)])


def with_weekly_seconds(businesses: DataFrame) -> DataFrame:
    """Add ``open_seconds`` and ``closed_seconds`` (seven days minus open time)."""
    week = with_week(businesses)
    open_s = weekly_open_seconds(week)
    return (week.withColumn("open_seconds", open_s)
                .withColumn("closed_seconds", F.lit(SECONDS_PER_WEEK).cast("bigint") - F.col("open_seconds")))


def weekly_open_closed_seconds(businesses: DataFrame) -> DataFrame:
    """Per business row with hours: total open and closed seconds in a week."""
    rows = with_weekly_seconds(filter_has_hours(businesses))
    return rows.select("business_id", *AREA, "open_seconds", "closed_seconds")


def filter_closed_on_day(businesses: DataFrame, day: str = "Sunday") -> DataFrame:
    """Keep businesses with hours whose raw span for ``day`` is absent or null.

    The test is on the raw text, so an unparseable span counts as open.
    """
    return filter_has_hours(businesses).filter(day_span("hours", day).isNull())


def daily_open_seconds(businesses: DataFrame) -> DataFrame:
    """Seven rows per business row with hours: span, parsed minutes, open seconds."""
    rows = [F.struct(F.lit(day).alias("day"), day_span("hours", day).alias("span"))
            for day in DAYS]
    exploded = (filter_has_hours(businesses)
                .select("business_id", F.inline(F.array(*rows))))
    numbered = exploded.select("business_id", "day", "span", span_numbers(F.col("span")).alias("_n"))
    parsed = with_span_minutes(numbered, {"span": "_n"}, ["business_id", "day", "span"],
                               {"span": ("open_minute", "close_minute")})
    seconds = (open_minutes(F.col("open_minute"), F.col("close_minute")) * 60).cast("bigint")
    return parsed.select("business_id", "day", "span", "open_minute", "close_minute",
                         seconds.alias("open_seconds"))


def parsed_clock_times(businesses: DataFrame) -> DataFrame:
    """One row per parsed business-day: opening and closing clock seconds.

    Closing times that wrap midnight get 24 hours added, so they sort after
    every same-day close.
    """
    rows = [F.struct(day_span("hours", day).alias("_span")) for day in DAYS]
    exploded = businesses.select(*AREA, F.inline(F.array(*rows)))
    numbered = exploded.select(*AREA, span_numbers(F.col("_span")).alias("_n"))
    days = with_span_minutes(numbered, {"span": "_n"}, list(AREA), {"span": ("o", "c")})
    return (days.filter(F.col("o").isNotNull())
            .select(*AREA,
                    (F.col("o") * 60).cast("bigint").alias("open_clock_seconds"),
                    (closing_clock_minutes(F.col("o"), F.col("c")) * 60).cast("bigint")
                    .alias("close_clock_seconds")))


# Reference SQL (DuckDB) over a view named ``businesses``: one row per
# (business row, day) parsed in SQL, an independent formulation of the above.

DAILY_OPEN_SECONDS_SQL = r"""
WITH spans AS (
  SELECT business_id, day, hours[day] AS span,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 1) AS INTEGER) AS oh,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 2) AS INTEGER) AS om,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 3) AS INTEGER) AS ch,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 4) AS INTEGER) AS cm
  FROM businesses CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'),
                                     ('Friday'), ('Saturday'), ('Sunday')) AS d(day)
  WHERE hours IS NOT NULL
),
parsed AS (
  SELECT business_id, day, span,
         CASE WHEN oh BETWEEN 0 AND 23 AND om BETWEEN 0 AND 59 AND ch BETWEEN 0 AND 23 AND cm BETWEEN 0 AND 59
              THEN oh * 60 + om END AS open_minute,
         CASE WHEN oh BETWEEN 0 AND 23 AND om BETWEEN 0 AND 59 AND ch BETWEEN 0 AND 23 AND cm BETWEEN 0 AND 59
              THEN ch * 60 + cm END AS close_minute
  FROM spans
)
SELECT business_id, day, span, open_minute, close_minute,
       CAST(60 * CASE WHEN open_minute IS NULL THEN 0
                      WHEN close_minute = 0 OR close_minute < open_minute THEN close_minute + 1440 - open_minute
                      ELSE close_minute - open_minute END AS BIGINT) AS open_seconds
FROM parsed
"""

WEEKLY_OPEN_CLOSED_SECONDS_SQL = r"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM businesses WHERE hours IS NOT NULL),
spans AS (
  SELECT rid, business_id, state, city, postal_code,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 1) AS INTEGER) AS oh,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 2) AS INTEGER) AS om,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 3) AS INTEGER) AS ch,
         TRY_CAST(regexp_extract(hours[day], '^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$', 4) AS INTEGER) AS cm
  FROM base CROSS JOIN (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'),
                               ('Friday'), ('Saturday'), ('Sunday')) AS d(day)
),
days AS (
  SELECT rid, business_id, state, city, postal_code,
         CASE WHEN oh BETWEEN 0 AND 23 AND om BETWEEN 0 AND 59 AND ch BETWEEN 0 AND 23 AND cm BETWEEN 0 AND 59
              THEN oh * 60 + om END AS o,
         CASE WHEN oh BETWEEN 0 AND 23 AND om BETWEEN 0 AND 59 AND ch BETWEEN 0 AND 23 AND cm BETWEEN 0 AND 59
              THEN ch * 60 + cm END AS c
  FROM spans
),
weekly AS (
  SELECT rid, business_id, state, city, postal_code,
         CAST(60 * sum(CASE WHEN o IS NULL THEN 0 WHEN c = 0 OR c < o THEN c + 1440 - o ELSE c - o END) AS BIGINT) AS open_seconds
  FROM days GROUP BY rid, business_id, state, city, postal_code
)
SELECT business_id, state, city, postal_code, open_seconds, 604800 - open_seconds AS closed_seconds
FROM weekly
"""

ACTIVE_BUSINESSES_SQL = "SELECT * FROM businesses WHERE is_open = 1"

HAS_HOURS_SQL = "SELECT * FROM businesses WHERE hours IS NOT NULL"

FLATTEN_HOURS_SQL = """
SELECT business_id, state, city, postal_code,
       hours['Monday'] AS hours_monday, hours['Tuesday'] AS hours_tuesday,
       hours['Wednesday'] AS hours_wednesday, hours['Thursday'] AS hours_thursday,
       hours['Friday'] AS hours_friday, hours['Saturday'] AS hours_saturday,
       hours['Sunday'] AS hours_sunday
FROM businesses
"""

CLOSED_ON_SUNDAY_SQL = """
SELECT * FROM businesses WHERE hours IS NOT NULL AND hours['Sunday'] IS NULL
"""
