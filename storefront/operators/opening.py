"""When businesses are open, as stretches of the week.

A stretch is a longest unbroken period covered by a listing's spans, in minutes from
Monday 0:00, start included and end excluded. Spans that overlap or touch join, so that a
night running into the next day's opening doesn't count twice. What passes the end of
Sunday goes on at Monday 0:00 as a stretch of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.hours import DAYS, MINUTES_PER_DAY, open_minutes
from storefront.operators.schedule import CITY, filter_has_hours, filter_known_location, with_week

MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
HALF_HOURS = MINUTES_PER_WEEK // 30

_STRETCH = "array<struct<start_minute: int, end_minute: int>>"


def _stretch(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start_minute"), end.cast("int").alias("end_minute"))


def _joined(done: Column, new: Column) -> Column:
    """Add a stretch that starts no earlier than those done."""
    last = F.element_at(done, -1)
    longer = _stretch(last["start_minute"], F.greatest(last["end_minute"], new["end_minute"]))
    meets = (F.size(done) > 0) & (new["start_minute"] <= F.try_element_at(done, F.lit(-1))["end_minute"])
    return F.when(meets, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))


def with_stretches(businesses: DataFrame) -> DataFrame:
    """Add ``stretches``, ascending: an array of ``start_minute`` and ``end_minute``. Needs ``hours``."""
    columns = businesses.columns
    spans = []
    for k, day in enumerate(DAYS):
        opening, closing = F.col(f"{day.lower()}_open"), F.col(f"{day.lower()}_close")
        start = opening + k * MINUTES_PER_DAY
        spans.append(_stretch(start, start + open_minutes(opening, closing)))
    # Sunday's span may pass the end of the week.
    sunday = spans[-1]
    spans += [_stretch(F.lit(0), sunday["end_minute"] - MINUTES_PER_WEEK)]
    spans[-2] = _stretch(sunday["start_minute"], F.least(sunday["end_minute"], F.lit(MINUTES_PER_WEEK)))
    week = with_week(businesses).select(*columns, F.array(*spans).alias("_spans"))
    some = F.array_sort(F.filter("_spans", lambda x: x["end_minute"] > x["start_minute"]))
    return week.select(*columns, F.aggregate(some, F.array().cast(_STRETCH), _joined).alias("stretches"))


def merge_weekly_hours(businesses: DataFrame) -> DataFrame:
    """One row per business and stretch: ``business_id, start_minute, end_minute``."""
    rows = with_stretches(filter_has_hours(businesses).select("business_id", "hours"))
    return rows.select("business_id", F.inline("stretches"))


def open_at(minute: int) -> Column:
    """Whether a business with ``stretches`` is open at a minute of the week."""
    return F.exists("stretches", lambda x: (x["start_minute"] <= minute) & (x["end_minute"] > minute))


def open_businesses_by_half_hour(businesses: DataFrame) -> DataFrame:
    """Businesses open at each of the week's 336 half hours, per state and city.

    Openings count up and closings down; the running sum over a city's week gives how many are open. Only the
    sums per city and half hour are shuffled, whatever the number of a city's businesses.
    """
    rows = with_stretches(filter_known_location(filter_has_hours(businesses), CITY).select(*CITY, "hours"))

    def moves(end: str, by: int) -> Column:
        return F.transform("stretches", lambda x: F.struct(F.ceil(x[end] / 30).cast("int").alias("slot"), F.lit(by).alias("move")))

    # A city whose businesses never open still has its week.
    nothing = F.array(F.struct(F.lit(0).alias("slot"), F.lit(0).alias("move")))
    moved = rows.select(*CITY, F.inline(F.concat(nothing, moves("start_minute", 1), moves("end_minute", -1))))
    sums = moved.groupBy(*CITY, "slot").agg(F.sum("move").alias("move"))
    weeks = sums.groupBy(*CITY).agg(F.map_from_entries(F.collect_list(F.struct("slot", "move"))).alias("moves"))

    def add(done: Column, slot: Column) -> Column:
        before = F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("bigint"))
        return F.concat(done, F.array(before + F.coalesce(F.try_element_at("moves", slot), F.lit(0).cast("bigint"))))

    running = F.aggregate(F.sequence(F.lit(0), F.lit(HALF_HOURS - 1)), F.array().cast("array<bigint>"), add)
    slots = weeks.select(*CITY, F.posexplode(running).alias("slot", "open_businesses"))
    time = F.format_string("%02d:%02d", F.expr("slot % 48 div 2"), F.expr("slot % 2 * 30"))
    return slots.select(*CITY, F.element_at(F.array(*map(F.lit, DAYS)), F.expr("int(slot div 48) + 1")).alias("day"), time.alias("time"), "open_businesses")
