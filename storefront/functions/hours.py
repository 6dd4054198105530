"""Column expressions for weekly opening hours.

An opening span is text such as ``7:0-16:0``: an opening and a closing clock
time, each ``H:M``. Spaces around the numbers and a leading ``+`` are
tolerated, and so are leading zeros. Hours must be 0-23 and minutes 0-59 at
both ends; anything else (``9:0-24:0``, ``closed``, split shifts, an empty or
null span) is unparsed, and then both ends are null.

Times are kept as integer minutes since midnight. A span whose closing time is
midnight (``c = 0``) or earlier than its opening (``c < o``) runs past
midnight and belongs wholly to the day it starts on. So ``0:0-0:0`` is open 24
hours, ``10:0-2:0`` 16 hours, and ``9:0-9:0`` zero.

The seven days are unrolled into plain column expressions instead of a
higher-order function over an array, which keeps every expression inside
whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day keys of the hours map, Monday first; lookups use this exact spelling.
DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# An opening span: H:M-H:M with optional spaces and plus signs around numbers.
SPAN_PATTERN = r"^\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*:\s*\+?([0-9]+)\s*$"

MINUTES_PER_DAY = 1440
SECONDS_PER_WEEK = 7 * 24 * 3600


def day_span(hours: Column | str, day: str) -> Column:
    """Raw span text for ``day``; null when the key is absent or its value null."""
    hours = F.col(hours) if isinstance(hours, str) else hours
    return hours.getItem(day)


def span_numbers(span: Column) -> Column:
    """The four numbers of a well-formed span as text, or null.

    One pattern match checks the shape and one pass collects the digit runs;
    evaluate this once per span in its own projection and derive the minutes
    from the result with ``span_minutes``.
    """
    return F.when(span.rlike(SPAN_PATTERN), F.regexp_extract_all(span, F.lit("[0-9]+"), 0))


def span_parts(numbers: Column) -> list[Column]:
    """Opening hour, opening minute, closing hour, closing minute from
    ``span_numbers`` as integers (null when absent or out of integer range)."""
    return [F.get(numbers, i).try_cast("int") for i in range(4)]


def minutes_from_parts(oh: Column, om: Column, ch: Column, cm: Column) -> tuple[Column, Column]:
    """(opening, closing) minutes since midnight; both null unless hours are
    0-23 and minutes 0-59 at both ends."""
    valid = (oh.between(0, 23) & om.between(0, 59) & ch.between(0, 23) & cm.between(0, 59))
    return F.when(valid, oh * 60 + om), F.when(valid, ch * 60 + cm)


def span_minutes(numbers: Column) -> tuple[Column, Column]:
    """(opening, closing) minutes since midnight from ``span_numbers``."""
    return minutes_from_parts(*span_parts(numbers))


def parse_span(span: Column) -> tuple[Column, Column]:
    """(opening, closing) minutes since midnight, both null unless the span parses.

    A single-expression convenience; DataFrame transforms materialise
    ``span_numbers`` first so the pattern runs once per span.
    """
    return span_minutes(span_numbers(span))


def wraps_midnight(opening: Column, closing: Column) -> Column:
    """True when the span closes at or after the next midnight."""
    return (closing == 0) | (closing < opening)


def open_minutes(opening: Column, closing: Column) -> Column:
    """Minutes open on the day the span starts; 0 for an unparsed span."""
    return (F.when(opening.isNull(), F.lit(0))
            .when(wraps_midnight(opening, closing), closing + MINUTES_PER_DAY - opening)
            .otherwise(closing - opening))


def closing_clock_minutes(opening: Column, closing: Column) -> Column:
    """Closing time on a 48-hour clock: midnight and overnight closes sort last."""
    return F.when(wraps_midnight(opening, closing), closing + MINUTES_PER_DAY).otherwise(closing)


def late_close_minutes(opening: Column, closing: Column) -> Column:
    """A day's closing time for cutoff tests: past any cutoff when it wraps midnight.

    A day is open past cutoff ``k`` when its span parses and it wraps midnight
    or closes after ``k``; this value is ``> k`` exactly then (null if unparsed).
    """
    return F.when(wraps_midnight(opening, closing), F.lit(MINUTES_PER_DAY)).otherwise(closing)
