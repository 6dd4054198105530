"""Businesses near each other: the nearest open one, and the same one listed twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.geo import distance_km, unit_vector
from storefront.operators.opening import open_at, with_stretches
from storefront.operators.schedule import filter_active, filter_has_hours
from storefront.plans.history import business_history, current_listing
from storefront.session import new_run_dir
from storefront.sources import tables

SUNDAY_NOON = 6 * 1440 + 12 * 60

#: Each search level splits a cube's sides by 8; the last level's sides are about 50 m.
SPLIT_BITS = 3
LEVELS = 6
#: Slack for rounding when distances to cubes are compared, in radii of the Earth (6 mm).
ROUNDING = 1e-9

_POINT = ("x", "y", "z")
_QUERY = ("business_id", "latitude", "longitude")


def _cell(level: int) -> list[Column]:
    """The cube that holds a point, at a level of the search."""
    sides = 1 << SPLIT_BITS * level
    return [F.least(F.floor((F.col(c) + 1) * (sides / 2)), F.lit(sides - 1)).alias(f"c{c}") for c in _POINT]


def _cubes(points: DataFrame, level: int) -> DataFrame:
    """The cubes of a level that hold an open business, with those of the level above, and their ids' extremes."""
    above = [F.shiftright(f"c{c}", SPLIT_BITS).alias(f"p{c}") for c in _POINT]
    return (points.select(*_cell(level), "least_id", "largest_id").groupBy(*(f"c{c}" for c in _POINT))
            .agg(F.min("least_id").alias("least_id"), F.max("largest_id").alias("largest_id")).select("*", *above))


def _reach(level: int) -> tuple[Column, Column]:
    """Least and largest chord from a query's point to its candidate cube."""
    side = 2.0 / (1 << SPLIT_BITS * level)
    low = high = F.lit(0.0)
    for c in _POINT:
        start = F.col(f"c{c}") * side - 1
        low += F.pow(F.greatest(start - F.col(c), F.col(c) - start - side, F.lit(0.0)), 2)
        high += F.pow(F.greatest(F.abs(F.col(c) - start), F.abs(F.col(c) - start - side)), 2)
    return F.sqrt(low), F.sqrt(high)


def nearest(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """For each row of ``queries``, the nearest row of ``targets`` with another ``business_id``.

    Both have ``business_id, latitude, longitude``. All queries search together, from a cube around the
    Earth down to small ones: at each level, a query keeps the cubes that may hold something nearer than
    the farthest corner of its best cube. So a query meets a few cubes and the points in the last of them,
    however crowded a city is.

    Returns ``business_id, nearest_id, distance_km`` for each row, repeated ones included; equal distances go to
    the smallest ``nearest_id``. Both are null where no such row exists.
    """
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    vector = {"x": x, "y": y, "z": z}
    # Of a place that many businesses share, the two smallest ids answer every query.
    at_place = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("business_id"))
    points = (targets.select(*_QUERY).distinct().withColumn("rank", at_place).where("rank <= 2")
              .groupBy("latitude", "longitude").agg(F.min("business_id").alias("least_id"), F.max("business_id").alias("largest_id"))
              .withColumns(vector))
    queries = queries.groupBy(*_QUERY).agg(F.count("*").cast("int").alias("copies"))
    some_other = (F.col("least_id") != F.col("business_id")) | (F.col("largest_id") != F.col("business_id"))

    left = queries.select(*_QUERY).withColumns(vector).select("*", *(F.lit(0).cast("bigint").alias(f"p{c}") for c in _POINT))
    for level in range(1, LEVELS + 1):
        low, high = _reach(level)
        met = left.join(_cubes(points, level), [f"p{c}" for c in _POINT]).where(some_other)
        met = met.select(*_QUERY, *_POINT, *(F.col(f"c{c}").alias(f"p{c}") for c in _POINT), low.alias("low"), high.alias("high"))
        best = F.min("high").over(Window.partitionBy(*_QUERY))
        left = met.withColumn("best", best).where(F.col("low") <= F.col("best") + ROUNDING).drop("low", "high", "best")

    places = points.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "least_id", "largest_id",
                           *(c.alias(f"p{name}") for c, name in zip(_cell(LEVELS), _POINT)))
    other = F.when(F.col("least_id") != F.col("business_id"), F.col("least_id")).otherwise(F.col("largest_id"))
    found = (left.join(places, [f"p{c}" for c in _POINT]).where(some_other)
             .select(*_QUERY, F.struct(distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("km"), other.alias("id")).alias("near"))
             .groupBy(*_QUERY).agg(F.min("near").alias("near")))
    return (queries.join(found, list(_QUERY), "left")
            .select("business_id", F.col("near.id").alias("nearest_id"), F.col("near.km").alias("distance_km"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .drop("col"))


def nearest_open_business(businesses: DataFrame, minute: int = SUNDAY_NOON) -> DataFrame:
    """For every business still operating but closed at a minute of the week, the nearest one open then."""
    rows = filter_active(filter_has_hours(businesses)).where("latitude is not null and longitude is not null")
    rows = with_stretches(rows.select(*_QUERY, "hours")).select(*_QUERY, open_at(minute).alias("open"))
    return nearest(rows.where("not open"), rows.where("open"))


def nearest_open_business_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where to send Sunday noon's visitors of the folder's closed businesses."""
    return nearest_open_business(tables.businesses(spark, folder))


#: Name parts compared exactly: with at most two edits, one of three parts stays as it was.
PARTS = 3
EDITS = PARTS - 1


def _grid(km: float) -> tuple[float, str, str]:
    """A grid of latitude bands whose cells are at least ``km`` wide everywhere.

    Returns the bands' height in degrees, and SQL for the number of cells in a band and for
    how many degrees of longitude ``km`` spans around a place.
    """
    height = km / 111.0
    # Cells of a band on its side farther from the equator, where degrees of longitude are shortest.
    cells = f"greatest(1L, cast(floor(360 * greatest(0.0, cos(radians(least(90.0, (greatest(abs(band), abs(band + 1))) * {height})))) / {height}) as bigint))"
    reach = f"least(180.0, {height} / greatest(1e-9, cos(radians(least(90.0, abs(latitude) + {2 * height})))))"
    return height, cells, reach


def duplicate_listings(listing: DataFrame, km: float = 0.3) -> DataFrame:
    """Pairs of businesses at most ``km`` apart whose names differ by at most two edits.

    ``listing`` has one row per ``business_id``. Names are lower-cased and stripped of spaces at both ends
    first. An edit inserts, deletes or replaces one character. Rows without a name or place are left out.

    Two such names share a third of the shorter one, moved by two characters at most, so businesses
    are joined on a grid cell and such a part. A building with very many
    businesses doesn't pair them all.

    Returns ``business_id, other_id`` (the smaller id first), ``name_edits, distance_km``.
    """
    height, cells, reach = _grid(km)
    rows = (listing.where("name is not null and latitude is not null and longitude is not null")
            .select("business_id", F.lower(F.trim("name")).alias("name"), "latitude", "longitude")
            .withColumn("length", F.char_length("name")))
    own = (rows.withColumn("band", F.floor(F.col("latitude") / height)).withColumn("cells", F.expr(cells))
           .withColumn("cell", F.expr("pmod(cast(floor((longitude + 180) * cells / 360) as bigint), cells)")))
    near = (rows.withColumn("band", F.explode(F.expr(f"sequence(cast(floor(latitude / {height}) as bigint) - 1, cast(floor(latitude / {height}) as bigint) + 1)")))
            .withColumn("cells", F.expr(cells)).withColumn("reach", F.expr(reach))
            .withColumn("cell", F.explode(F.expr("""array_distinct(transform(
                sequence(cast(floor((longitude - reach + 180) * cells / 360) as bigint), cast(floor((longitude + reach + 180) * cells / 360) as bigint)),
                c -> pmod(c, cells)))"""))))
    # A name's own parts, and every place where a name up to two characters shorter may have left one in it.
    parts = f"""transform(sequence(0, {EDITS}), k -> struct(length as size, k as part,
        substring(name, length * k div {PARTS} + 1, length * (k + 1) div {PARTS} - length * k div {PARTS}) as piece))"""
    places = f"""array_distinct(flatten(flatten(transform(sequence(greatest(0, length - {EDITS}), length), size ->
        transform(sequence(0, {EDITS}), k -> transform(
            filter(sequence(int(size * k div {PARTS}) - {EDITS}, int(size * k div {PARTS}) + {EDITS}), at -> at >= 0),
            at -> struct(size, k as part, substring(name, at + 1, size * (k + 1) div {PARTS} - size * k div {PARTS}) as piece)))))))"""
    key = ["band", "cell", "size", "part", "piece"]
    a = near.select(*key[:2], "business_id", "name", "latitude", "longitude", F.inline(F.expr(parts)))
    b = own.select(*key[:2], F.col("business_id").alias("id"), F.col("name").alias("called"), F.col("latitude").alias("lat"),
                   F.col("longitude").alias("lon"), F.inline(F.expr(places)))
    met = a.join(b, key).where("business_id != id").select(
        F.least("business_id", "id").alias("business_id"), F.greatest("business_id", "id").alias("other_id"),
        F.levenshtein("name", "called", EDITS).alias("name_edits"),
        distance_km(*(F.when(F.col("business_id") < F.col("id"), F.col(mine)).otherwise(F.col(theirs))
                      for mine, theirs in (("latitude", "lat"), ("longitude", "lon"), ("lat", "latitude"), ("lon", "longitude")))).alias("distance_km"))
    return met.where((F.col("name_edits") >= 0) & (F.col("distance_km") <= km)).distinct()


def match_duplicate_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses listed under several ids in the folder's deliveries."""
    history = business_history(tables.delivered_lines(spark, folder), new_run_dir(spark, "business-history"))
    return duplicate_listings(current_listing(history))
