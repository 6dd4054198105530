"""One spelling per state, city and postal code.

The location reports compare text exactly, so that a city spelled in several ways
fills several rows. Spellings that differ only in case, outer spaces or Unicode
composition are one place; it gets the spelling that most rows have.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators.schedule import AREA
from storefront.sources import tables


def _tidied(values: pd.Series) -> pd.DataFrame:
    """Each text in composed form without outer spaces, and the same in lower case."""
    tidy = values.map(lambda text: unicodedata.normalize("NFC", text).strip(" "))
    return pd.DataFrame({"tidy": tidy, "place": tidy.str.lower()})


def spellings(rows: DataFrame, column: str) -> DataFrame:
    """For every value of a column, the spelling of its place: ``value, spelling``.

    Python sees each distinct value once, however many rows have it.
    """
    values = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
              .withColumn("tidied", F.pandas_udf(_tidied, "tidy string, place string")("value")).select("value", "rows", "tidied.*"))
    counted = values.groupBy("place", "tidy").agg(F.sum("rows").alias("rows"))
    best = counted.groupBy("place").agg(F.min(F.struct((-F.col("rows")).alias("rank"), "tidy"))["tidy"].alias("spelling"))
    return values.join(best, "place").select("value", "spelling")


def conform_locations(businesses: DataFrame) -> DataFrame:
    """All rows and columns of the listing, with one spelling per state, city and postal code."""
    out = businesses
    for column in AREA:
        found = spellings(businesses, column).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        out = out.join(found, F.col(column) == F.col("_value"), "left").withColumn(column, F.col("_spelling")).drop("_value", "_spelling")
    return out.select(*businesses.columns)


def conform_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's listing with conformed locations."""
    return conform_locations(tables.businesses(spark, folder))


CONFORMED_LOCATIONS_SQL = """
WITH spelled AS (
  SELECT 'state' AS part, state AS value FROM businesses UNION ALL
  SELECT 'city', city FROM businesses UNION ALL SELECT 'postal_code', postal_code FROM businesses
),
tidied AS (
  SELECT part, value, trim(nfc_normalize(value), ' ') AS tidy, count(*) AS n FROM spelled WHERE value IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT part, lower(tidy) AS place, tidy,
         row_number() OVER (PARTITION BY part, lower(tidy) ORDER BY sum(n) DESC, tidy) AS rank
  FROM tidied GROUP BY part, tidy
),
chosen AS (
  SELECT t.part, t.value, r.tidy AS spelling FROM tidied t JOIN ranked r ON r.part = t.part AND r.place = lower(t.tidy) AND r.rank = 1
)
SELECT b.* REPLACE (s.spelling AS state, c.spelling AS city, p.spelling AS postal_code)
FROM businesses b
LEFT JOIN chosen s ON s.part = 'state' AND s.value = b.state
LEFT JOIN chosen c ON c.part = 'city' AND c.value = b.city
LEFT JOIN chosen p ON p.part = 'postal_code' AND p.value = b.postal_code
"""
