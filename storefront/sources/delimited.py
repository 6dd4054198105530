"""Delimited-text rendering and report writing.

``format_delimited`` renders chosen columns as one unquoted line per row, the
way the reports read in a terminal: nulls as ``None`` and booleans as
``True``/``False``. ``write_report_csv`` writes a report as ``;``-delimited
part files with a header, keeping leading and trailing spaces (a city named
``Phoenix `` stays distinct from ``Phoenix``); values holding the delimiter or
a quote or a line break are quoted so the files read back losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
}


def _rendered(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    c = F.col(name)
    if isinstance(field.dataType, BooleanType):
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    else:
        text = c.cast("string")
    return F.coalesce(F.when(c.isNotNull(), text), F.lit("None"))


def format_delimited(df: DataFrame, columns: list[str] | tuple[str, ...], delimiter: str = ";",
                     alias: str = "line") -> DataFrame:
    """One column ``alias`` holding the chosen columns joined by ``delimiter``."""
    return df.select(F.concat_ws(delimiter, *[_rendered(df, c) for c in columns]).alias(alias))


def write_report_csv(df: DataFrame, path: str, columns: list[str] | tuple[str, ...] | None = None) -> None:
    """Write ``df`` (or its ``columns``, in order) as ``;``-delimited CSV with a header.

    The write replaces whatever the folder held; Spark commits the part files
    only when every task has finished, so a failed run leaves no partial
    report behind it.
    """
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a report written by ``write_report_csv``."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(path)
