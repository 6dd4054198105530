"""Readers for the decoded snapshot tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reading through ``spark.read.parquet`` lets Catalyst prune unused columns and
push filters into the scan, so the readers never select columns themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded business listing snapshot."""
    return read_table(spark, folder, "businesses")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded review snapshot."""
    return read_table(spark, folder, "reviews")


def business_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw business JSON Lines delivery: ``line_no, value``."""
    return read_table(spark, folder, "business_lines")


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw review JSON Lines delivery: ``line_no, value``."""
    return read_table(spark, folder, "review_lines")


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of all nights: ``line_id, source, file_name, delivery_date, value``."""
    return read_table(spark, folder, "delivered_lines")
