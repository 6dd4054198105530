"""From raw documents to training sequences.

Each stage reads what the stage before it kept, written as Parquet in between, and
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from storefront.session import new_run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in some language; null texts and texts without a letter go."""
    return language_id.with_language(docs, language_id.train(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    others = [name for name in docs.columns if name != "text"]
    kept = line_dedup.drop_repeated_lines(docs, carry=others)
    text = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return kept.select(*(text.get(name, F.col(f"carried.`{name}`")) for name in docs.columns))


def _numbered(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns with a number for each row, as rows may share an id or have none.

    ``docs`` are stored files, so that every reading gives the same numbers.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), *columns)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are in the column ``row``."""
    return _numbered(docs, F.struct("*").alias("doc")).join(rows, "row", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, if any has one."""
    found = near_duplicates.near_duplicates(_numbered(docs, "text").withColumnRenamed("row", "doc_id"))
    groups = found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")).join(_numbered(docs, "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = groups.groupBy("group").agg(first, F.count("*").alias("rows")).where("rows > 1").select("group", F.col("first.row").alias("kept"))
    return _without(docs, groups.join(kept, "group").where("row != kept").select("row"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    texts = _numbered(docs, "text").withColumnRenamed("row", "doc_id")
    found = decontamination.find_benchmark_items(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select(F.col("doc_id").alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language_id", keep_languages),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, each writing to the shared working folder."""
    docs, base = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
