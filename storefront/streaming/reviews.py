"""Structured Streaming jobs over the review feed.

* ``start_review_ingestion`` -- decode a stream of review lines into an
  append-only review table, quarantining rejected lines.
* ``start_cool_review_counts`` -- running count of positively voted reviews
  per business.
* ``start_vote_histogram`` -- running count of reviews per cool value.
* ``start_coolest_closed_sunday`` -- the coolest Sunday-closed business per
  area, rebuilt as counts change.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Outputs are written from ``foreachBatch`` into a
folder per micro-batch (``batch_id=N``) with ``overwrite``: a batch replayed
after a failure rewrites its own folder, so no row is ever counted twice.
Running aggregates are emitted in ``update`` mode: each batch folder holds
the new totals of the keys that batch touched, and the current table is the
latest total per key (``latest_totals``). Every few batches the totals are
folded into a snapshot, and the folders that it replaces are removed, so that
reading and storage stay bounded by the number of keys. State is one row per
key (per business, or per vote value), bounded by the keys, not by the reviews.

The ``*_job`` functions run a query over a folder's tables until all present
input is processed (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.operators.reviews import zero_filled_histogram
from storefront.plans.reports import closed_on_day_candidates, coolest
from storefront.session import apply_job_conf, drop_own_folder, finished_folders, new_run_dir
from storefront.sources import jsonlines, tables

REVIEW_SCHEMA = ("review_id string, user_id string, business_id string, stars double, "
                 "useful bigint, funny bigint, cool bigint, text string, date string")
LINES_SCHEMA = "line_no bigint, value string"


def read_stream(spark: SparkSession, folder: str, schema: str, table: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream of all files in ``folder``, or of its ``table``.

    A table may be one file or a folder of part files; both go by the same name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{tables.table_path(folder, table)}*" if table else folder)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str, partition: str = "batch_id") -> DataFrame:
    """All batch folders under ``root`` as one table (with the ``partition`` column).

    Before the first batch has been written the table is empty.
    """
    full = f"{schema}, {partition} bigint"
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


DEFAULT_COMPACT_EVERY = 20


def latest_totals(spark: SparkSession, root: str, key: str, value: str, schema: str) -> DataFrame:
    """The most recent total per key: the newest snapshot plus the updates after it.

    Update batches live in ``root/updates/batch_id=N``; every few batches they
    are folded into ``root/snapshots/upto=N`` (one row per key). The newest
    snapshot is found by its name among those that were written to the end.
    """
    updates = read_batches(spark, f"{root}/updates", schema)
    upto = max((int(name.partition("=")[2]) for name in finished_folders(spark, f"{root}/snapshots")), default=None)
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{root}/snapshots/upto={upto}")
        updates = (updates.filter(F.col("batch_id") > upto)
                   .unionByName(base.withColumn("batch_id", F.lit(upto).cast("bigint"))))
    return updates.groupBy(key).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def write_update(batch: DataFrame, batch_id: int, root: str, key: str, value: str, schema: str,
                 compact_every: int = DEFAULT_COMPACT_EVERY, made: list[str] | None = None) -> None:
    """Record one batch of new totals; every ``compact_every`` batches, fold all
    totals so far into a snapshot. Both writes are idempotent per batch id.

    ``made`` lists the folders that the running query has written itself; those that
    a new snapshot replaces are removed.
    """
    spark, made = batch.sparkSession, [] if made is None else made
    batch.write.mode("overwrite").parquet(_batch_path(f"{root}/updates", batch_id))
    if compact_every and batch_id % compact_every == compact_every - 1:
        totals = latest_totals(spark, root, key, value, schema)
        snapshot = f"{root}/snapshots/upto={batch_id}"
        totals.write.mode("overwrite").parquet(snapshot)
        while made:
            drop_own_folder(spark, made.pop())
        made.append(snapshot)
    # The latest update stays, so that the folder of updates is never without files.
    made.append(_batch_path(f"{root}/updates", batch_id))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# Review ingestion.

def start_review_ingestion(lines: DataFrame, table_path: str, quarantine_path: str,
                           checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Decode streamed review lines; append accepted records and quarantine the rest."""
    apply_job_conf(lines.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = jsonlines.classify_review_lines(batch)
        staged = classified.select(
            F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            "*")
        staged = staged.persist()
        try:
            (jsonlines.accepted(staged, jsonlines.REVIEW_FIELDS)
             .write.mode("overwrite").parquet(_batch_path(table_path, batch_id)))
            (jsonlines.rejected(staged, "review")
             .write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id)))
        finally:
            staged.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_scan_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``folder``'s review lines as a stream; return the review table."""
    run = new_run_dir(spark, "review-ingestion")
    lines = read_stream(spark, folder, LINES_SCHEMA, "review_lines", files_per_trigger=1)
    _run(start_review_ingestion(lines, f"{run}/reviews", f"{run}/quarantine", f"{run}/checkpoint",
                                available_now=True))
    schema = "line_no bigint, " + REVIEW_SCHEMA
    return read_batches(spark, f"{run}/reviews", schema).drop("batch_id")


# Running aggregates.

COUNTS_SCHEMA = "business_id string, cool_reviews bigint"
HISTOGRAM_SCHEMA = "cool bigint, reviews bigint"


def _start_totals(rows: DataFrame, key: str, value: str, schema: str, output: str,
                  checkpoint: str, available_now: bool, compact_every: int,
                  then: Callable[[int], None] | None = None) -> StreamingQuery:
    totals, made = rows.groupBy(key).agg(F.count(F.lit(1)).alias(value)), []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_update(batch, batch_id, output, key, value, schema, compact_every, made)
        if then:
            then(batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_cool_review_counts(reviews: DataFrame, output: str, checkpoint: str,
                             available_now: bool = False,
                             compact_every: int = DEFAULT_COMPACT_EVERY,
                             then: Callable[[int], None] | None = None) -> StreamingQuery:
    """Running number of reviews with ``cool > 0`` per non-null business id.

    ``then`` is called with the batch id once a batch's counts are recorded.
    """
    rows = reviews.filter((F.col("cool") > 0) & F.col("business_id").isNotNull()).select("business_id")
    return _start_totals(rows, "business_id", "cool_reviews", COUNTS_SCHEMA, output, checkpoint,
                         available_now, compact_every, then)


def start_vote_histogram(reviews: DataFrame, output: str, checkpoint: str,
                         available_now: bool = False,
                         compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Running number of reviews per non-null cool value."""
    rows = reviews.filter(F.col("cool").isNotNull()).select("cool")
    return _start_totals(rows, "cool", "reviews", HISTOGRAM_SCHEMA, output, checkpoint,
                         available_now, compact_every)


def cool_review_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_totals(spark, output, "business_id", "cool_reviews", COUNTS_SCHEMA)


def vote_histogram_table(spark: SparkSession, output: str, low: int = -1, high: int = 502) -> DataFrame:
    counts = latest_totals(spark, output, "cool", "reviews", HISTOGRAM_SCHEMA)
    return zero_filled_histogram(spark, counts, low, high)


def stream_cool_review_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "cool-counts")
    reviews = read_stream(spark, folder, REVIEW_SCHEMA, "reviews")
    _run(start_cool_review_counts(reviews, f"{run}/counts", f"{run}/checkpoint", available_now=True))
    return cool_review_counts(spark, f"{run}/counts")


def stream_vote_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "vote-histogram")
    reviews = read_stream(spark, folder, REVIEW_SCHEMA, "reviews")
    _run(start_vote_histogram(reviews, f"{run}/counts", f"{run}/checkpoint", available_now=True))
    return vote_histogram_table(spark, f"{run}/counts")


# The coolest Sunday-closed business, kept current.

def start_coolest_closed_sunday(businesses: DataFrame, reviews: DataFrame, output: str,
                                checkpoint: str, available_now: bool = False,
                                compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Count cool reviews of every business, and rebuild the report from the counts.

    No review is left out for a listing's sake: a business that becomes a candidate later,
    because its hours change, keeps all its reviews. After each batch the candidates are joined to
    the counts -- work proportional to the number of businesses -- and the report is written to
    ``report/batch_id=N``, which replaces the one before.
    """
    spark = reviews.sparkSession
    # The candidates are fixed for the run: computed once and kept as a table
    # beside the outputs, instead of re-reading the listings every batch.
    closed_on_day_candidates(businesses).write.mode("overwrite").parquet(f"{output}/candidates")
    candidates = spark.read.parquet(f"{output}/candidates")
    made: list[str] = []

    def write_report(batch_id: int) -> None:
        path = _batch_path(f"{output}/report", batch_id)
        coolest(candidates, cool_review_counts(spark, f"{output}/counts")).write.mode("overwrite").parquet(path)
        while made:
            drop_own_folder(spark, made.pop())
        made.append(path)

    return start_cool_review_counts(reviews, f"{output}/counts", checkpoint, available_now, compact_every, write_report)


def current_coolest_closed_sunday(spark: SparkSession, businesses: DataFrame, output: str) -> DataFrame:
    """The report for the counts recorded so far (all candidates at 0 before any batch)."""
    return coolest(closed_on_day_candidates(businesses), cool_review_counts(spark, f"{output}/counts"))


def stream_report_coolest_closed_sunday_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "coolest")
    businesses = tables.businesses(spark, folder)
    reviews = read_stream(spark, folder, REVIEW_SCHEMA, "reviews")
    _run(start_coolest_closed_sunday(businesses, reviews, f"{run}/out", f"{run}/checkpoint",
                                     available_now=True))
    return current_coolest_closed_sunday(spark, businesses, f"{run}/out")
