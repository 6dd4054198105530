"""Monthly review counts from the stream of nightly deliveries.

A month stays open until the seventh day of the next one. Its count is then published, once.
Reviews delivered later go to a table of their own. A review counts once, when it is first
delivered, however often it comes again.

Each batch writes folders named after its number and replaces them when it runs again after
a stop, so that no review is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.session import apply_job_conf, new_run_dir
from storefront.sources import jsonlines
from storefront.streaming.reviews import read_batches, read_stream

LINES_SCHEMA = "line_id bigint, source string, file_name string, delivery_date date, value string"
#: Reviews by the night on which each was first delivered.
SEEN_SCHEMA = "review_id string, month string, delivery_date date, late boolean"
PUBLISHED_SCHEMA = "month string, reviews bigint"
NIGHTS_SCHEMA = "night date"
DAYS_OPEN = 7

_DATE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Each review by its first delivery: ``review_id, month, delivery_date`` and whether it is ``late``."""
    named = lines.where("source = 'review'").select(F.struct("delivery_date", "line_id").alias("line_no"), "value")
    records = jsonlines.classify_review_lines(named, ("review_id", "date")).where("reason is null and review_id is not null")
    valid = F.col("date").rlike(_DATE) & F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    first = records.where(valid).groupBy("review_id").agg(F.min_by(F.struct("line_no.delivery_date", "date"), "line_no").alias("first"))
    return first.select("review_id", F.substring("first.date", 1, 7).alias("month"), "first.delivery_date").select("*", _late().alias("late"))


def _last_day(month: Column) -> Column:
    return F.date_add(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), DAYS_OPEN - 1)


def _late() -> Column:
    return F.col("delivery_date") > _last_day(F.col("month"))


def start_monthly_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Count streamed deliveries, which arrive in the order of their nights.

    ``output`` gets ``seen`` (every review once), ``late`` (those after their month had closed) and ``published`` (a row
    for each month when it closes).
    """
    apply_job_conf(lines.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(name: str, schema: str) -> DataFrame:
            return read_batches(spark, f"{output}/{name}", schema).where(F.col("batch_id") < batch_id)

        def write(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")

        write("nights", batch.agg(F.max("delivery_date").alias("night")).where("night is not null"))
        write("seen", first_deliveries(batch).join(earlier("seen", SEEN_SCHEMA), "review_id", "left_anti"))
        seen = read_batches(spark, f"{output}/seen", SEEN_SCHEMA).where(F.col("batch_id") <= batch_id)
        write("late", seen.where(F.col("late") & (F.col("batch_id") == batch_id)).drop("batch_id"))
        night = read_batches(spark, f"{output}/nights", NIGHTS_SCHEMA).where(F.col("batch_id") <= batch_id).agg(F.max("night")).first()[0]
        closed = seen.where(~F.col("late")).groupBy("month").agg(F.count("*").alias("reviews")).where(_last_day(F.col("month")) < F.lit(night).cast("date"))
        write("published", closed.join(earlier("published", PUBLISHED_SCHEMA), "month", "left_anti"))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def monthly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per month the ``reviews`` in time and the ``late_reviews``, for months closed or still open."""
    seen = read_batches(spark, f"{output}/seen", SEEN_SCHEMA)
    return seen.groupBy("month").agg(F.count_if(~F.col("late")).alias("reviews"), F.count_if("late").alias("late_reviews"))


def stream_monthly_review_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per month over the folder's deliveries, read as a stream."""
    run = new_run_dir(spark, "monthly-reviews")
    query = start_monthly_counts(read_stream(spark, folder, LINES_SCHEMA, "delivered_lines"), f"{run}/counts", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return monthly_counts(spark, f"{run}/counts")
